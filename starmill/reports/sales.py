"""Reports on revenue by period, seller and product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.money import TOTAL_TYPE, coalesce_amount, sum_amount
from starmill.operators.joins import join_back, lookup_join, union_all
from starmill.operators.ranking import add_running_totals
from starmill.warehouse.marts import Mart
from starmill.workspace import materialize

_MEASURE_COLUMNS = {
    "revenue": "ValorVendaReal",
    "total_cost": "ValorCustoTotal",
    "margin": "MargemBruta",
}


def _get_sales_with_year_month(mart: Mart, *attributes: str) -> DataFrame:
    return mart.sales(*attributes).selectExpr(
        "*", "year(DataVenda) AS Ano", "month(DataVenda) AS Mes"
    )


def compute_margin_rollup(mart: Mart) -> DataFrame:
    """Aggregate lines, invoices, revenue, cost and margin by category and month, with subtotals and a grand total.

    Sales lines are joined once. Distinct invoices are counted with one bitmap per block of 64 invoice
    numbers, both per category and across categories. An invoice can span categories but has a single
    date, so yearly and grand total counts are summed from the monthly counts.
    """
    block_keys = ["Ano", "Mes", "block"]
    return (
        _get_sales_with_year_month(mart, "CategoriaID")
        .selectExpr(
            "*", "shiftright(invoice, 6) AS block", "int(invoice & 63) AS place"
        )
        # Rebalance to bound partition size and co-locate each block's lines, which aggregate into few groups.
        .hint("rebalance", "block")
        .groupingSets(
            [[*block_keys, "CategoriaID"], block_keys], *block_keys, "CategoriaID"
        )
        .agg(
            F.grouping("CategoriaID").alias("is_subtotal"),
            F.expr("bit_count(bit_or(shiftleft(1L, place))) AS invoices"),
            F.count("*").alias("line_count"),
            *(
                F.sum(amount_col).alias(name)
                for name, amount_col in _MEASURE_COLUMNS.items()
            ),
        )
        .groupBy("Ano", "Mes", "CategoriaID", "is_subtotal")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("invoices", "line_count", *_MEASURE_COLUMNS)
            )
        )
        .selectExpr(
            "*",
            "explode(if(is_subtotal = 1, array('month', 'year', 'total'), array('category'))) AS grain",
        )
        .groupBy(
            "grain",
            F.expr("if(grain <> 'total', Ano, NULL) AS Ano"),
            F.expr("if(grain IN ('category', 'month'), Mes, NULL) AS Mes"),
            F.expr("if(grain = 'category', CategoriaID, NULL) AS CategoriaID"),
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("invoices").alias("invoices"),
            *(sum_amount(name).alias(name) for name in _MEASURE_COLUMNS),
        )
    )


def rank_sellers(mart: Mart) -> DataFrame:
    """Rank sellers by monthly revenue, with customer counts and previous-month and year-to-date revenue."""
    monthly_df = materialize(
        _get_sales_with_year_month(mart, "VendedorID", "ClienteID")
        .groupBy("VendedorID", "Ano", "Mes")
        .agg(
            sum_amount("ValorVendaReal").alias("revenue"),
            F.count_distinct("ClienteID").alias("customers"),
        )
    )
    # Tied sellers share a rank, so rank the distinct revenue values, weighted by seller count.
    rank_keys = ["Ano", "Mes", "revenue"]
    ranks_df = add_running_totals(
        monthly_df.groupBy(*rank_keys).count(),
        [F.desc("revenue")],
        {"at_or_above": F.col("count")},
        ["Ano", "Mes"],
    ).selectExpr(*rank_keys, "int(at_or_above - count + 1) AS seller_rank")

    previous_month_window = (
        Window.partitionBy("VendedorID")
        .orderBy(F.expr("Ano * 12 + Mes"))
        .rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy("VendedorID", "Ano").orderBy("Mes")
    metrics_df = monthly_df.select(
        "*",
        coalesce_amount(F.sum("revenue").over(previous_month_window)).alias(
            "previous_revenue"
        ),
        F.sum("revenue").over(ytd_window).alias("year_to_date"),
    )
    return lookup_join(
        join_back(metrics_df, ranks_df, rank_keys),
        "VendedorID",
        mart.sellers(),
        "VendedorID",
    ).select(
        "VendedorID",
        "Ano",
        "Mes",
        "Nome",
        "revenue",
        "customers",
        "seller_rank",
        "previous_revenue",
        "year_to_date",
    )


def get_top_products(mart: Mart, limit: int) -> DataFrame:
    """Return the top `limit` products by revenue per year and category, breaking ties by lowest product ID."""
    # Spark applies the limit in each task before the window shuffle, so no task receives an entire category.
    revenue_window = Window.partitionBy("Ano", "CategoriaID").orderBy(
        F.desc("revenue"), "ProdutoID"
    )
    top_products_df = (
        _get_sales_with_year_month(mart, "CategoriaID", "ProdutoID")
        .groupBy("Ano", "CategoriaID", "ProdutoID")
        .agg(
            sum_amount("ValorVendaReal").alias("revenue"),
            F.count("*").alias("line_count"),
        )
        .withColumn("product_rank", F.row_number().over(revenue_window))
        .where(F.col("product_rank") <= limit)
    )
    return lookup_join(
        top_products_df, "ProdutoID", mart.products(), "ProdutoID", "inner"
    ).select(
        "Ano",
        "CategoriaID",
        "product_rank",
        "ProdutoID",
        "Nome",
        "supplier_name",
        "revenue",
        "line_count",
    )


def assign_abc_classes(
    mart: Mart, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class based on the share of positive revenue from higher-ranked products.

    Products without positive revenue are class C and have no rank.
    """
    product_sales_df = union_all(
        [mart.products().select("ProdutoID"), mart.sales("ProdutoID")]
    )
    ranked_df = add_running_totals(
        product_sales_df.groupBy("ProdutoID").agg(
            sum_amount("ValorVendaReal").alias("revenue")
        ),
        [F.desc("revenue"), "ProdutoID"],
        {"place": F.lit(1), "earned": F.expr("greatest(revenue, 0)")},
    )
    return ranked_df.selectExpr(
        "ProdutoID",
        "revenue",
        "if(revenue > 0, place, NULL) AS product_rank",
        f"CAST(if(revenue > 0, earned, NULL) AS {TOTAL_TYPE}) AS running_revenue",
        f"""CASE WHEN revenue <= 0 THEN 'C'
                 WHEN (earned - revenue) * 100 < earned_overall * {a_percent} THEN 'A'
                 WHEN (earned - revenue) * 100 < earned_overall * {b_percent} THEN 'B'
                 ELSE 'C'
            END AS abc_class""",
    )
