"""Backfill missing customers with placeholders so that joins retain their transactions."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starmill.functions.money import TOTAL_TYPE, sum_amount
from starmill.ledger.diagnosis import unmatched_ids, find_unmatched_transactions
from starmill.operators.joins import lookup_join, union_all
from starmill.threads import run_concurrently

# Default values for a placeholder customer. Its phone is null and its registration date is the run date.
PLACEHOLDER_CUSTOMER = {
    "nome": "Sem Info",
    "email": "sem.info@email.com",
    "pais": "Sem Info",
    "estado": "Sem Info",
}

MONTHLY_TOTALS_SCHEMA = {
    "Ano": "int",
    "Mes": "int",
    "Categoria_Transacao": "string",
    "Valor": TOTAL_TYPE,
}


def add_placeholder_customers(
    transactions: DataFrame, customers: DataFrame, run_date: date
) -> DataFrame:
    """Append one placeholder row, flagged by `is_placeholder`, for each ID missing from `customers`."""
    placeholder_values = {
        **PLACEHOLDER_CUSTOMER,
        "data_cadastro": run_date,
        "is_placeholder": True,
    }
    placeholders = unmatched_ids(transactions, customers).select(
        "id_cliente",
        *(F.lit(value).alias(name) for name, value in placeholder_values.items()),
    )
    return union_all([customers, placeholders]).fillna({"is_placeholder": False})


def reconcile(
    transactions: DataFrame, customers: DataFrame, run_date: date, output_dir: str
) -> DataFrame:
    """Join each transaction to all matching rows in the backfilled customer table.

    `output_dir` must be new. It receives `unmatched_ids` and `lost_transactions` from before the
    backfill, and the backfilled customers as `register`. Duplicate customer IDs cause the join to
    fan out, as reported by `diagnosis.compute_join_counts`.
    """
    spark = transactions.sparkSession
    outputs = {
        "unmatched_ids": unmatched_ids(transactions, customers),
        "lost_transactions": find_unmatched_transactions(transactions, customers),
        "register": add_placeholder_customers(transactions, customers, run_date),
    }
    run_concurrently(
        spark,
        {
            name: partial(df.write.parquet, f"{output_dir}/{name}")
            for name, df in outputs.items()
        },
    )
    backfilled_df = spark.read.schema(outputs["register"].schema).parquet(
        f"{output_dir}/register"
    )
    return lookup_join(
        transactions,
        "id_cliente",
        backfilled_df,
        "id_cliente",
        "inner",
        sample_from=transactions,
    )


def group_by_month_and_category(transactions: DataFrame) -> GroupedData:
    """Group transactions by year, month and exact category, excluding rows with a null timestamp or category."""
    return transactions.where(
        "data_transacao IS NOT NULL AND categoria_transacao IS NOT NULL"
    ).groupBy(
        F.year("data_transacao").alias("Ano"),
        F.month("data_transacao").alias("Mes"),
        F.col("categoria_transacao").alias("Categoria_Transacao"),
    )


def compute_monthly_totals(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum the amounts that `reconcile` would return by year, month and category.

    Each transaction is weighted by its customer's row count, which avoids the join fan-out.
    """
    customer_counts = customers.groupBy("id_cliente").agg(F.count("*").alias("copies"))
    non_null_df = transactions.where("id_cliente IS NOT NULL")
    weighted_df = lookup_join(
        non_null_df,
        "id_cliente",
        customer_counts,
        "id_cliente",
        sample_from=non_null_df,
    )
    return group_by_month_and_category(weighted_df).agg(
        sum_amount(F.expr("valor * coalesce(copies, 1)")).alias("Valor")
    )
