"""Reconciliation of invoices with their lines and instalments, instalments with titles, and sources with facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.money import coalesce_amount, sum_amount
from starmill.operators.joins import lookup_join, union_all
from starmill.sources.operational import Sources
from starmill.warehouse.loading import LOAD_SPECS
from starmill.warehouse.model import FACT_SALES, FACTS, Table
from starmill.warehouse.store import Warehouse
from starmill.workspace import materialize

_CONTROL_STAGES = ("source", "loaded", "rejected")


class ReconciliationError(Exception):
    """Raised when a month's source row count or amount differs from the loaded plus quarantined total."""

    def __init__(self, months: DataFrame):
        super().__init__(f"Control totals do not balance, for example {months.first()}")
        self.months = months


def find_invoice_mismatches(sources: Sources) -> DataFrame:
    """Return invoices whose header, lines and instalments do not reconcile, with the first failed check.

    A union and a single aggregation of the three tables replace two aggregations and two full outer joins.
    """
    combined_df = union_all(
        [
            sources["nota_fiscal"].selectExpr(
                "id AS NotaFiscalID", "1 AS header", "valor AS header_amount"
            ),
            sources["item_nota_fiscal"].selectExpr(
                "id_nota_fiscal AS NotaFiscalID", "1 AS line", "valor_venda_real"
            ),
            sources["parcela"].selectExpr(
                "id_nota_fiscal AS NotaFiscalID", "1 AS instalment", "valor"
            ),
        ]
    )
    problem_expr = """
        CASE WHEN headers = 0 THEN 'no_header'
             WHEN ValorTotal IS NULL THEN 'no_total'
             WHEN line_count = 0 THEN 'no_lines'
             WHEN line_total <> ValorTotal THEN 'lines_differ'
             WHEN instalment_count > 0 AND instalment_total <> ValorTotal THEN 'instalments_differ'
        END AS problem"""
    return (
        combined_df.where("NotaFiscalID IS NOT NULL")
        .groupBy("NotaFiscalID")
        .agg(
            F.count("header").alias("headers"),
            F.max("header_amount").alias("ValorTotal"),
            F.count("line").alias("line_count"),
            sum_amount("valor_venda_real").alias("line_total"),
            F.count("instalment").alias("instalment_count"),
            sum_amount("valor").alias("instalment_total"),
        )
        .selectExpr("NotaFiscalID", problem_expr, "* EXCEPT (NotaFiscalID, headers)")
        .where("problem IS NOT NULL")
    )


def find_billing_mismatches(sources: Sources) -> DataFrame:
    """Return instalments without exactly one title matching their amount and due date, with the first failed check."""
    billed_df = (
        sources["conta_receber"]
        .groupBy(F.col("id_parcela").alias("id"))
        .agg(
            F.count("*").alias("titles"),
            F.sum("valor_original").alias("billed"),
            F.max("vencimento").alias("due"),
        )
    )
    problem_expr = """
        CASE WHEN titles IS NULL THEN 'no_title'
             WHEN titles > 1 THEN 'several_titles'
             WHEN NOT billed <=> valor THEN 'amount_differs'
             WHEN NOT due <=> vencimento THEN 'due_date_differs'
        END AS problem"""
    return (
        sources["parcela"]
        .join(billed_df, "id", "left")
        .selectExpr(
            "id AS ParcelaID",
            problem_expr,
            "valor AS ValorParcela",
            "coalesce(titles, 0) AS titles",
            "billed",
        )
        .withColumn("billed", coalesce_amount("billed"))
        .where("problem IS NOT NULL")
    )


def compute_monthly_control_totals(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Compute source, loaded and quarantined row counts and amounts independently, by fact table and month.

    `month_key` is yyyymm, or 0 for rows without a date.
    """
    stage_dfs = []
    for fact in FACTS:
        date_key_column = "DateKey" if fact is FACT_SALES else "DataVencimentoKey"
        amount_dfs = (
            _select_month_and_amount(fact, sources[LOAD_SPECS[fact].source], sources),
            warehouse.read(fact).selectExpr(
                f"int({date_key_column} div 100) AS month_key",
                f"{fact.amount} AS amount",
            ),
            _select_month_and_amount(fact, warehouse.quarantine(fact), sources),
        )
        stage_dfs += [
            df.selectExpr(f"'{fact.name}' AS table_name", f"'{stage}' AS place", "*")
            for stage, df in zip(_CONTROL_STAGES, amount_dfs)
        ]
    agg_exprs = []
    for stage in _CONTROL_STAGES:
        agg_exprs.append(F.expr(f"count_if(place = '{stage}') AS {stage}_rows"))
        agg_exprs.append(
            sum_amount(F.expr(f"if(place = '{stage}', amount, NULL)")).alias(
                f"{stage}_amount"
            )
        )
    return union_all(stage_dfs).groupBy("table_name", "month_key").agg(*agg_exprs)


def reconcile_control_totals(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Return the monthly control totals, raising `ReconciliationError` on any row count or amount mismatch."""
    totals_df = materialize(compute_monthly_control_totals(sources, warehouse))
    mismatches_df = totals_df.where(
        "source_rows <> loaded_rows + rejected_rows OR source_amount <> loaded_amount + rejected_amount"
    )
    if not mismatches_df.isEmpty():
        raise ReconciliationError(mismatches_df)
    return totals_df


def _select_month_and_amount(fact: Table, df: DataFrame, sources: Sources) -> DataFrame:
    date_column = "vencimento"
    amount_column = "valor_original"
    if fact is FACT_SALES:
        date_column = "data_venda"
        amount_column = "valor_venda_real"
        df = lookup_join(
            df, "id_nota_fiscal", sources["nota_fiscal"], "id", sample_from=df
        )
    return df.selectExpr(
        f"coalesce(year({date_column}) * 100 + month({date_column}), 0) AS month_key",
        f"{amount_column} AS amount",
    )
