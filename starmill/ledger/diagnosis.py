"""Diagnostics for joining transactions to customers on `id_cliente`: matched rows, dropped rows and fan-out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.money import sum_amount
from starmill.operators.joins import lookup_join
from starmill.operators.sketches import group_by_shard

_SIDES = ("in_ledger", "in_register")

# Sketches retain 2**17 hashes. Counts are exact up to that many IDs and within about 0.3% above it.
_SKETCH_BITS = 17


def compute_join_counts(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row of exact join statistics, derived from per-ID row counts without running the join."""
    count_exprs = {
        "transaction_rows": "sum(in_ledger)",
        "customer_rows": "sum(in_register)",
        "ids_in_transactions": "count(id_cliente) FILTER (WHERE in_ledger > 0)",
        "ids_in_customers": "count(id_cliente) FILTER (WHERE in_register > 0)",
        "unmatched_ids": "count(id_cliente) FILTER (WHERE in_register = 0)",
        "idle_ids": "count(id_cliente) FILTER (WHERE in_ledger = 0)",
        "null_id_rows": "sum(in_ledger) FILTER (WHERE id_cliente IS NULL)",
        "unmatched_rows": "sum(in_ledger) FILTER (WHERE id_cliente IS NOT NULL AND in_register = 0)",
        "joined_rows": "sum(in_ledger * in_register) FILTER (WHERE id_cliente IS NOT NULL)",
        "surplus_rows": "sum(in_ledger * greatest(in_register - 1, 0)) FILTER (WHERE id_cliente IS NOT NULL)",
    }
    return (
        _union_customer_ids(transactions, customers)
        .groupBy("id_cliente")
        .agg(
            F.sum("in_ledger").alias("in_ledger"),
            F.sum("in_register").alias("in_register"),
        )
        .selectExpr(
            *(f"coalesce({expr}, 0) AS {name}" for name, expr in count_exprs.items())
        )
    )


def estimate_id_overlap(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row of approximate ID counts from two theta sketches, in a single scan without shuffling IDs."""

    def build_sketch(side: str) -> Column:
        return F.theta_sketch_agg(
            F.when(F.col(side) == 1, F.col("id_cliente")), _SKETCH_BITS
        ).alias(side)

    transaction_sketch, customer_sketch = map(F.col, _SIDES)
    sketches = {
        "ids_in_transactions": transaction_sketch,
        "ids_in_customers": customer_sketch,
        "ids_in_either": F.theta_union(
            transaction_sketch, customer_sketch, _SKETCH_BITS
        ),
        "ids_in_both": F.theta_intersection(transaction_sketch, customer_sketch),
        "unmatched_ids": F.theta_difference(transaction_sketch, customer_sketch),
        "idle_ids": F.theta_difference(customer_sketch, transaction_sketch),
    }
    return (
        group_by_shard(_union_customer_ids(transactions, customers))
        .agg(*map(build_sketch, _SIDES))
        .agg(*(F.theta_union_agg(side, _SKETCH_BITS).alias(side) for side in _SIDES))
        .select(
            *(
                F.theta_sketch_estimate(sketch).alias(name)
                for name, sketch in sketches.items()
            )
        )
    )


def unmatched_ids(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customer IDs found only in `transactions`, with their row count, total amount and date range."""
    return (
        transactions.where("id_cliente IS NOT NULL")
        .groupBy("id_cliente")
        .agg(
            F.count("*").alias("transaction_rows"),
            sum_amount("valor").alias("amount"),
            F.min("data_transacao").alias("first_seen"),
            F.max("data_transacao").alias("last_seen"),
        )
        .join(customers.select("id_cliente").distinct(), "id_cliente", "anti")
    )


def find_unmatched_transactions(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the transactions an inner join would drop because their customer ID is null or unknown."""
    customer_ids = customers.select("id_cliente").distinct()
    unmatched_df = lookup_join(
        transactions,
        "id_cliente",
        customer_ids,
        "id_cliente",
        "anti",
        sample_from=transactions,
    )
    return unmatched_df.selectExpr(
        "id_transacao",
        "id_cliente",
        "valor",
        "if(id_cliente IS NULL, 'null_id', 'unknown_id') AS reason",
    )


def _union_customer_ids(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    ledger_ids = transactions.selectExpr(
        "id_cliente", "1 AS in_ledger", "0 AS in_register"
    )
    return ledger_ids.union(customers.selectExpr("id_cliente", "0", "1"))
