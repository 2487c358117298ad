"""Report entry points. The `source` directory contains either a loaded warehouse or the source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmill.defaults import AS_OF
from starmill.reports import customers, finance, sales
from starmill.warehouse.marts import open_mart


def sales_margin_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate revenue, cost and margin by year, month and category, with subtotals."""
    return sales.compute_margin_rollup(open_mart(spark, source))


def seller_monthly_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank sellers by monthly revenue, including their previous-month and year-to-date revenue."""
    return sales.rank_sellers(open_mart(spark, source))


def top_products_by_category(
    spark: SparkSession, source: str, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue per year and category, with their suppliers."""
    return sales.get_top_products(open_mart(spark, source), limit)


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Classify each product as A (the first 80% of cumulative revenue), B (up to 95%) or C."""
    return sales.assign_abc_classes(open_mart(spark, source))


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Count the customers in each first-purchase-month cohort who buy again in each later month."""
    return customers.compute_cohort_retention(open_mart(spark, source))


def customer_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize purchases and payments per customer."""
    return customers.summarize_customers(open_mart(spark, source))


def approx_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct customers per category and month, and over the trailing twelve months."""
    return customers.estimate_active_customers(open_mart(spark, source))


def receivables_aging(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Return open receivables per customer, split into aging buckets on the `as_of` date."""
    return finance.compute_receivables_aging(open_mart(spark, source), as_of)


def payables_aging(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Return open payables per payment method and status, split into aging buckets on the `as_of` date."""
    return finance.compute_payables_aging(open_mart(spark, source), as_of)


def month_end_open_receivables(
    spark: SparkSession, source: str, as_of: date = AS_OF, years: int = 5
) -> DataFrame:
    """Return open and overdue receivable balances at each month end of the last `years` calendar years."""
    start_date = date(as_of.year - years + 1, 1, 1)
    return finance.compute_month_end_balances(
        open_mart(spark, source), start_date, as_of
    )


def late_rate_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Compute the late payment rate and median delay by year, payment method and customer type."""
    return finance.compute_late_payment_rates(open_mart(spark, source))


def approx_days_late_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper percentiles of days late for receivables and payables by due year."""
    return finance.compute_delay_percentiles(open_mart(spark, source))


def daily_cash_flow(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily cash inflows and outflows, with a running balance."""
    return finance.compute_cash_flow(open_mart(spark, source))
