"""Slice definitions used by the export jobs, and their storage layout in the lake."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.dates import (
    date_literal,
    add_days_clamped,
    to_date_key,
    month_number,
    to_month_number,
    expand_months_forward,
)
from starmill.functions.money import MONEY_TYPE, TOTAL_TYPE, sum_amount
from starmill.operators.joins import union_all
from starmill.slices import labels
from starmill.sources.lake import MonthlyDataset, month_partition_path
from starmill.sources.schemas import Schema
from starmill.warehouse.model import DIM_CALENDAR, FACT_RECEIVABLES, FACT_SALES, Table
from starmill.warehouse.store import StoredTable, Warehouse
from starmill.workspace import new_temp_path, reused


@dataclass(frozen=True)
class DailySales:
    """A snapshot of the sales fact table and its `labels.aggregate_daily_sales` totals from a start date."""

    stored: StoredTable
    totals: DataFrame


@dataclass(frozen=True, eq=False)
class Slice:
    """Definition of a training dataset that `label` derives from a fact table and the calendar dimension.

    `day` is the date column, derived from the fact table's `day_key`. Each row depends only on fact
    rows from its own date through `horizon` days later. If `labels_each_fact_row` is true, the slice
    has one row per fact row.
    """

    name: str
    view: str
    fact: Table
    label: Callable[..., DataFrame]
    schema: Schema
    day_key: str
    day: str
    horizon: int
    labels_each_fact_row: bool
    amount: str
    target: str
    order_by: tuple[str, ...] = ()

    def derive(
        self,
        warehouse: Warehouse,
        first: date = date.min,
        last: date = date.max,
        daily: DailySales | None = None,
    ) -> DataFrame:
        """Compute the rows dated `first` through `last`, with the same labels as in the full slice.

        The date filter is applied at the fact table scan because Spark cannot push it down through a window.
        Sales slices reuse `daily` if provided; it must come from `daily_sales` with the same `first` date.
        """
        if daily and self.fact is FACT_SALES:
            fact_table = daily.stored
            label_fn = partial(self.label, totals=daily.totals)
        else:
            fact_table = warehouse.loaded(self.fact)
            label_fn = self.label
        horizon_end = add_days_clamped(last, self.horizon)
        labelled_df = label_fn(
            self.facts_between(fact_table, first, horizon_end),
            warehouse.read(DIM_CALENDAR),
        )
        return (
            labelled_df
            if last == horizon_end
            else labelled_df.where(F.col(self.day) <= date_literal(last))
        )

    def facts_between(
        self, fact_table: StoredTable, first: date, last: date
    ) -> DataFrame:
        """Read the fact rows dated `first` through `last`, inclusive."""
        fact_df = fact_table.read(
            months=range(to_month_number(first), to_month_number(last) + 1)
        )
        return fact_df.where(
            F.col(self.day_key).between(to_date_key(first), to_date_key(last))
        )

    def derive_months(self, warehouse: Warehouse, months: Sequence[int]) -> DataFrame:
        """Compute the rows for `months`, reading only the fact partitions for those months and their horizons."""
        fact_df = warehouse.loaded(self.fact).read(
            months=expand_months_forward(months, self.horizon)
        )
        return self.label(fact_df, warehouse.read(DIM_CALENDAR)).where(
            month_number(self.day).isin(*months)
        )

    def common_columns(self) -> list[Column]:
        """Return the columns common to all slices, aliased to standard names."""
        return [
            F.lit(self.name).alias("slice_name"),
            F.col("ClienteKey"),
            F.col(self.day).alias("slice_date"),
            F.col(self.amount).cast(TOTAL_TYPE).alias("amount"),
            F.col(self.target).cast(TOTAL_TYPE).alias("target"),
        ]


REPURCHASE = Slice(
    name="recompra",
    view="vw_Recompra90Dias",
    fact=FACT_SALES,
    label=labels.repurchase_slice,
    schema={
        "ClienteKey": "bigint",
        "DateKey": "int",
        "DataVenda": "date",
        "Valor": MONEY_TYPE,
        "Recompra90Dias": "int",
    },
    day_key="DateKey",
    day="DataVenda",
    horizon=labels.REPURCHASE_DAYS,
    labels_each_fact_row=True,
    amount="Valor",
    target="Recompra90Dias",
    order_by=("ClienteKey", "DataVenda"),
)
LATE_PAYMENT = Slice(
    name="atrasos",
    view="vw_Atraso30Dias",
    fact=FACT_RECEIVABLES,
    label=lambda receivables_df, _calendar_df: labels.build_late_payment_slice(
        receivables_df
    ),
    schema={
        "RecebimentoID": "bigint",
        "ParcelaKey": "bigint",
        "ClienteKey": "bigint",
        "FormaPagamentoKey": "bigint",
        "SituacaoTituloKey": "bigint",
        "NotaFiscalKey": "bigint",
        "DataVencimentoKey": "int",
        "DataRecebimentoKey": "int",
        "DataVencimento": "date",
        "DataRecebimento": "date",
        "ValorOriginal": MONEY_TYPE,
        "ValorAtual": MONEY_TYPE,
        "ValorRecebido": MONEY_TYPE,
        "DiasEmAtraso": "int",
        "Atraso30Dias": "int",
    },
    day_key="DataVencimentoKey",
    day="DataVencimento",
    horizon=0,
    labels_each_fact_row=True,
    amount="ValorOriginal",
    target="Atraso30Dias",
)
FORWARD_VALUE = Slice(
    name="valor_30dias",
    view="vw_ValorProximos30Dias",
    fact=FACT_SALES,
    label=labels.forward_value_slice,
    schema={
        "ClienteKey": "bigint",
        "Dia": "date",
        "ValorDia": TOTAL_TYPE,
        "ValorProximos30Dias": TOTAL_TYPE,
    },
    day_key="DateKey",
    day="Dia",
    horizon=labels.VALUE_DAYS,
    labels_each_fact_row=False,
    amount="ValorDia",
    target="ValorProximos30Dias",
)
SLICES = (REPURCHASE, LATE_PAYMENT, FORWARD_VALUE)


@contextmanager
def daily_sales(warehouse: Warehouse, first: date = date.min) -> Iterator[DailySales]:
    """Aggregate sales from `first` onward by customer and day once, for reuse by slices within the context."""
    fact_table = warehouse.loaded(FACT_SALES)
    with reused(
        labels.aggregate_daily_sales(
            REPURCHASE.facts_between(fact_table, first, date.max)
        )
    ) as totals_df:
        yield DailySales(fact_table, totals_df)


def register_views(warehouse: Warehouse) -> None:
    """Register temp views for the warehouse tables and for each slice whose fact table is loaded."""
    warehouse.register_views()
    for slice_def in SLICES:
        if warehouse.exists(slice_def.fact):
            slice_def.derive(warehouse).createOrReplaceTempView(slice_def.view)
        else:
            warehouse.spark.catalog.dropTempView(slice_def.view)


@dataclass(frozen=True)
class Lake:
    """A data lake directory that stores each slice as `<name>/ano=YYYY/mes=MM/*.parquet`."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None = None) -> "Lake":
        """Return the lake at `folder`, defaulting to a new, empty one in the shared working directory."""
        return cls(spark, folder or new_temp_path(spark, "lake"))

    def __getitem__(self, piece: Slice) -> MonthlyDataset:
        return MonthlyDataset(
            self.spark,
            f"{self.folder}/{piece.name}",
            piece.schema,
            piece.day,
            piece.order_by,
        )

    def read_all(self, years: Iterable[int] | None = None) -> DataFrame:
        """Union the common columns, `ano` and `mes` of all slices, pruning partitions to `years` if provided."""
        df = union_all(
            self[slice_def].read().select(*slice_def.common_columns(), "ano", "mes")
            for slice_def in SLICES
        )
        return df if years is None else df.where(F.col("ano").isin(*years))

    def folder_report(self) -> DataFrame:
        """Return the row count, amount and target totals, and date range of each monthly partition."""
        return (
            self.read_all()
            .groupBy("slice_name", "ano", "mes")
            .agg(
                month_partition_path().alias("folder"),
                F.count("*").alias("row_count"),
                sum_amount("amount").alias("amount"),
                sum_amount("target").alias("target"),
                F.min("slice_date").alias("first_date"),
                F.max("slice_date").alias("last_date"),
            )
        )
