"""The three prediction targets: their datasets, features and time-based train/holdout splits.

Each model is trained only on outcomes known by its cutoff date, and is evaluated on the period
after it.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.defaults import AS_OF
from starmill.functions.money import TOTAL_TYPE
from starmill.models.features import build_payment_history, build_purchase_history
from starmill.operators.horizons import Timeline
from starmill.slices.labels import REPURCHASE_DAYS, VALUE_DAYS, is_late
from starmill.warehouse.marts import Mart

_MONTH, _QUARTER = 31, 92


def log1p_sql(amount: str) -> str:
    """Return SQL for ln(1 + x), clamping sales returns and other negative amounts to zero."""
    return f"log1p(greatest({amount}, 0))"


PURCHASE_FEATURES = {
    "purchase_days_90": "log1p(days_90)",
    "purchase_days_365": "log1p(days_365)",
    "gap_since_previous": "ln(days_since_previous)",
    "is_first_purchase": "days_since_previous IS NULL",
    "tenure": "log1p(days_since_first)",
    # Combined with the counts above, the observation period gives the customer's purchase frequency.
    "observed_period": "ln(30 + least(days_since_first, 365))",
    "spend_of_day": log1p_sql("ValorDia"),
    "products_of_day": "ln(products)",
}
SPEND_FEATURES = {
    "usual_spend_90": log1p_sql("double(spend_90 + ValorDia) / (days_90 + 1)"),
    "usual_spend_365": log1p_sql("double(spend_365 + ValorDia) / (days_365 + 1)"),
}
RECEIVABLE_ATTRIBUTES = ("FormaPagamentoID", "NumeroParcela")
# The current amount and status are excluded: they reflect today's state and would leak the label.
PAYMENT_FEATURES = {
    # Smoothed so that a customer with no history gets prior odds of 1 to 12.
    "odds_of_paying_late": "ln((late_before + 0.5D) / (paid_before - late_before + 6))",
    "titles_paid": "log1p(paid_before)",
    "usual_delay": "sign(mean_days_late) * log1p(abs(mean_days_late))",
    "has_overdue_titles": "overdue_titles > 0",
    "share_overdue": "overdue_titles / (overdue_titles + paid_before + 2)",
    "amount": log1p_sql("ValorOriginal"),
    "instalment_number": log1p_sql("NumeroParcela"),
}


@dataclass(frozen=True, eq=False)
class Target:
    """A prediction target: the label `column` of `examples`, which are keyed by `ids` and dated by `day`.

    The cutoff is one year before `as_of`. Examples at least `training_age` days old at the cutoff form
    the training set; those after the cutoff and at least `held_out_age` days old at `as_of` form the
    holdout set. A positive whose `settled_on` date is after the cutoff is labelled negative for training,
    as it appeared at the time. In addition to `features`, the model fits an effect for each value of
    each column in `categories`.
    """

    name: str
    column: str
    is_binary: bool
    ids: tuple[str, ...]
    day: str
    examples: Callable[[Mart], DataFrame]
    features: Mapping[str, str]
    training_age: int
    held_out_age: int
    categories: tuple[str, ...] = ()
    settled_on: str | None = None
    as_of: date = AS_OF

    @property
    def cutoff(self) -> date:
        return self.as_of - timedelta(days=365)

    @property
    def family(self) -> str:
        return "binomial" if self.is_binary else "gaussian"

    @property
    def label(self) -> str:
        """SQL expression for the training label. Amounts are log-transformed."""
        if self.settled_on:
            return f"if({self.settled_on} <= DATE '{self.cutoff}', {self.column}, 0)"
        return self.column if self.is_binary else log1p_sql(self.column)

    def training(self, examples: DataFrame) -> DataFrame:
        return examples.where(
            F.col(self.day) <= self.cutoff - timedelta(days=self.training_age)
        )

    def held_out(self, examples: DataFrame) -> DataFrame:
        date_col = F.col(self.day)
        return examples.where(
            (date_col > self.cutoff)
            & (date_col <= self.as_of - timedelta(days=self.held_out_age))
        )


def _build_repurchase_examples(mart: Mart) -> DataFrame:
    has_repurchase = Timeline("ClienteID", "Dia").returns_within(REPURCHASE_DAYS)
    return build_purchase_history(mart).withColumn(
        "Recompra90Dias", has_repurchase.cast("int")
    )


def _build_forward_value_examples(mart: Mart) -> DataFrame:
    timeline = Timeline("ClienteID", "Dia")
    forward_columns = {
        "ValorProximos30Dias": timeline.sum_between("ValorDia", 1, VALUE_DAYS).cast(
            TOTAL_TYPE
        ),
        "returns": timeline.returns_within(VALUE_DAYS),
    }
    return (
        build_purchase_history(mart)
        .withColumns(forward_columns)
        .where("returns")
        .drop("returns")
    )


def _build_late_payment_examples(mart: Mart) -> DataFrame:
    return build_payment_history(mart, *RECEIVABLE_ATTRIBUTES).withColumn(
        "Atraso30Dias", is_late()
    )


REPURCHASE = Target(
    name="repurchase",
    column="Recompra90Dias",
    is_binary=True,
    ids=("ClienteID", "Dia"),
    day="Dia",
    examples=_build_repurchase_examples,
    features=PURCHASE_FEATURES,
    training_age=REPURCHASE_DAYS,
    held_out_age=_QUARTER,
)
LATE_PAYMENT = Target(
    name="late_payment",
    column="Atraso30Dias",
    is_binary=True,
    ids=("RecebimentoID",),
    day="DataVencimento",
    examples=_build_late_payment_examples,
    features=PAYMENT_FEATURES,
    categories=("FormaPagamentoID",),
    # Longer than the 30-day threshold, because a receivable is only known to be late once it is paid.
    training_age=_QUARTER,
    held_out_age=_QUARTER,
    settled_on="DataRecebimento",
)
FORWARD_VALUE = Target(
    name="forward_value",
    column="ValorProximos30Dias",
    is_binary=False,
    ids=("ClienteID", "Dia"),
    day="Dia",
    examples=_build_forward_value_examples,
    features=PURCHASE_FEATURES | SPEND_FEATURES,
    training_age=VALUE_DAYS,
    held_out_age=_MONTH,
)
TARGETS = (REPURCHASE, LATE_PAYMENT, FORWARD_VALUE)
