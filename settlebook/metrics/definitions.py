"""Definitions of the six governed metrics, the single source of truth for all reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlebook.schemas import MONEY_TOTAL


@dataclass(frozen=True)
class Sum:
    """An additive metric: the sum of a SQL expression over report rows."""

    description: str
    per_payment: str
    is_money: bool


@dataclass(frozen=True)
class Ratio:
    """A ratio of two metrics, computed after aggregation. Never sum or average a ratio."""

    description: str
    numerator: str
    denominator: str


METRICS: dict[str, Sum | Ratio] = {
    "net_revenue": Sum(
        "Sales minus refunds and chargebacks, in BRL", "revenue_impact", is_money=True
    ),
    "gross_volume": Sum(
        "All amounts moved, refunds and chargebacks added too",
        "amount_brl",
        is_money=True,
    ),
    "fee_income": Sum(
        "Each payment's whole batch fee, so a batch counts per payment",
        "fee_amount",
        is_money=True,
    ),
    "total_transactions": Sum("The number of payments", "1", is_money=False),
    "chargeback_volume": Sum(
        "How many payments were charged back",
        "int(status = 'chargeback')",
        is_money=False,
    ),
    "chargeback_rate": Ratio(
        "Chargebacks as a fraction of payments",
        "chargeback_volume",
        "total_transactions",
    ),
}
ALL_METRICS = tuple(METRICS)

# Report columns that a metric request can group by.
DIMENSIONS = (
    "transaction_id",
    "merchant_id",
    "merchant_name",
    "transaction_date",
    "status",
    "payment_method",
    "mcc_code",
)


def metric_expr(name: str) -> Column:
    """Return a metric's aggregate expression over report rows. Empty input gives 0 for counts, otherwise null."""
    return _build_aggregate(
        name, lambda component: F.expr(METRICS[component].per_payment)
    )


def aggregate_exprs(names: Sequence[str]) -> list[Column]:
    """Return an aggregate expression over report rows for each metric, aliased to its name."""
    return [metric_expr(name).alias(name) for name in names]


def rollup_exprs(names: Sequence[str]) -> list[Column]:
    """Return expressions that roll up metrics from their pre-aggregated `additive_components` columns."""
    return [_build_aggregate(name, F.col).alias(name) for name in names]


def additive_components(names: Sequence[str]) -> list[str]:
    """Return the additive metrics needed to roll up the given metrics to any coarser grain."""
    components = []
    for name in names:
        metric = _get_definition(name)
        components += (
            [metric.numerator, metric.denominator]
            if isinstance(metric, Ratio)
            else [name]
        )
    return list(dict.fromkeys(components))


def _build_aggregate(name: str, to_column: Callable[[str], Column]) -> Column:
    metric = _get_definition(name)
    if isinstance(metric, Ratio):
        return F.try_divide(
            _build_aggregate(metric.numerator, to_column),
            _build_aggregate(metric.denominator, to_column),
        )
    total = F.sum(to_column(name))
    return total.cast(MONEY_TOTAL) if metric.is_money else F.coalesce(total, F.lit(0))


def _get_definition(name: str) -> Sum | Ratio:
    if name not in METRICS:
        raise ValueError(f"unknown metric {name!r}; choose from {', '.join(METRICS)}")
    return METRICS[name]
