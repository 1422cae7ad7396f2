"""Attribution of changes in reported monthly revenue and fees between two extracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.functions.dates import month_of
from settlebook.functions.money import coalesce_zero

# Columns compared between two versions of a payment, keyed by cause in order of precedence.
_COLUMNS_BY_CAUSE = {
    "redated": ("month",),
    "status": ("status",),
    "amount": ("amount_brl",),
    "batch": ("settlement_id", "fee_amount"),
}
_SIDES = ("before", "after")


def explain_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the before and after payment counts, revenue and fees per `month` and `cause`.

    Like the report, both inputs have one row per payment with its batch. A payment's cause is
    "added", "removed", the first of "redated", "status", "amount" and "batch" that applies, or
    "unchanged". A redated payment counts in both its old and new months, so monthly totals
    reconcile with both reports.
    """
    month = month_of("transaction_date").alias("month")
    payment_struct = F.struct(
        month, "status", "amount_brl", "settlement_id", "fee_amount", "revenue_impact"
    )
    joined = before.select("transaction_id", payment_struct.alias("before")).join(
        after.select("transaction_id", payment_struct.alias("after")),
        "transaction_id",
        "full",
    )
    old, new = map(F.col, _SIDES)
    cause = F.when(old.isNull(), "added").when(new.isNull(), "removed")
    for cause_name, columns in _COLUMNS_BY_CAUSE.items():
        for column in columns:
            cause = cause.when(~old[column].eqNullSafe(new[column]), cause_name)
    unpivoted = joined.withColumn("cause", cause.otherwise("unchanged")).unpivot(
        "cause", list(_SIDES), "side", "row"
    )

    def sum_for_side(column: str, side: str) -> Column:
        return coalesce_zero(F.sum(F.when(F.col("side") == side, F.col("row")[column])))

    return (
        unpivoted.filter(F.col("row").isNotNull())
        .groupBy("row.month", "cause")
        .agg(
            *[
                F.count_if(F.col("side") == side).alias(f"transactions_{side}")
                for side in _SIDES
            ],
            *[
                sum_for_side("revenue_impact", side).alias(f"revenue_{side}")
                for side in _SIDES
            ],
            *[
                sum_for_side("fee_amount", side).alias(f"fees_{side}")
                for side in _SIDES
            ],
        )
    )
