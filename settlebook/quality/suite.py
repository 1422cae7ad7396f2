"""Data quality check definitions for each model, evaluated in a single scan per model."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import starmap

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from settlebook.operators.frames import create_literal_df, union_all
from settlebook.quality.checks import has_wrong_sign, is_out_of_range
from settlebook.schemas import KNOWN_STATUSES, REPORTABLE_STATUSES
from settlebook.scratch import materialize
from settlebook.session import with_cloned_session

MINIMUM_AMOUNT = Decimal("0.01")

_RESULTS_TYPE = (
    "array<struct<check_name: string, column_name: string, failures: bigint>>"
)
_VIOLATION_SCHEMA = "model string, check_name string, column_name string, offender string, n_records long, failures long"


@dataclass(frozen=True)
class Check:
    """A check that counts rows matching the `concerns` predicate; `failures` maps that count to a failure count.

    If `value` is set, rows are grouped by it and the failure counts are summed across groups.
    """

    name: str
    column: str
    concerns: Column
    failures: Callable[[Column], Column] = lambda count: count
    value: Column | None = None


class DataQualityError(Exception):
    """Raised when at least one data quality check fails."""


def unique(column: str) -> Check:
    """Build a check that counts one failure per duplicated value."""
    return Check(
        "unique",
        column,
        F.col(column).isNotNull(),
        lambda count: count > 1,
        F.col(column),
    )


def accepted_values(column: str, values: Collection[object]) -> Check:
    """Build a check that counts one failure per distinct value not in `values`."""
    return Check(
        "accepted_values",
        column,
        ~F.col(column).isin(*values),
        lambda count: count > 0,
        F.col(column),
    )


def row_rule(name: str, column: str, is_invalid: Column) -> Check:
    """Build a check that counts one failure per row where `is_invalid` is true."""
    return Check(name, column, is_invalid)


def not_null(*columns: str) -> list[Check]:
    """Build a check for each column that counts one failure per null."""
    return [row_rule("not_null", column, F.col(column).isNull()) for column in columns]


def value_range(column: str, minimum: object = None, maximum: object = None) -> Check:
    """Build a check that counts one failure per row outside the inclusive bounds."""
    return row_rule(
        "value_range", column, is_out_of_range(F.col(column), minimum, maximum)
    )


def row_count(minimum: int | None = None, maximum: int | None = None) -> Check:
    """Build a check that counts one failure if the row count is outside the inclusive bounds."""
    return Check(
        "row_count",
        "*",
        F.lit(True),
        lambda count: is_out_of_range(count, minimum, maximum),
    )


def declared_checks() -> dict[str, list[Check]]:
    """Return the checks for each model, keyed by model name."""
    return {
        "stg_transactions": [
            unique("transaction_id"),
            *not_null("transaction_id", "merchant_id", "amount_cents", "amount_brl"),
            *not_null("status", "payment_method", "created_at", "transaction_date"),
            accepted_values("status", KNOWN_STATUSES),
        ],
        "stg_merchants": [
            unique("merchant_id"),
            *not_null("merchant_id", "trade_name"),
        ],
        "transactions_settled": [unique("transaction_id"), *not_null("transaction_id")],
        "revenue_report": [
            unique("transaction_id"),
            *not_null(
                "transaction_id",
                "merchant_id",
                "amount_brl",
                "status",
                "transaction_date",
            ),
            accepted_values("status", REPORTABLE_STATUSES),
            value_range("amount_brl", minimum=MINIMUM_AMOUNT),
            row_count(minimum=1),
            row_rule("revenue_sign", "revenue_impact", has_wrong_sign()),
        ],
        "merchant_summary": [
            unique("merchant_id"),
            *not_null("merchant_id"),
            value_range("chargeback_rate", minimum=0, maximum=1),
        ],
        "time_spine": [],
    }


class Inspection:
    """Evaluates a set of checks on one table in a single scan.

    If the table is being written anyway, pass its DataFrame through `watch` to collect counts during
    the write. The scan then reads only the columns whose values must be compared.
    """

    def __init__(self, checks: Sequence[Check]) -> None:
        self._checks = {f"check_{index}": check for index, check in enumerate(checks)}
        self._observation: Observation | None = None

    def watch(self, df: DataFrame) -> DataFrame:
        """Observe the full table just before a write. No shuffle may follow, as a task retry would double-count."""
        if not self._checks:
            return df
        self._observation = Observation()
        count_exprs = [
            F.count_if(check.concerns).alias(name)
            for name, check in self._checks.items()
        ]
        # Clone the session: an observation makes it non-serializable, which breaks fitted Spark ML models.
        return with_cloned_session(df).observe(self._observation, *count_exprs)

    def count_failures(self, df: DataFrame) -> DataFrame:
        """Return one row with the table's `row_count` and each check's name, column and failures in `results`.

        A single aggregation uses one grouping set per compared value, plus one for the row-level violation
        flags. The flags have low cardinality, so the shuffle consists almost entirely of keys.
        """
        observed_counts = self._observation.get if self._observation else {}
        rule_flags = [F.lit(True).alias("any")]
        value_exprs = []
        for name, check in self._checks.items():
            if check.value is not None and observed_counts.get(name) != 0:
                value_exprs.append(F.when(check.concerns, check.value).alias(name))
            elif name not in observed_counts:
                rule_flags.append(check.concerns.alias(name))
        flagged_df = df.select(F.struct(*rule_flags).alias("broken"), *value_exprs)
        counts_df = flagged_df.groupingSets(
            [[name] for name in flagged_df.columns], *flagged_df.columns
        ).count()

        def sum_if(condition: Column, value: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, value.cast("long"))), F.lit(0))

        def build_result(name: str, check: Check) -> Column:
            if name in flagged_df.columns:
                failures = sum_if(
                    F.col(name).isNotNull(), check.failures(F.col("count"))
                )
            elif name in observed_counts:
                failures = check.failures(F.lit(observed_counts[name]))
            else:
                failures = check.failures(sum_if(F.col("broken")[name], F.col("count")))
            return F.struct(
                F.lit(check.name),
                F.lit(check.column),
                failures.cast("long").alias("failures"),
            )

        results = F.array(*starmap(build_result, self._checks.items())).cast(
            _RESULTS_TYPE
        )
        return counts_df.agg(
            sum_if(F.col("broken.any"), F.col("count")).alias("row_count"),
            results.alias("results"),
        )


def evaluate_checks(
    models: Mapping[str, DataFrame], observed: Mapping[str, Inspection] | None = None
) -> DataFrame:
    """Return one row per declared check on the given models, with its `failures` and whether it `passed`.

    `observed` maps model names to evaluators that already collected counts during the model's write.
    """
    evaluators = {
        model: Inspection(checks) for model, checks in declared_checks().items()
    } | dict(observed or {})
    results_df = union_all(
        evaluators[model]
        .count_failures(df)
        .select(F.lit(model).alias("model"), F.inline("results"))
        for model, df in models.items()
    )
    return results_df.withColumn("passed", F.col("failures") == 0)


def quality_report(
    models: Mapping[str, DataFrame], observed: Mapping[str, Inspection] | None = None
) -> DataFrame:
    """Materialize the results of `evaluate_checks` so they can be reused without recomputation."""
    return materialize(evaluate_checks(models, observed))


def list_violations(
    models: Mapping[str, DataFrame], results_df: DataFrame
) -> DataFrame:
    """Return one row per failed check and `offender` for the quality report in `results_df`.

    `offender` is the duplicate or unexpected value, or the key of the rows that violate a rule. It is null for null
    keys and row count failures. `n_records` is the number of matching rows, and each check's `failures` sum to its
    total in the report. Each failing model is scanned once for its failed checks' columns; passing models are skipped.
    """
    failed = set(
        results_df.filter(~F.col("passed"))
        .select("model", "check_name", "column_name")
        .collect()
    )
    violation_dfs = [create_literal_df(results_df.sparkSession, [], _VIOLATION_SCHEMA)]
    for model, model_checks in declared_checks().items():
        if failed_checks := [
            check
            for check in model_checks
            if (model, check.name, check.column) in failed
        ]:
            key = next(check.column for check in model_checks if check.name == "unique")
            violation_dfs.append(
                find_table_violations(models[model], failed_checks, key).withColumn(
                    "model", F.lit(model)
                )
            )
    return union_all(violation_dfs)


def find_table_violations(
    df: DataFrame, checks: Sequence[Check], key: str
) -> DataFrame:
    """Return a table's violations of one or more checks, as in `list_violations`, without shuffling full rows."""

    def build_match(index: int, check: Check) -> Column:
        row_key = F.lit(None) if check.column == "*" else F.col(key)
        group_key = (
            (row_key if check.value is None else check.value)
            .cast("string")
            .alias("offender")
        )
        return F.when(
            check.concerns,
            F.struct(F.lit(index).alias("place"), group_key, F.lit(1).alias("rows")),
        )

    def build_result(check: Check) -> Column:
        labels = F.lit(check.name).alias("check_name"), F.lit(check.column).alias(
            "column_name"
        )
        return F.struct(
            *labels,
            "offender",
            "n_records",
            check.failures(count).cast("long").alias("failures"),
        )

    # A check can also fail when no rows match, so seed each one with a zero count.
    seed_rows = [(index, None, 0) for index in range(len(checks))]
    matches_df = df.select(F.inline(F.array(*starmap(build_match, enumerate(checks)))))
    count = F.col("n_records")
    matches_df = matches_df.dropna(subset="place").union(
        create_literal_df(df.sparkSession, seed_rows, matches_df.schema)
    )
    counts_df = matches_df.groupBy("place", "offender").agg(
        F.sum("rows").alias("n_records")
    )
    results_df = counts_df.select(
        F.array(*map(build_result, checks))[F.col("place")].alias("outcome")
    )
    return results_df.select("outcome.*").filter(F.col("failures") > 0)


def require_passed(results_df: DataFrame) -> None:
    """Raise `DataQualityError` listing the failed checks in a quality report, if there are any."""
    failed = results_df.filter(~F.col("passed")).collect()
    if failed:
        messages = [
            f"{row.model}.{row.column_name} {row.check_name} ({row.failures})"
            for row in failed
        ]
        raise DataQualityError(
            f"{len(failed)} checks failed: {', '.join(sorted(messages))}"
        )
