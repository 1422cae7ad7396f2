"""Lookback windows: refreshing stored models from what changed recently.

Batches settle days or weeks after the sale, so a run looks back from its as-of date. Everything
on or after the *cutoff* is processed again. A cutoff of None means no window at all.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.functions.dates import utc_day, utc_midnight
from settlebook.functions.money import or_zero
from settlebook.models.marts import revenue_report
from settlebook.models.settled import (
    BATCH_COLUMNS,
    explode_settlements,
    reportable,
    transactions_settled,
)
from settlebook.models.staging import STAGED_COLUMNS, with_amount_and_day
from settlebook.operators.frames import union_all
from settlebook.operators.membership import probably_among
from settlebook.operators.merge import (
    OnMatch,
    differences,
    doubtful_keys,
    schema_changes,
)
from settlebook.scratch import materialize_in_small_tasks
from settlebook.sources.tables import Notes, Table
from settlebook.sources.upserts import Merge, merge_into

LOOKBACK_DAYS = 10


def cutoff_of(as_of: date, lookback_days: int | None) -> date | None:
    """The first day of the lookback window; None without a lookback."""
    if lookback_days is None:
        return None
    if lookback_days < 0:
        raise ValueError(f"the lookback cannot be negative: {lookback_days}")
    return as_of - timedelta(days=lookback_days)


def recent_batches(settlements: DataFrame, cutoff: date | None) -> DataFrame:
    """The batches dated on or after the cutoff, filtered before their lists are exploded."""
    return (
        settlements
        if cutoff is None
        else settlements.filter(F.col("settlement_date") >= cutoff)
    )


def in_dual_window(
    settled: DataFrame, cutoff: date | None, follow_updates: bool = False
) -> DataFrame:
    """Stored payments created *or* settled on or after the cutoff, so late settlements are caught.

    With `follow_updates`, those that were updated since the cutoff count too.

    One filter with an OR would read the whole table. As two scans, the first prunes partitions
    by settlement day and the second skips old files by their statistics on the transaction day.
    """
    if cutoff is None:
        return settled
    settled_on = F.col("settlement_date")
    is_recent = F.col("transaction_date") >= cutoff
    if follow_updates:
        is_recent |= F.col("updated_at") >= utc_midnight(F.lit(cutoff))
    others = settled.filter(settled_on.isNull() | (settled_on < cutoff))
    return settled.filter(settled_on >= cutoff).unionByName(others.filter(is_recent))


def explain_dual_window(settled: DataFrame, cutoff: date) -> DataFrame:
    """The payments in the window, with the `reason`: "created", "settled" or "both"."""
    created = F.col("transaction_date") >= cutoff
    paid_out = F.col("settlement_date") >= cutoff
    reason = (
        F.when(created & paid_out, "both").when(created, "created").otherwise("settled")
    )
    return settled.filter(created | paid_out).select(
        "transaction_id", "transaction_date", "settlement_date", reason.alias("reason")
    )


def refresh_settled(
    table: Table,
    staged: DataFrame,
    settlements: DataFrame,
    cutoff: date | None,
    keep_old_settlements: bool = True,
    notes: Notes | None = None,
    digests: Table | None = None,
) -> Merge:
    """Merge every payment into the stored table, matching it with recent batches only.

    A payment that no recent batch lists keeps its stored batch if that lies before the cutoff.
    Without `keep_old_settlements` it loses it, which is what a plain windowed rebuild does and
    is offered for parity with tables that were kept that way. `digests` is as in `merge_into`.

    Every payment is first compared by its hashes, and only the doubtful ones are matched and merged. That step
    is left out with `digests`, which need no shuffle, and where older settlements are lost, which alters most rows.
    """
    batches = recent_batches(settlements, cutoff)
    doubtful = None
    delta = transactions_settled(staged, batches)
    if (
        digests is None
        and (keep_old_settlements or cutoff is None)
        and _is_stored_alike(table, delta)
    ):
        doubtful = materialize_in_small_tasks(
            _doubtful_payments(table.read(), staged, batches, cutoff)
        )
        delta = transactions_settled(staged, batches, doubtful)
    on_match = (
        _keep_batch_before(cutoff)
        if keep_old_settlements and cutoff is not None
        else None
    )
    return merge_into(
        table,
        delta,
        "transaction_id",
        on_match=on_match,
        old_columns=BATCH_COLUMNS,
        restates_table=True,
        among=doubtful,
        keys_are_unique=True,
        digests=digests,
        notes=notes,
    )


def refresh_report(
    table: Table,
    settled: DataFrame,
    merchants: DataFrame,
    cutoff: date | None,
    follow_updates: bool = False,
    notes: Notes | None = None,
) -> Merge:
    """Merge the payments in the dual window into the stored report.

    Other rows stay as they are, so a late chargeback on an old sale without a recent batch is
    missed unless `follow_updates` is set; `report_drift` finds such rows.
    """
    delta = revenue_report(in_dual_window(settled, cutoff, follow_updates), merchants)
    doubtful = None
    if cutoff is None and _is_stored_alike(table, delta):
        doubtful = materialize_in_small_tasks(
            doubtful_keys(table.read(), delta, "transaction_id")
        )
        delta = probably_among(delta, doubtful, "transaction_id")
    return merge_into(
        table,
        delta,
        "transaction_id",
        restates_table=cutoff is None,
        among=doubtful,
        notes=notes,
    )


def report_drift(kept: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Where an incrementally kept report differs from a rebuilt one, and the revenue at stake.

    `drift` is "missing" from the kept report, "leftover" in it, or "stale".
    """
    old, new = F.col("old"), F.col("new")
    drift = (
        F.when(old.isNull(), "missing")
        .when(new.isNull(), "leftover")
        .otherwise("stale")
    )
    differing = [
        F.when(~old[name].eqNullSafe(new[name]), name) for name in sorted(kept.columns)
    ]
    return differences(kept, rebuilt, "transaction_id").select(
        "transaction_id",
        drift.alias("drift"),
        F.when(drift == "stale", F.concat_ws(",", *differing)).alias(
            "differing_columns"
        ),
        or_zero(or_zero(new["revenue_impact"]) - or_zero(old["revenue_impact"])).alias(
            "revenue_gap"
        ),
    )


def lookback_coverage(
    transaction_changes: DataFrame,
    settlement_changes: DataFrame,
    lookbacks: Sequence[int],
) -> DataFrame:
    """The share of each feed's changes that a run on their day would catch, per lookback."""

    def coverage(feed: str, changes: DataFrame, row_day: Column) -> DataFrame:
        age = F.datediff(utc_day(F.col("changed_at")), row_day)
        ages = (
            changes.filter(~F.col("deleted"))
            .select("change_id", age.alias("age"))
            .distinct()
        )
        caught = [
            F.struct(
                F.lit(days).alias("lookback_days"),
                F.count_if(F.col("age") <= days).alias("caught"),
            )
            for days in lookbacks
        ]
        totals = ages.agg(
            F.count("*").alias("changes"), F.array(*caught).alias("caught")
        )
        return totals.select(F.lit(feed).alias("feed"), "changes", F.inline("caught"))

    feeds = [
        coverage("transactions", transaction_changes, utc_day(F.col("created_at"))),
        coverage("settlements", settlement_changes, F.col("settlement_date")),
    ]
    return union_all(feeds).select(
        "feed",
        "lookback_days",
        "changes",
        "caught",
        F.try_divide("caught", "changes").alias("coverage"),
    )


def _is_stored_alike(table: Table, delta: DataFrame) -> bool:
    return table.exists() and not schema_changes(table.version().schema, delta.schema)


def _doubtful_payments(
    stored: DataFrame, staged: DataFrame, batches: DataFrame, cutoff: date | None
) -> DataFrame:
    """All payments but those whose only version is stored, with the only batch that lists it or one that it keeps."""
    versions = with_amount_and_day(reportable(staged))
    listed = explode_settlements(batches)
    has_batch = F.greatest(*[F.isnotnull(name) for name in BATCH_COLUMNS])
    if cutoff is not None:
        has_batch &= F.isnull("settlement_date") | (F.col("settlement_date") >= cutoff)
    altered = doubtful_keys(stored.select(*STAGED_COLUMNS), versions, "transaction_id")
    return altered.union(
        doubtful_keys(
            stored.filter(has_batch).select(*listed.columns), listed, "transaction_id"
        )
    )


def _keep_batch_before(cutoff: date) -> OnMatch:
    def choose(old: Column, new: Column) -> Column:
        with_old_batch = new
        for name in BATCH_COLUMNS:
            with_old_batch = with_old_batch.withField(name, old[name])
        keeps = new["settlement_id"].isNull() & (old["settlement_date"] < cutoff)
        return F.when(keeps, with_old_batch).otherwise(new)

    return choose
