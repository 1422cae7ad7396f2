"""Streaming monitors that detect bursts of payment attempts and gaps in the change feeds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlebook.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    time_bucket,
    utc_day,
    micros_to_seconds,
)
from settlebook.models.settled import is_reportable
from settlebook.models.staging import exclude_test_rows
from settlebook.operators.frames import prepare_skew_join_lookup, union_all
from settlebook.operators.groups import WindowGroups, apply_per_group
from settlebook.quality.checks import ERROR_AFTER, WARN_AFTER
from settlebook.sources.extracts import FEEDS
from settlebook.sources.upserts import cached
from settlebook.streaming.job import (
    StreamJob,
    append_idempotently,
    collect_distinct_days,
)

SESSION_GAP_SECONDS = 600
MIN_SESSION_ATTEMPTS = 3

_SESSION_KEYS = ["merchant_id", "customer_id"]


def sessionize_attempts(
    attempts_df: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Sessionize attempts per merchant and customer by inactivity gap, with no minimum session size."""
    created_at = F.col("created_at")
    status = F.col("status")

    def build_sessions(df: DataFrame, groups: WindowGroups) -> DataFrame:
        lagged_df = groups.running(
            groups.ignoring_copies(df),
            [created_at, "transaction_id"],
            previous={"before": created_at},
        )
        is_same_session = (
            micros_between(F.col("before"), created_at)
            <= SESSION_GAP_SECONDS * MICROS_PER_SECOND
        )
        # Among rows with the same timestamp, the one that starts the session has the earliest `before`.
        session_order = [created_at, "before", "transaction_id"]
        sessionized_df = groups.running(
            lagged_df,
            session_order,
            sums={"session": F.when(is_same_session, 0).otherwise(1)},
        )
        transactions_df = sessionized_df.groupBy(
            *_SESSION_KEYS, "session", "transaction_id"
        ).agg(
            F.min(created_at).alias("first_at"),
            F.max(created_at).alias("last_at"),
            F.bool_or(status == "failed").alias("failed"),
            F.bool_or(is_reportable(status)).alias("approved"),
        )
        return transactions_df.groupBy(*_SESSION_KEYS, "session").agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.count("*").alias("attempts"),
            F.count_if("failed").alias("failed"),
            F.count_if("approved").alias("approved"),
        )

    return apply_per_group(attempts_df, _SESSION_KEYS, build_sessions, sized_by).drop(
        "session"
    )


class RetrySessions(StreamJob):
    """Tracks bursts of payment attempts that suggest retries or card testing.

    A late-arriving row can merge two sessions of any age, so all attempts are retained, partitioned by day.
    A row only affects sessions for its merchant and customer on days within the session gap. These are
    recomputed from the days they span, and a batch touches no other partitions regardless of customer count.

    To track those spans, a session is stored in every day partition it covers, and sessions that
    cross midnight are stored even if they have too few attempts to be reported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.attempts = self.table("attempts", "day")
        self.sessions = self.table("sessions", "day")

    def prepare(self, transactions_df: DataFrame) -> DataFrame:
        attempts_df = exclude_test_rows(transactions_df).filter(
            F.col("customer_id").isNotNull()
        )
        return attempts_df.select(
            *_SESSION_KEYS,
            "created_at",
            "transaction_id",
            "status",
            utc_day(F.col("created_at")).alias("day")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        append_idempotently(self.attempts, batch_df, batch_id)
        if not self.sessions.exists():
            self.sessions.replace(
                _explode_sessions_by_day(sessionize_attempts(self.attempts.read()))
            )
            return
        created_at = F.col("created_at")
        session_gap = F.lit(timedelta(seconds=SESSION_GAP_SECONDS))
        with cached(
            prepare_skew_join_lookup(
                batch_df.select(
                    *_SESSION_KEYS,
                    _explode_date_range(
                        created_at - session_gap, created_at + session_gap
                    )
                ).distinct()
            )
        ) as affected_keys_df:
            affected_days = collect_distinct_days(affected_keys_df, "day")
            stale_df = _find_overlapping_sessions(
                self.sessions.read(affected_days), affected_keys_df
            )
            days_to_rewrite = affected_days | collect_distinct_days(
                _explode_sessions_by_day(stale_df), "day"
            )
            history_df = self.attempts.read(days_to_rewrite)
            # Sessions that overlap no affected day may be truncated here, so their stored versions are kept.
            recomputed_df = sessionize_attempts(
                history_df.join(
                    affected_keys_df.select(*_SESSION_KEYS), _SESSION_KEYS, "left_semi"
                ),
                sized_by=history_df,
            )
            unchanged_df = self.sessions.read(days_to_rewrite).join(
                stale_df, [*_SESSION_KEYS, "first_at"], "left_anti"
            )
            self.sessions.replace_partitions(
                unchanged_df.unionByName(
                    _explode_sessions_by_day(
                        _find_overlapping_sessions(
                            _explode_sessions_by_day(recomputed_df), affected_keys_df
                        )
                    )
                ),
                days_to_rewrite,
            )

    def current(self) -> DataFrame:
        is_first_day = F.col("day") == utc_day(F.col("first_at"))
        return (
            self.sessions.read()
            .filter(is_first_day & (F.col("attempts") >= MIN_SESSION_ATTEMPTS))
            .drop("day")
        )


class FeedGaps(StreamJob):
    """Tracks gaps in the three change feeds that exceed the freshness thresholds.

    Time buckets are as wide as the warning threshold, so no such gap fits inside one. The only
    state is the first and last change timestamp per bucket, a few rows per feed and day.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warn_after: timedelta = WARN_AFTER,
        error_after: timedelta = ERROR_AFTER,
    ) -> None:
        super().__init__(spark, folder)
        self.gaps = self.table("gaps")
        self.warn_seconds = int(warn_after.total_seconds())
        self.error_seconds = int(error_after.total_seconds())

    def prepare(self, *change_streams: DataFrame) -> DataFrame:
        """Aggregate changes by time bucket. Expects the transaction, settlement and merchant feeds, in that order."""
        events_df = union_all(
            stream_df.select(F.lit(feed.name).alias("feed"), "changed_at")
            for feed, stream_df in zip(FEEDS, change_streams, strict=True)
        )
        return events_df.groupBy(
            "feed", time_bucket(F.col("changed_at"), self.warn_seconds).alias("cell")
        ).agg(
            F.min("changed_at").alias("first_at"), F.max("changed_at").alias("last_at")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_last_at = F.lag("last_at").over(
            Window.partitionBy("feed").orderBy("cell")
        )
        intervals_df = batch_df.select(
            "feed",
            previous_last_at.alias("gap_start"),
            F.col("first_at").alias("gap_end"),
        )
        gap_micros = micros_between(F.col("gap_start"), F.col("gap_end"))
        status = F.when(
            gap_micros > self.error_seconds * MICROS_PER_SECOND, "error"
        ).otherwise("warn")
        gaps_df = intervals_df.filter(
            gap_micros > self.warn_seconds * MICROS_PER_SECOND
        )
        self.gaps.replace(
            gaps_df.withColumns(
                {"gap_seconds": micros_to_seconds(gap_micros), "status": status}
            )
        )

    def current(self) -> DataFrame:
        return self.gaps.read()


def _explode_sessions_by_day(sessions_df: DataFrame) -> DataFrame:
    """Return the storage layout: one row per `day` for each session that is reportable or crosses midnight."""
    first_at = F.col("first_at")
    last_at = F.col("last_at")
    retained_df = sessions_df.filter(
        (F.col("attempts") >= MIN_SESSION_ATTEMPTS)
        | (utc_day(first_at) < utc_day(last_at))
    )
    return retained_df.select("*", _explode_date_range(first_at, last_at))


def _find_overlapping_sessions(
    sessions_by_day_df: DataFrame, affected_keys_df: DataFrame
) -> DataFrame:
    """Return the distinct sessions that overlap an affected day for their merchant and customer."""
    return (
        sessions_by_day_df.join(affected_keys_df, [*_SESSION_KEYS, "day"], "left_semi")
        .drop("day")
        .distinct()
    )


def _explode_date_range(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(utc_day(start), utc_day(end))).alias("day")
