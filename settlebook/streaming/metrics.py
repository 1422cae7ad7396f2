"""Streaming jobs that update metrics incrementally as transaction statuses change.

Spark's streaming aggregations do not support retractions, so each job maintains a *ledger* with
the current version of every transaction. Merging a batch into it yields the retracted versions
and their replacements, and only that delta is applied to the metrics. The metrics are committed
before the ledger so that a batch replayed after a restart produces the same delta.
"""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.functions.dates import in_dates, truncate_to_utc_hour, utc_midnight
from settlebook.functions.money import cents_to_brl
from settlebook.metrics.definitions import (
    additive_components,
    aggregate_exprs,
    rollup_exprs,
)
from settlebook.metrics.questions import CHARGEBACK_THRESHOLD
from settlebook.models.marts import with_revenue_impact
from settlebook.models.settled import filter_reportable
from settlebook.sizing import estimate_shuffle_partitions
from settlebook.sources.tables import Table
from settlebook.sources.upserts import MergeSummary
from settlebook.streaming.ingest import CHANGE_ORDER, union_with_changes
from settlebook.streaming.job import (
    TransactionJob,
    update_totals_idempotently,
    build_dated_versions,
)

ALERT_WINDOW_DAYS = 7


class LedgerJob(TransactionJob):
    """Base class for jobs that derive metrics from a transaction ledger."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ledger = self.table("ledger", "transaction_date")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def apply_changes(changes_df: DataFrame, merge_summary: MergeSummary) -> None:
            retraction = F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row"))
            insertion = F.struct(F.lit(1).alias("sign"), F.col("new").alias("row"))
            signed_df = changes_df.select(
                F.inline(F.array(retraction, insertion))
            ).filter(F.col("row").isNotNull())
            self.apply(signed_df.select("sign", "row.*"), merge_summary, batch_id)

        self.merge(self.ledger, batch_df, before_write=apply_changes)

    @abstractmethod
    def apply(
        self, signed_df: DataFrame, merge_summary: MergeSummary, batch_id: int
    ) -> None:
        """Update the metrics from ledger retractions (`sign` -1) and insertions (`sign` 1)."""


class HourlyMetrics(LedgerJob):
    """Revenue, volume and chargebacks per UTC hour and payment method."""

    keys = ("hour_start", "payment_method")
    metrics = (
        "net_revenue",
        "gross_volume",
        "total_transactions",
        "chargeback_volume",
        "chargeback_rate",
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.totals = self.table("hourly_metrics", "week")

    def prepare(self, transactions_df: DataFrame) -> DataFrame:
        hour_start = truncate_to_utc_hour(F.col("created_at")).alias("hour_start")
        return build_dated_versions(
            filter_reportable(transactions_df),
            *self.order,
            "status",
            hour_start,
            "payment_method",
            "amount_cents"
        )

    def apply(
        self, signed_df: DataFrame, merge_summary: MergeSummary, batch_id: int
    ) -> None:
        _update_weekly_totals(self.totals, signed_df, self.keys, self.metrics, batch_id)

    def current(self) -> DataFrame:
        return self.totals.read().groupBy(*self.keys).agg(*rollup_exprs(self.metrics))


class MerchantKpis(LedgerJob):
    """Merchant KPIs updated from the change feed, including late refunds, chargebacks and deletes.

    Totals are partitioned by transaction week, so a batch rewrites only the affected weeks regardless of merchant count.
    """

    order = CHANGE_ORDER
    metrics = (
        "total_transactions",
        "net_revenue",
        "chargeback_volume",
        "chargeback_rate",
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.totals = self.table("merchant_kpis", "week")

    def prepare(
        self, raw_transactions_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        versions_df = union_with_changes(
            filter_reportable(raw_transactions_df), changes_df
        )
        return build_dated_versions(
            versions_df, *self.order, "status", "deleted", "merchant_id", "amount_cents"
        )

    def apply(
        self, signed_df: DataFrame, merge_summary: MergeSummary, batch_id: int
    ) -> None:
        payments_df = filter_reportable(signed_df.filter(~F.col("deleted")))
        _update_weekly_totals(
            self.totals, payments_df, ["merchant_id"], self.metrics, batch_id
        )

    def current(self) -> DataFrame:
        kpis_df = (
            self.totals.read().groupBy("merchant_id").agg(*rollup_exprs(self.metrics))
        )
        return kpis_df.withColumnsRenamed(
            {"net_revenue": "total_revenue", "chargeback_volume": "chargebacks"}
        )


class ChargebackAlerts(LedgerJob):
    """Alerts for merchants whose chargeback rate exceeds the threshold in a midnight-aligned sliding window.

    Only windows that contain a changed date are recomputed, from the ledger partitions they cover.
    """

    metrics = ("total_transactions", "chargeback_volume", "chargeback_rate")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_days: int = ALERT_WINDOW_DAYS,
        threshold: float = CHARGEBACK_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        self.alerts = self.table("alerts", "window_day")
        self.window_days = window_days
        self.limit = threshold

    def prepare(self, transactions_df: DataFrame) -> DataFrame:
        return build_dated_versions(
            filter_reportable(transactions_df), *self.order, "status", "merchant_id"
        )

    def apply(
        self, signed_df: DataFrame, merge_summary: MergeSummary, batch_id: int
    ) -> None:
        offsets = [timedelta(days=n) for n in range(self.window_days)]
        affected_windows = {
            day - offset for day in merge_summary.days for offset in offsets
        }
        if self.ledger.exists():
            existing_df = self.ledger.read(
                {start + offset for start in affected_windows for offset in offsets}
            )
            signed_df = signed_df.unionByName(existing_df.withColumn("sign", F.lit(1)))

        window_starts = F.array(
            *[F.date_sub("transaction_date", n) for n in range(self.window_days)]
        )
        alerts_df = (
            _aggregate_signed_totals(
                signed_df, ["merchant_id", "transaction_date"], self.metrics
            )
            # Rows are already aggregated by merchant and day. Repartitioning here avoids shuffling every window.
            # The explode then multiplies the rows, so AQE must not coalesce partitions that look small.
            .repartition(estimate_shuffle_partitions(signed_df), "merchant_id")
            .withColumn("window_day", F.explode(window_starts))
            .groupBy("merchant_id", "window_day")
            .agg(*rollup_exprs(self.metrics))
            .filter(
                in_dates("window_day", affected_windows)
                & (F.col("chargeback_rate") > self.limit)
            )
        )
        self.alerts.replace_partitions(alerts_df, affected_windows)

    def current(self) -> DataFrame:
        return self.alerts.read().select(
            "merchant_id",
            utc_midnight(F.col("window_day")).alias("window_start"),
            F.col("total_transactions").alias("transactions"),
            F.col("chargeback_volume").alias("chargebacks"),
            "chargeback_rate",
        )


def _update_weekly_totals(
    table: Table,
    signed_df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    batch_id: int,
) -> None:
    derived_cols = {
        "amount_brl": cents_to_brl(F.col("amount_cents")),
        "week": F.trunc("transaction_date", "week"),
    }
    deltas_df = _aggregate_signed_totals(
        with_revenue_impact(signed_df.withColumns(derived_cols)),
        [*keys, "week"],
        metrics,
    )
    update_totals_idempotently(table, deltas_df, keys, "total_transactions", batch_id)


def _aggregate_signed_totals(
    signed_df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Aggregate the metrics' additive components by key and sign, negating the totals for retractions."""
    components = additive_components(metrics)
    totals_df = signed_df.groupBy(*keys, "sign").agg(*aggregate_exprs(components))
    return totals_df.select(
        *keys,
        *[
            F.when(F.col("sign") > 0, F.col(c)).otherwise(-F.col(c)).alias(c)
            for c in components
        ]
    )
