"""Measure the input and shuffle volume of Spark actions from task metrics in a dedicated event log."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from time import perf_counter
from typing import NamedTuple, TypeVar
from uuid import uuid4

from pyspark.sql import SparkSession

from settlebook.scratch import new_scratch_path
from settlebook.session import default_settings
from settlebook.sources.files import Folder

T = TypeVar("T")

# Local property that tags a measured action's stages, so that concurrent jobs are not counted.
_METERING_PROPERTY = "settlebook_metered"

_EVENT_SCHEMA = f"""
    `Stage Info` struct<`Stage ID`: long>, Properties struct<{_METERING_PROPERTY}: string>, `Stage ID` long,
    `Task Metrics` struct<
        `Input Metrics`: struct<`Records Read`: long, `Bytes Read`: long>,
        `Shuffle Write Metrics`: struct<`Shuffle Records Written`: long, `Shuffle Bytes Written`: long>>"""

# Disable vectored reads: they run on other threads, so task metrics miss their bytes.
_READ_METRICS_CONF = {"parquet.hadoop.vectored.io.enabled": "false"}


class ResourceUsage(NamedTuple):
    """Resource usage of one action. Rows skipped by a scan are excluded, and every task attempt is counted."""

    seconds: float
    rows_read: int = 0
    bytes_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0


def measure_actions(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[tuple[T, ResourceUsage]]:
    """Run the actions sequentially and return a (result, usage) pair for each."""
    log_dir = Folder(spark, new_scratch_path(spark, "events"))
    runs = {}
    with _capture_event_log(log_dir), default_settings(spark, _READ_METRICS_CONF):
        for action in actions:
            run_id, start = uuid4().hex, perf_counter()
            spark.sparkContext.setLocalProperty(_METERING_PROPERTY, run_id)
            try:
                runs[run_id] = action(), perf_counter() - start
            finally:
                spark.sparkContext.setLocalProperty(_METERING_PROPERTY, None)

    events = spark.read.schema(_EVENT_SCHEMA).json(log_dir.path)
    stages = events.select("`Stage Info`.*", "Properties.*").dropna().distinct()
    tasks = events.select(
        "Stage ID",
        "`Task Metrics`.`Input Metrics`.*",
        "`Task Metrics`.`Shuffle Write Metrics`.*",
    )
    totals_df = (
        tasks.join(stages, "Stage ID")
        .groupBy(_METERING_PROPERTY)
        .sum(*tasks.columns[1:])
        .fillna(0)
    )
    totals = {run_id: counts for run_id, *counts in totals_df.collect()}
    return [
        (result, ResourceUsage(seconds, *totals.get(run_id, ())))
        for run_id, (result, seconds) in runs.items()
    ]


@contextmanager
def _capture_event_log(folder: Folder) -> Iterator[None]:
    """Write Spark events to `folder` while the context is active, whether or not event logging is enabled."""
    context = folder.spark.sparkContext._jsc.sc()
    jvm = folder.spark._jvm
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    folder.create_text("_started", "")
    listener = getattr(jvm, "org.apache.spark.scheduler.EventLoggingListener")(
        "events",
        getattr(jvm, "scala.Option").empty(),
        getattr(jvm, "org.apache.hadoop.fs.Path")(folder.path).toUri(),
        log_conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield
        context.listenerBus().waitUntilEmpty(120_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()
