"""Single entry point for building, refreshing and testing the materialized models.

Every write is atomic and every step is idempotent, so an interrupted run can be completed by
rerunning it with the same arguments.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.metrics.definitions import aggregate_exprs, metric_expr
from settlebook.models.dictionary import with_column_comments
from settlebook.models.graph import MODEL_DEFINITIONS, MODEL_DEPENDENCIES, ModelInputs
from settlebook.models.staging import publish_view, stage_merchants, stage_transactions
from settlebook.plans.incremental import (
    LOOKBACK_DAYS,
    lookback_cutoff,
    refresh_report,
    refresh_settled,
)
from settlebook.quality.suite import DataQualityError, Inspection, declared_checks
from settlebook.session import default_settings
from settlebook.sources.extracts import MERCHANTS, TRANSACTIONS, Extract
from settlebook.sources.layout import Observer
from settlebook.sources.loading import Deliveries, LoadReport, load_deliveries
from settlebook.sources.tables import VersionMetadata
from settlebook.sources.upserts import MergeSummary
from settlebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LAYERS = {
    "staging": ("stg_transactions", "stg_merchants"),
    "intermediate": ("transactions_settled",),
    "marts": ("revenue_report", "merchant_summary"),
    "all": tuple(MODEL_DEPENDENCIES),
}

# Models merged by an incremental run, and models rebuilt on every run.
MERGED_MODELS = ("transactions_settled", "revenue_report")
REBUILT_MODELS = ("merchant_summary", "time_spine")

# Without this, Spark keeps shuffle files until the next driver GC, so they accumulate across runs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class ModelOutcome:
    """A model's run status: "built", or "passed", "failed" or "skipped" when testing is enabled."""

    model: str
    outcome: str
    row_count: int | None = None
    failed_checks: int | None = None
    failures: int | None = None


@dataclass(frozen=True)
class RunResult:
    """The outcome of each selected model, with merge summaries for the incremental models."""

    outcomes: dict[str, ModelOutcome]
    merges: dict[str, MergeSummary]
    loads: tuple[LoadReport, ...] = ()

    @property
    def failed_models(self) -> list[str]:
        return [
            model
            for model, result in self.outcomes.items()
            if result.outcome == "failed"
        ]

    def raise_for_failure(self) -> None:
        if self.failed_models:
            raise DataQualityError(
                f"models failed their checks: {', '.join(self.failed_models)}"
            )


def run_models(
    warehouse: Warehouse,
    extract: Extract,
    as_of: date,
    *,
    lookback_days: int | None = LOOKBACK_DAYS,
    full_refresh: bool = False,
    select: Collection[str] = ("all",),
    test: bool = False,
    keep_old_settlements: bool = True,
    follow_updates: bool = False,
) -> RunResult:
    """Refresh the selected layers or models from `extract`.

    Settled transactions and the report are merged within the lookback window, or over all history
    if `lookback_days` is None. They are rebuilt with `full_refresh` or if the table does not exist;
    only a rebuild propagates source deletes. The merchant summary and time spine are always rebuilt.

    With `test`, each model is validated before its downstream models are built. A failure skips
    the downstream models and leaves their tables unchanged.

    See `refresh_settled` for `keep_old_settlements` and `refresh_report` for `follow_updates`.
    """
    cutoff = lookback_cutoff(as_of, lookback_days)
    runner = _ModelRunner(
        warehouse,
        extract,
        as_of,
        cutoff,
        full_refresh,
        keep_old_settlements,
        follow_updates,
    )
    outcomes: dict[str, ModelOutcome] = {}
    for model in resolve_model_selection(select):
        parent_outcomes = [
            outcomes[parent].outcome
            for parent in MODEL_DEPENDENCIES[model]
            if parent in outcomes
        ]
        if "failed" in parent_outcomes or "skipped" in parent_outcomes:
            outcomes[model] = ModelOutcome(model, "skipped")
        elif test:
            outcomes[model] = runner.build_and_test(model)
        else:
            runner.build(model)
            outcomes[model] = ModelOutcome(model, "built")
        log.info("%s: %s", model, outcomes[model].outcome)
    return RunResult(outcomes, runner.merges)


def load_and_build(
    warehouse: Warehouse, deliveries: Deliveries, as_of: date
) -> RunResult:
    """Run the full pipeline: overwrite the raw tables from CSV, then rebuild and test every model."""
    load_reports = load_deliveries(warehouse, deliveries)
    result = run_models(
        warehouse, warehouse.extract(), as_of, full_refresh=True, test=True
    )
    return replace(result, loads=tuple(load_reports))


def catch_up(
    warehouse: Warehouse,
    extract_as_of: Callable[[date], Extract],
    start_date: date,
    end_date: date,
    lookback_days: int | None = LOOKBACK_DAYS,
) -> DataFrame:
    """Backfill the daily incremental runs from `start_date` through `end_date`, and return the run log.

    As in any run, missing tables are built in full. The merchant summary and time spine are rebuilt
    once, after the last day. The report's as-of date is committed atomically with its data as a
    checkpoint, so an interrupted backfill resumes on the correct day, even if it stopped before
    updating the run log.
    """
    if end_date < start_date:
        raise ValueError(
            f"a catch-up cannot end on {end_date}, before its start on {start_date}"
        )
    for as_of in (
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ):
        as_of_iso = as_of.isoformat()
        if warehouse.run_log.version().notes.get("as_of", "") >= as_of_iso:
            continue
        if warehouse.report.version().notes.get("as_of") != as_of_iso:
            run_models(
                warehouse,
                extract_as_of(as_of),
                as_of,
                lookback_days=lookback_days,
                select=MERGED_MODELS,
            )
        report_metadata = warehouse.report.version().notes
        totals_df = warehouse.report.read().agg(
            F.lit(as_of).alias("as_of"),
            F.count("*").alias("row_count"),
            # A full build records no insert count, since it inserts every row.
            F.coalesce(
                F.lit(report_metadata["inserted"]).cast("long"), F.count("*")
            ).alias("inserted"),
            F.lit(report_metadata["updated"]).cast("long").alias("updated"),
            *aggregate_exprs(["net_revenue", "fee_income"]),
        )
        warehouse.run_log.append(totals_df, notes={"as_of": as_of_iso})
    latest_as_of = date.fromisoformat(warehouse.report.version().notes["as_of"])
    run_models(warehouse, Extract.of(), latest_as_of, select=REBUILT_MODELS)
    return warehouse.run_log.read().filter(F.col("as_of").between(start_date, end_date))


def control_totals(report_df: DataFrame) -> DataFrame:
    """Return daily counts and sums, used to verify that a recovered run neither lost nor duplicated rows."""
    return report_df.groupBy("transaction_date").agg(
        metric_expr("total_transactions").alias("row_count"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count("settlement_id").alias("settled"),
        *aggregate_exprs(["net_revenue", "fee_income"]),
    )


def resolve_model_selection(select: Collection[str]) -> list[str]:
    """Expand layer and model names into a list of models in build order."""
    if unknown := [
        name for name in select if name not in LAYERS and name not in MODEL_DEPENDENCIES
    ]:
        raise ValueError(
            f"unknown layers or models {unknown}; choose from {[*LAYERS, *MODEL_DEPENDENCIES]}"
        )
    selected_models = {model for name in select for model in LAYERS.get(name, (name,))}
    return [model for model in MODEL_DEPENDENCIES if model in selected_models]


def read_model(warehouse: Warehouse, extract: Extract, model: str) -> DataFrame:
    """Return a staging view over `extract`, or read the model's warehouse table."""
    if model == "stg_transactions":
        return stage_transactions(extract.transactions)
    if model == "stg_merchants":
        return stage_merchants(extract.merchants)
    return warehouse.models[model].read()


def publish_models(warehouse: Warehouse) -> list[str]:
    """Register a SQL view for every model whose table exists, and return the model names.

    Each view is a snapshot as of this call. Publish again after a run to see the new rows.
    """
    source_tables = {
        "stg_transactions": warehouse.raw[TRANSACTIONS.name],
        "stg_merchants": warehouse.raw[MERCHANTS.name],
        **warehouse.models,
    }
    existing_models = [
        model for model, table in source_tables.items() if table.exists()
    ]
    for model in existing_models:
        publish_view(
            with_column_comments(read_model(warehouse, warehouse.extract(), model)),
            model,
        )
    return existing_models


@dataclass
class _ModelRunner:
    """Builds one model at a time from the stored state of its upstream models."""

    warehouse: Warehouse
    extract: Extract
    as_of: date
    cutoff: date | None
    full_refresh: bool
    keep_old_settlements: bool
    follow_updates: bool
    merges: dict[str, MergeSummary] = field(default_factory=dict)

    def build(self, model: str, observer: Observer | None = None) -> None:
        """Publish, merge or rebuild a model. Only rebuilds use `observer`, since only they write every row."""
        table = self.warehouse.models.get(model)
        with default_settings(self.warehouse.spark, _SHUFFLE_CLEANUP_CONF):
            if table is None:
                publish_view(self._read(model), model)
            elif model in MERGED_MODELS and table.exists() and not self.full_refresh:
                self.merges[model] = (
                    self._merge_settled()
                    if table is self.warehouse.settled
                    else self._merge_report()
                )
            else:
                df = MODEL_DEFINITIONS[model](
                    ModelInputs(
                        self.warehouse.spark, self.extract, self.as_of, self._read
                    )
                )
                table.replace(
                    df, {**self._notes(), "inserted": None, "updated": 0}, observer
                )

    def build_and_test(self, model: str) -> ModelOutcome:
        evaluator = Inspection(declared_checks()[model])
        self.build(model, evaluator.watch)
        summary = evaluator.count_failures(self._read(model)).first()
        failed = [check for check in summary.results if check.failures]
        for check in failed:
            log.warning(
                "%s.%s: %d failures of %s",
                model,
                check.column_name,
                check.failures,
                check.check_name,
            )
        failure_count = sum(check.failures for check in failed)
        return ModelOutcome(
            model,
            "failed" if failed else "passed",
            summary.row_count,
            len(failed),
            failure_count,
        )

    def _merge_settled(self) -> MergeSummary:
        table = self.warehouse.settled
        staged_df = self._read("stg_transactions")
        settlements_df = self.extract.settlements
        digests = (
            self.warehouse.settled_digests
            if self.warehouse.settled_digests.layout.buckets
            else None
        )
        return refresh_settled(
            table,
            staged_df,
            settlements_df,
            self.cutoff,
            self.keep_old_settlements,
            self._notes(),
            digests,
        )

    def _merge_report(self) -> MergeSummary:
        table = self.warehouse.report
        settled_df = self.warehouse.settled.read()
        merchants_df = self._read("stg_merchants")
        return refresh_report(
            table,
            settled_df,
            merchants_df,
            self.cutoff,
            self.follow_updates,
            self._notes(),
        )

    def _notes(self) -> VersionMetadata:
        return {"as_of": self.as_of.isoformat()}

    def _read(self, model: str) -> DataFrame:
        return read_model(self.warehouse, self.extract, model)
