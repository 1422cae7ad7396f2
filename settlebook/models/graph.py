"""Model dependency graph and full-refresh definitions."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from settlebook.models.marts import merchant_summary, revenue_report, time_spine
from settlebook.models.settled import transactions_settled
from settlebook.models.staging import stage_merchants, stage_transactions
from settlebook.sources.extracts import Extract

# Maps each model to its direct upstream models, in topological order.
MODEL_DEPENDENCIES = {
    "stg_transactions": (),
    "stg_merchants": (),
    "transactions_settled": ("stg_transactions",),
    "revenue_report": ("transactions_settled", "stg_merchants"),
    "merchant_summary": ("revenue_report",),
    "time_spine": (),
}


@dataclass(frozen=True)
class ModelInputs:
    """Inputs to a model definition: raw tables, the run date and a `model` lookup for upstream models by name."""

    spark: SparkSession
    extract: Extract
    as_of: date
    model: Callable[[str], DataFrame]


ModelDefinition = Callable[[ModelInputs], DataFrame]

MODEL_DEFINITIONS: dict[str, ModelDefinition] = {
    "stg_transactions": lambda inputs: stage_transactions(inputs.extract.transactions),
    "stg_merchants": lambda inputs: stage_merchants(inputs.extract.merchants),
    "transactions_settled": lambda inputs: transactions_settled(
        inputs.model("stg_transactions"), inputs.extract.settlements
    ),
    "revenue_report": lambda inputs: revenue_report(
        inputs.model("transactions_settled"), inputs.model("stg_merchants")
    ),
    "merchant_summary": lambda inputs: merchant_summary(inputs.model("revenue_report")),
    "time_spine": lambda inputs: time_spine(inputs.spark, inputs.as_of),
}


def get_model_and_downstream(model_name: str) -> list[str]:
    """Return a model and all its direct and transitive dependents, in topological order."""
    if model_name not in MODEL_DEPENDENCIES:
        raise ValueError(
            f"unknown model {model_name!r}; choose from {list(MODEL_DEPENDENCIES)}"
        )
    selected_models = [model_name]
    for candidate, dependencies in MODEL_DEPENDENCIES.items():
        if set(dependencies) & set(selected_models):
            selected_models.append(candidate)
    return selected_models
