"""Propose missing payments for settlement batches whose payout exceeds their listed payments.

Each batch covers one payment method, and a payment's method, merchant and weekday determine its
expected settlement date. Candidates are therefore unsettled payments, blocked by method and due date.
Each day's batches are filled in merchant and time order, so payments that went missing together are
consecutive in that order. If a batch lists no payments, its method is inferred from its fee rate,
falling back to all other methods if that yields no match.

Only payments that match a shortfall to the cent are proposed. To avoid a cross join of batches and
candidates, sums are equi-joined to shortfalls on amount, and ties are paired by row number.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.functions.money import cents_to_brl
from settlebook.learning.settlement_delay import SettlementDelayModel
from settlebook.models.settled import join_batch_payments, with_settlement_delay
from settlebook.operators.frames import union_all
from settlebook.operators.groups import WindowGroups, apply_per_group
from settlebook.operators.latest import latest_per_key
from settlebook.scratch import materialize

# An exact amount match is enough to accept a single payment that settles up to this many days late or early.
MAX_DATE_OFFSET_DAYS = 1

_BLOCKING_KEYS = ["payment_method", "due_date"]
_BATCHING_ORDER = ["merchant_id", "created_at", "transaction_id"]
_PAYMENT_COLUMNS = [*_BATCHING_ORDER, "payment_method", "amount_cents"]


def propose_batch_matches(
    payments: DataFrame,
    settlements: DataFrame,
    max_offset_days: int = MAX_DATE_OFFSET_DAYS,
) -> DataFrame:
    """Propose at most one batch per unsettled payment. A batch's proposals sum to its `shortfall`.

    The shortfall is the payout in excess of the listed payments. `basis` is "amount" for a single-payment
    match and "sum" for a run of consecutive payments. `confidence` is the probability of a correct match,
    assuming all candidates and batches with that amount are equally likely.
    """
    payments = payments.withColumn("payment_method", F.lower(F.trim("payment_method")))
    delays = with_settlement_delay(payments, settlements)
    history = materialize(
        delays.select(*_PAYMENT_COLUMNS, "transaction_date", "delay_days")
    )
    listed = join_batch_payments(history.select(*_PAYMENT_COLUMNS), settlements).filter(
        F.col("amount_cents").isNotNull()
    )
    listed = materialize(
        listed.select(
            *_PAYMENT_COLUMNS,
            "settlement_id",
            F.col("settlement_date").alias("due_date")
        )
    )
    unsettled = materialize(_with_preceding_batch(_estimate_due_dates(history), listed))
    shortfall_batches = materialize(_find_batches_with_shortfall(listed, settlements))

    matchers = [
        partial(_match_single_payments, days_late=0),
        *[
            partial(
                _match_consecutive_payments, order=list(map(direction, _BATCHING_ORDER))
            )
            for direction in (F.asc, F.desc)
        ],
        *[
            partial(_match_single_payments, days_late=days)
            for offset in range(1, max_offset_days + 1)
            for days in (offset, -offset)
        ],
        partial(_match_single_payments, days_late=0, any_method=True),
        partial(
            _match_consecutive_payments,
            order=list(map(F.asc, _BATCHING_ORDER)),
            any_method=True,
        ),
    ]
    matches = []
    for matcher in matchers:
        matches.append(materialize(matcher(unsettled, shortfall_batches)))
        unsettled = unsettled.join(matches[-1], "transaction_id", "left_anti")
        shortfall_batches = shortfall_batches.join(
            matches[-1], "settlement_id", "left_anti"
        )

    return union_all(matches).select(
        "transaction_id",
        "settlement_id",
        "merchant_id",
        cents_to_brl(F.col("amount_cents")).alias("amount_brl"),
        (F.col("shortfall") / 100).cast("decimal(29,2)").alias("shortfall"),
        "basis",
        "confidence",
    )


def _estimate_due_dates(history: DataFrame) -> DataFrame:
    """Return unsettled payments with a `due_date` based on the most common delay for their method, terms and weekday."""
    group_keys = ["payment_method", "terms", "weekday"]
    predicted = SettlementDelayModel.fit(history).predict(history)
    predicted = predicted.withColumns(
        {"terms": F.round("predicted_days"), "weekday": F.weekday("transaction_date")}
    )
    modal_delays = materialize(
        predicted.groupBy(*group_keys).agg(
            F.mode("delay_days", deterministic=True).alias("usual")
        )
    )
    unsettled = predicted.filter(
        F.col("delay_days").isNull() & (F.col("amount_cents") > 0)
    ).join(modal_delays, group_keys)
    due_date = F.date_add("transaction_date", F.coalesce("usual", "terms").cast("int"))
    return materialize(unsettled.select(*_PAYMENT_COLUMNS, due_date.alias("due_date")))


def _with_preceding_batch(waiting: DataFrame, listed: DataFrame) -> DataFrame:
    """Add `after_batch`: the batch of the last listed payment preceding each unsettled payment in its block."""

    def add_previous_batch(df: DataFrame, groups: WindowGroups) -> DataFrame:
        return groups.running(
            df,
            [*_BATCHING_ORDER, "settlement_id"],
            previous={"after_batch": F.col("settlement_id")},
        )

    combined = apply_per_group(
        union_all([listed, waiting], pad=True), _BLOCKING_KEYS, add_previous_batch
    )
    return (
        combined.filter(F.col("settlement_id").isNull())
        .drop("settlement_id")
        .fillna("", ["after_batch"])
    )


def _find_batches_with_shortfall(
    listed: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Return batches with a positive `shortfall` in cents. `guessed` flags an inferred payment method."""
    listed_totals = listed.groupBy("settlement_id").agg(
        F.sum(F.col("amount_cents").cast("decimal(19,0)")).alias("listed"),
        F.mode("payment_method", deterministic=True).alias("payment_method"),
    )
    gross_payout = F.col("net_amount_cents").cast("decimal(19,0)") + F.col(
        "fee_amount_cents"
    )
    batches = materialize(
        settlements.drop("transaction_ids")
        .dropDuplicates(["settlement_id"])
        .join(listed_totals, "settlement_id", "left")
        .select(
            "settlement_id",
            F.col("settlement_date").alias("due_date"),
            (gross_payout - F.coalesce("listed", F.lit(0))).alias("shortfall"),
            F.try_divide(F.col("fee_amount_cents").cast("double"), gross_payout).alias(
                "fee_rate"
            ),
            "payment_method",
        )
    )
    method = F.coalesce("payment_method", _infer_method_from_fee_rate(batches)).alias(
        "payment_method"
    )
    is_inferred = F.col("payment_method").isNull().alias("guessed")
    return batches.filter(F.col("shortfall") > 0).select(
        "settlement_id", "due_date", "shortfall", method, is_inferred
    )


def _infer_method_from_fee_rate(batches: DataFrame) -> Column:
    """Infer the method of a batch with no listed payments from the nearest median fee rate.

    Median rates are rounded to three decimals. If several methods share a rate, the most frequent is used.
    """
    median_rate = F.round(
        F.percentile_approx(F.least(F.abs("fee_rate"), F.lit(1.0)), 0.5), 3
    ).alias("rate")
    labelled = batches.dropna(subset=["payment_method", "fee_rate"])
    method_stats = labelled.groupBy("payment_method").agg(
        median_rate, F.count("*").alias("batches")
    )
    method_by_rate = method_stats.groupBy("rate").agg(
        F.max_by("payment_method", F.struct("batches", "payment_method"))
    )
    distances = [
        F.struct(
            F.abs(F.col("fee_rate") - rate).alias("distance"),
            F.lit(method).alias("method"),
        )
        for rate, method in method_by_rate.collect()
    ]
    return (
        F.array_min(F.array(*distances))["method"]
        if distances
        else F.lit(None).cast("string")
    )


def _match_single_payments(
    waiting: DataFrame, short: DataFrame, days_late: int, any_method: bool = False
) -> DataFrame:
    candidates = waiting.withColumns(
        {"due_date": F.date_add("due_date", days_late), "cents": F.col("amount_cents")}
    )
    return _select_proposals(_match_by_amount(candidates, short, any_method), "amount")


def _match_consecutive_payments(
    waiting: DataFrame, short: DataFrame, order: list[Column], any_method: bool = False
) -> DataFrame:
    """Among payments with the same preceding batch, match the longest prefix in `order` that sums to a shortfall."""
    run_keys = [*_BLOCKING_KEYS, "after_batch"]
    cents = F.col("amount_cents").cast("decimal(19,0)")

    def add_running_totals(df: DataFrame, groups: WindowGroups) -> DataFrame:
        return groups.running(df, order, sums={"cents": cents, "length": F.lit(1)})

    prefix_sums = materialize(apply_per_group(waiting, run_keys, add_running_totals))
    longest_matches = latest_per_key(
        _match_by_amount(prefix_sums.filter(F.col("length") > 1), short, any_method),
        run_keys,
        ["length"],
    )
    cutoffs = longest_matches.select(
        *run_keys,
        F.col("length").alias("last"),
        "settlement_id",
        "shortfall",
        "confidence"
    )
    return _select_proposals(
        prefix_sums.join(materialize(cutoffs), run_keys).filter(
            F.col("length") <= F.col("last")
        ),
        "sum",
    )


def _match_by_amount(
    candidates: DataFrame, short: DataFrame, any_method: bool
) -> DataFrame:
    """Within each block, join the nth candidate with a given `cents` value to the nth batch with that shortfall.

    With `any_method`, match only batches with an inferred method and drop the method from the join keys.
    """
    join_keys = [*_BLOCKING_KEYS, "cents"]
    if any_method:
        join_keys, short = ["due_date", "cents"], short.filter("guessed").drop(
            "payment_method"
        )

    def rank_within_amount(
        df: DataFrame, amount_column: str, id_column: str, count_column: str
    ) -> DataFrame:
        def add_rank_and_count(group_df: DataFrame, groups: WindowGroups) -> DataFrame:
            return groups.totals(
                groups.running(group_df, [id_column], sums={"place": F.lit(1)}),
                **{count_column: F.count("*")}
            )

        return apply_per_group(
            df.withColumn("cents", F.col(amount_column).cast("decimal(30,0)")),
            join_keys,
            add_rank_and_count,
        )

    pairs = rank_within_amount(
        candidates, "cents", "transaction_id", "candidates"
    ).join(
        rank_within_amount(short, "shortfall", "settlement_id", "rivals"),
        [*join_keys, "place"],
    )
    return pairs.withColumn("confidence", 1 / F.greatest("candidates", "rivals"))


def _select_proposals(pairs: DataFrame, basis: str) -> DataFrame:
    columns = [
        "transaction_id",
        "settlement_id",
        "merchant_id",
        "amount_cents",
        "shortfall",
        "confidence",
    ]
    return pairs.select(*columns, F.lit(basis).alias("basis"))
