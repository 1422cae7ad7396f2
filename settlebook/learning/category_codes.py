"""Predict a merchant category code (MCC) from the merchant's name and typical ticket size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.operators.frames import prepare_skew_join_lookup
from settlebook.scratch import materialize

# Portuguese accented letters and their ASCII equivalents.
_ACCENTED = "áàâãäçéèêëíìîïóòôõöúùûü"
_UNACCENTED = "aaaaaceeeeiiiiooooouuuu"

# Additive smoothing: the pseudocount added to every (term, code) pair.
_SMOOTHING = 0.1


def extract_merchant_terms(merchants: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add `terms`: the trade name's tokens plus a bucket for the merchant's typical amount."""
    log_amount = F.log1p(F.abs(F.col("amount_cents").cast("double")))
    ticket_bands = transactions.groupBy("merchant_id").agg(
        F.round(F.avg(log_amount) * 2).cast("int").alias("band")
    )
    ticket_term = F.array(F.concat_ws(":", F.lit("ticket"), "band"))
    enriched = merchants.join(ticket_bands, "merchant_id", "left")
    return enriched.select(
        *merchants.columns,
        F.array_union(_tokenize_name(F.col("trade_name")), ticket_term).alias("terms")
    )


def predict_mcc_codes(training: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Add `predicted_mcc` to `unlabelled` using naive Bayes; null if the training set is empty.

    Both inputs come from `extract_merchant_terms`. Existing codes in `unlabelled` are ignored. The model is
    a table of (term, code) counts joined to the merchants, so the vocabulary size is not capped.
    """
    pairs = training.select(
        F.col("mcc_code").alias("code"), F.explode("terms").alias("term")
    )
    counts = materialize(pairs.groupBy("term", "code").agg(F.count("*").alias("seen")))
    # The + 1 accounts for an implicit term shared by every merchant.
    vocab_size = counts.select("term").distinct().count() + 1
    total_terms = F.sum(F.size("terms") + 1)
    code_stats = training.groupBy(F.col("mcc_code").alias("code")).agg(
        F.log(F.count("*")).alias("prior"),
        F.log(_SMOOTHING / (total_terms + _SMOOTHING * vocab_size)).alias("unseen"),
    )
    code_stats = materialize(code_stats)

    # Each in-vocabulary term adds the zero-count log-likelihood, plus a gain that grows with its count for the code.
    score = F.round(
        F.col("prior") + F.col("known") * F.col("unseen") + F.col("earned"), 9
    )
    best_code = F.min_by("code", F.struct(-score, "code"))
    terms = materialize(
        unlabelled.select("merchant_id", F.explode("terms").alias("term"))
    )
    vocab = prepare_skew_join_lookup(
        counts.select("term", F.lit(True).alias("learned")).distinct()
    )
    in_vocab_counts = (
        terms.join(vocab, "term", "left")
        .groupBy("merchant_id")
        .agg(F.count("learned").alias("known"))
    )
    in_vocab_counts = materialize(in_vocab_counts)
    log_gain = F.sum(F.log1p(F.col("seen") / _SMOOTHING)).alias("earned")
    matched_codes = (
        terms.join(counts, "term")
        .groupBy("merchant_id", "code")
        .agg(log_gain)
        .join(in_vocab_counts, "merchant_id")
    )

    # With zero gain, the most likely code depends only on the number of in-vocabulary terms.
    count_range = F.explode(
        F.sequence(F.lit(0), F.lit(in_vocab_counts.agg(F.max("known")).first()[0] or 0))
    )
    defaults = code_stats.withColumns(
        {"known": count_range, "earned": F.lit(0.0)}
    ).groupBy("known", "earned")
    candidates = matched_codes.unionByName(
        in_vocab_counts.join(
            materialize(defaults.agg(best_code.alias("code"))), "known"
        )
    )
    predictions = (
        candidates.join(code_stats, "code")
        .groupBy("merchant_id")
        .agg(best_code.alias("predicted_mcc"))
    )
    return unlabelled.join(predictions, "merchant_id", "left").select(
        *unlabelled.columns, "predicted_mcc"
    )


def _tokenize_name(name: Column) -> Column:
    normalized = F.translate(
        F.regexp_replace(F.lower(name), r"\p{M}", ""), _ACCENTED, _UNACCENTED
    )
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)
