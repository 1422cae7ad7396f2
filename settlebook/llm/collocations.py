"""Mine collocations: phrases whose words co-occur far more often than expected by chance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.llm.phrases import count_phrases
from settlebook.operators.groups import SlicedGroups
from settlebook.operators.latest import top_per_group
from settlebook.scratch import materialize

# Score of a phrase that occurs exactly as often as expected if its parts were independent.
CHANCE_SCORE = 1000


def mine_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    absorbed_percent: int = 100,
    top: int = 2000,
) -> DataFrame:
    """Return the `top` collocations per language, with a 1-based `rank` and the columns of `score_phrases`.

    Phrases are ranked by score and count, both descending, then by byte order. Counting follows
    `count_phrases`: a null language becomes "und", null text has no words, rows are not deduplicated,
    text length is unbounded, other columns are ignored and empty input yields no collocations.
    """
    scored = score_phrases(count_phrases(docs, max_words, min_count), absorbed_percent)
    rank_order = [F.desc("score"), F.desc("count"), F.asc("phrase")]
    ranked = SlicedGroups(["lang"]).running(scored, rank_order, sums={"rank": F.lit(1)})
    return ranked.filter(F.col("rank") <= top)


def score_phrases(counts: DataFrame, absorbed_percent: int = 100) -> DataFrame:
    """Assign each multi-word phrase from `count_phrases` the minimum `score` over its two-way splits.

    A split whose parts occur `left_count` and `right_count` times among `total_words` scores
    1000 * count * total_words / (left_count * right_count), using exact integer division. Ties go to the
    first split. A phrase is dropped if a longer phrase containing it has at least `absorbed_percent` of its count.
    """
    split_index = F.col("cut")
    word_count = F.col("words")
    splits = counts.filter(word_count > 1).withColumn(
        "cut", F.explode(F.sequence(F.lit(1), word_count - 1))
    )
    for side, delimiter_count in (
        ("left", split_index),
        ("right", split_index - word_count),
    ):
        part_counts = counts.select(
            "lang", F.col("phrase").alias(side), F.col("count").alias(f"{side}_count")
        )
        part = F.call_function(
            "substring_index", F.col("phrase"), F.lit(" "), delimiter_count
        )
        splits = splits.withColumn(side, part).join(part_counts, ["lang", side])
    totals = materialize(
        counts.filter(word_count == 0).select(
            "lang", F.col("count").alias("total_words")
        )
    )
    numerator = _decimal_product(CHANCE_SCORE, "count", "total_words")
    denominator = _decimal_product(1, "left_count", "right_count")
    splits = materialize(
        splits.join(totals, "lang").withColumn(
            "score", F.call_function("div", numerator, denominator)
        )
    )

    # Checking prefixes and suffixes is enough: any subsumed phrase is also subsumed by a phrase one word longer.
    subsumed_parts = [
        F.when(
            _decimal_product(100, "count")
            >= _decimal_product(absorbed_percent, f"{side}_count"),
            F.col(side),
        )
        for side in ("left", "right")
    ]
    subsumed_phrases = splits.select(
        "lang", F.explode(F.array_compact(F.array(*subsumed_parts))).alias("phrase")
    ).distinct()
    min_score_splits = top_per_group(
        splits.drop("left", "right"), ["lang", "phrase"], ["score", "cut"], 1, "place"
    )
    return min_score_splits.drop("place").join(
        subsumed_phrases, ["lang", "phrase"], "left_anti"
    )


def _decimal_product(factor: int, *count_columns: str) -> Column:
    """Multiply as decimals, since the product of two counts overflows 64 bits at a few billion words."""
    product = F.lit(factor).cast("decimal(10,0)")
    for column in count_columns:
        product *= F.col(column).cast("decimal(19,0)")
    return product
