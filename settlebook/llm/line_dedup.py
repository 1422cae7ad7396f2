"""Deduplication of lines within edit distance 1, using a deletion-neighbourhood join.

Two lines are within one edit if and only if they have the same prefix and suffix around a gap of
at most one character. A line's variants are therefore each single-character deletion and each
split of the full line. Variants are hashed together with their gap position, so all lines with the
same key are neighbours and each only needs to be compared with the earliest.

A line has two variants per character, and almost none of them match another line. Gaps therefore
start at half a line and are narrowed iteratively, splitting only those shared with another line.
This pruning loses no matches: if a variant matches, so does every wider gap that contains it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.llm.frames import fingerprint, with_struct_fields
from settlebook.operators.frames import unique_column_name, union_all
from settlebook.operators.membership import bloom_semi_join
from settlebook.scratch import materialize

# Maximum number of narrower gaps a shared gap is split into per iteration.
_SPLITS_PER_GAP = 32


def dedup_lines(docs: DataFrame, min_edited_chars: int = 1) -> DataFrame:
    """Remove duplicate and near-duplicate lines from `text`, and add `n_lines` and `n_removed`.

    Lines are split on line feeds. A line is removed if any earlier line in the corpus, even a removed one,
    is identical or differs by one character insertion, deletion or substitution. Lines shorter than
    `min_edited_chars` must match exactly; raise it to distinguish "Page 2" from "Page 3". Lines are ordered
    by document id (nulls first), then line number. Different texts with the same id are ordered by hash.

    Blank lines are always kept and never match other lines. A null text stays null and has zero lines. A
    document with every line removed is kept with an empty text. Rows with the same id and text are treated
    as one document and get the same result. Processing time is linear in line length. Other columns are
    preserved unless an output column has the same name. Empty input produces empty output.
    """
    first_occurrences = materialize(
        _find_first_occurrences(docs.select("doc_id", "text"), min_edited_chars)
    )
    near_duplicates = _find_near_duplicate_lines(
        docs.select("doc_id", "text"), first_occurrences
    )
    flagged = union_all(
        [
            first_occurrences.select("place", F.lit(True).alias("first")),
            near_duplicates,
        ],
        pad=True,
    )
    line_number = F.col("place.number")
    retained = flagged.groupBy("place.document").agg(
        F.array_except(
            F.collect_list(F.when(F.col("first"), line_number)),
            F.collect_list(F.when(F.col("first").isNull(), line_number)),
        ).alias("numbers")
    )

    retained_col = unique_column_name(docs, "stay")
    lines_col = unique_column_name(docs, "lines")
    retained = retained.select(F.struct("*").alias(retained_col)).hint("rebalance")
    joined = docs.join(
        retained, _document_key() == F.col(retained_col)["document"], "left"
    )
    lines = F.col(lines_col)
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, i: F.when(_is_blank(line), i))
    )
    retained_indices = F.sort_array(
        F.concat(blank_indices, F.coalesce(F.col(retained_col)["numbers"], F.array()))
    )
    output_cols = {
        "text": F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n"),
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(
            F.array_size(lines) - F.array_size(retained_indices), F.lit(0)
        ).cast("long"),
    }
    return (
        with_struct_fields(joined, F.struct(_split_lines().alias(lines_col)))
        .withColumns(output_cols)
        .drop(retained_col, lines_col)
    )


def _find_first_occurrences(docs: DataFrame, min_edited_chars: int) -> DataFrame:
    """Return the location (`place`) of each distinct line's first occurrence, with its initial gap keys."""
    lines = (
        _explode_lines(docs)
        .filter(~_is_blank(F.col("line")))
        .withColumn("chars", F.length("line"))
    )
    gap_keys = [
        F.when(
            (F.col("chars") >= min_edited_chars) & (gap["width"] > 0), gap["key"]
        ).alias(f"key_{i}")
        for i, gap in enumerate(_build_initial_gaps(F.col("line"), F.col("chars")))
    ]
    keyed = lines.select(
        fingerprint("line").alias("line"), F.struct("place", *gap_keys).alias("first")
    )
    return keyed.groupBy("line").agg(F.min("first").alias("first")).select("first.*")


def _find_near_duplicate_lines(
    docs: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return the location (`place`) of each first occurrence that is one edit away from an earlier line."""
    initial_gaps = first_occurrences.select(
        "place", F.explode(F.array(*first_occurrences.columns[1:])).alias("key")
    ).dropna()
    matched_locations = materialize(
        _filter_shared_gaps(initial_gaps).select("place").distinct()
    )
    matched_docs = matched_locations.select("place", F.col("place.document.doc_id"))
    candidates = _explode_lines(bloom_semi_join(docs, matched_docs, "doc_id")).join(
        matched_locations, "place", "left_semi"
    )
    lines = materialize(candidates.distinct())

    gaps = lines.select(
        "place",
        F.inline(F.array(*_build_initial_gaps(F.col("line"), F.length("line")))),
    )
    variants = []
    while True:
        narrowed = materialize(_filter_shared_gaps(materialize(_split_gaps(gaps))))
        variants.append(
            narrowed.filter(F.col("width") == 1).select("place", "key", "at")
        )
        gaps = narrowed.filter(F.col("width") > 1)
        if gaps.isEmpty():
            break

    variants = union_all(variants)
    earliest = materialize(variants.groupBy("key").agg(F.min("place").alias("earlier")))
    pairs = variants.join(earliest, "key").filter(F.col("earlier") < F.col("place"))
    pairs = pairs.groupBy("place", "earlier").agg(F.min("at").alias("at"))
    line_pairs = pairs.join(lines, "place").join(
        lines.toDF("earlier", "earlier_line"), "earlier"
    )
    return line_pairs.filter(
        _is_within_one_edit(F.col("line"), F.col("earlier_line"), F.col("at"))
    ).select("place")


def _is_within_one_edit(left: Column, right: Column, pos: Column) -> Column:
    """Return whether two lines match before and after `pos` and differ by at most one edit in between.

    This avoids computing the edit distance of the full lines, which is quadratic in their length.
    """
    suffix_len = F.greatest(F.length(left), F.length(right)) - pos - 1
    remainders = [
        F.substring(line, pos + 1, F.length(line) - pos - suffix_len)
        for line in (left, right)
    ]
    context_matches = (F.left(left, pos) == F.left(right, pos)) & (
        F.right(left, suffix_len) == F.right(right, suffix_len)
    )
    return (
        (F.abs(F.length(left) - F.length(right)) <= 1)
        & context_matches
        & (F.levenshtein(*remainders) <= 1)
    )


def _split_gaps(gaps: DataFrame) -> DataFrame:
    width, start = F.col("width"), F.col("start")
    step = F.ceil(width / _SPLITS_PER_GAP).cast("int")
    splits = gaps.filter(width > 0).withColumn(
        "start", F.explode(F.sequence(F.lit(0), width - 1, step))
    )
    gap = _build_gap(
        F.col("key"), F.col("inside"), width, start, F.least(start + step, width)
    )
    return splits.select(
        "place", gap.withField("at", F.col("at") + start).alias("gap")
    ).select("place", "gap.*")


def _filter_shared_gaps(gaps: DataFrame) -> DataFrame:
    """Keep only gaps whose key is shared with another line."""
    shared_keys = materialize(
        gaps.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    return bloom_semi_join(gaps, shared_keys, "key").join(
        shared_keys, "key", "left_semi"
    )


def _build_initial_gaps(line: Column, length: Column) -> list[Column]:
    """Build a gap for each half of a line, treating it as both the longer and the shorter line of a pair."""
    return [
        _build_gap(width, line, width, start, stop)
        for width in (length, length + 1)
        for start, stop in (
            (F.lit(0), F.shiftright(width, 1)),
            (F.shiftright(width, 1), width),
        )
    ]


def _build_gap(
    context: Column, text: Column, width: Column, start: Column, stop: Column
) -> Column:
    """Build the gap [`start`, `stop`) in a span of `width` positions. `text` may be one character shorter.

    `key` is a hash of everything around the gap, `inside` is the deleted text, and `at` is the start offset.
    """
    prefix = F.left(text, start)
    suffix = F.right(text, width - stop)
    deleted = F.substring(text, start + 1, F.length(text) - start - (width - stop))
    key = F.xxhash64(context, start, prefix, suffix)
    return F.struct(
        key.alias("key"),
        deleted.alias("inside"),
        start.alias("at"),
        (stop - start).alias("width"),
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(_document_key().alias("document"), "text").select(
        "document", F.posexplode(_split_lines())
    )
    return lines.select(
        F.struct("document", F.col("pos").alias("number")).alias("place"),
        F.col("col").alias("line"),
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("version"))


def _split_lines() -> Column:
    return F.split("text", "\n")


def _is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\f\v")) == ""
