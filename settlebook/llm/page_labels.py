"""Label crawled URLs by page content, so that future URLs can be classified before they are fetched.

A page is blocked if its main text is too short, is mostly non-alphabetic, or is repetitive.
Labels do not depend on the URL or on the footer, which often contains the hostname.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.llm.frames import with_struct_fields
from settlebook.llm.urls import url_parts

# Matches comments and boilerplate elements (to the end of the page if unclosed), plus all remaining tags.
_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|title|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>"


@dataclass(frozen=True)
class PageQualityThresholds:
    """Minimum word count, letter ratio and lexical diversity for a page's main text.

    `variety` is the root type-token ratio, distinct words / sqrt(total words), which varies little with length.
    """

    words: int = 50
    letter_share: float = 0.7
    variety: float = 4.0


def label_pages(
    pages_df: DataFrame, thresholds: PageQualityThresholds = PageQualityThresholds()
) -> DataFrame:
    """Return `url` and a `blocked` label for each (url, html) row. Pages that fail any threshold are blocked.

    Null HTML gets a null label, and an empty page is blocked. HTML may be malformed and of any length.
    Duplicate rows are preserved, other columns are ignored, and empty input returns an empty DataFrame.
    """
    words = F.regexp_extract_all(
        F.regexp_replace("html", _MARKUP_PATTERN, " "), F.lit(r"\S+"), 0
    )
    tokenized_df = with_struct_fields(
        pages_df.select("url", "html"), F.struct(words.alias("words"))
    )
    word_count = F.array_size("words")
    characters = F.array_join("words", "")
    is_too_short = word_count < thresholds.words
    has_low_letter_ratio = F.regexp_count(characters, F.lit(r"\P{L}")) > (
        1 - thresholds.letter_share
    ) * F.length(characters)
    is_repetitive = F.array_size(
        F.array_distinct("words")
    ) < thresholds.variety * F.sqrt(word_count)
    return tokenized_df.select(
        "url", (is_too_short | has_low_letter_ratio | is_repetitive).alias("blocked")
    )


def on_held_out_host(num_folds: int) -> Column:
    """Return whether `url` is on a held-out host. About one in `num_folds` hosts is fully excluded from training."""
    return F.crc32(url_parts(F.col("url"))["host"].cast("binary")) % num_folds == 0
