from random import Random
from time import perf_counter

import pytest

from settlebook.llm import queries
from settlebook.llm.line_dedup import dedup_lines
from tests.comparing import rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_documents,
    uses_python_udf,
    with_conflicting_columns,
)


def within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def reference_line_dedup(texts: list[str], min_chars: int) -> list[str]:
    seen_lines, results = [], []
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            near_matches = (
                min(len(line), len(seen)) >= min_chars and within_one_edit(line, seen)
                for seen in seen_lines
            )
            if not line.strip() or not (line in seen_lines or any(near_matches)):
                kept_lines.append(line)
            seen_lines += [line] * bool(line.strip())
        results.append("\n".join(kept_lines))
    return results


@pytest.mark.parametrize("least", [1, 5])
def test_dedup_matches_reference_across_line_lengths(spark, least):
    rng, alphabet = Random(7), "abé😀 "
    lines = [
        "".join(rng.choices(alphabet, k=length))
        for length in (*range(1, 13), 31, 64, 65, 130, 2500) * 3
    ]
    for _ in range(700):
        line = rng.choice(lines)
        for _ in range(rng.choice([0, 1, 1, 2, 2, 3])):
            pos = rng.choice(
                [0, len(line) // 2, len(line) - 1, len(line), rng.randint(0, len(line))]
            )
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]
    deduplicated = dedup_lines(
        make_documents(spark, enumerate(texts)).repartition(5), min_edited_chars=least
    )
    assert rows(deduplicated, "doc_id", "text") == list(
        enumerate(reference_line_dedup(texts, least))
    )
    assert not uses_python_udf(deduplicated)


def test_keeps_only_first_line_of_near_duplicate_cluster(spark):
    near_duplicates = [
        (i, f"Posted in thread {chr(0x4E00 + i)} by a moderator") for i in range(3000)
    ]
    assert rows(
        dedup_lines(make_documents(spark, near_duplicates)).filter("n_removed = 0"),
        "doc_id",
    ) == [(0,)]


def test_deduplicates_megabyte_lines_within_time_limit(spark):
    line = "".join(Random(0).choices("abcdefgh;{}", k=1_000_000))
    input_rows = [
        (0, line),
        (1, line[:777_777] + line[777_778:]),
        (2, line[:5] + "xx" + line[7:]),
    ]
    start = perf_counter()
    assert rows(
        dedup_lines(make_documents(spark, input_rows)), "doc_id", "n_removed"
    ) == [(0, 0), (1, 1), (2, 0)]
    assert perf_counter() - start < 90


def test_line_dedup_query_removes_short_lines_within_one_edit(spark, tmp_path):
    texts = ["Page 2\na\nThe first line", "Page 3\nb\nThe first line.\nSomething else"]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.documents_without_repeated_lines(spark, str(tmp_path))
    assert rows(result, "doc_id", "text") == [(0, texts[0]), (1, "Something else")]


def test_handles_edge_cases(spark):
    long_line = " ".join(map(str, range(6000)))
    input_rows = [
        (None, "A line without an id"),
        (1, None),
        (2, ""),
        (3, "Yes.\n\n \nYes.\nYes!\n\nA line without an id."),
        (4, "Only in this document"),
        (4, "Only in this document"),
        (5, long_line),
        (6, long_line.replace(" 4321 ", " 4x21 ")),
        (7, long_line.replace(" 1234 ", " 1xx4 ")),
    ]
    deduplicated = dedup_lines(
        with_conflicting_columns(make_documents(spark, input_rows), "n_lines")
    )
    assert rows(deduplicated, "doc_id", "text", "n_lines", "n_removed") == [
        (None, "A line without an id", 1, 0),
        (1, None, 0, 0),
        (2, "", 1, 0),
        (3, "Yes.\n\n \n", 7, 3),
        (4, "Only in this document", 1, 0),
        (4, "Only in this document", 1, 0),
        (5, long_line, 1, 0),
        (6, "", 1, 1),
        (7, input_rows[-1][1], 1, 0),
    ]
    assert set(rows(deduplicated, *CONFLICTING_COLUMN_NAMES)) == {
        ("mine",) * len(CONFLICTING_COLUMN_NAMES)
    }


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents(spark, [])).isEmpty()
