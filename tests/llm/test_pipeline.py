from random import Random

import pytest

import corpus_pipeline
from settlebook.scratch import materialize
from tests.comparing import rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents,
    generate_prose,
    table,
    with_conflicting_columns,
)

CLEAN_DOC_IDS = range(100, 300)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a synthetic corpus of clean documents plus at least one for each stage to drop, and return its path."""
    rng = Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean_rows = [
        (doc_id, generate_prose(rng, 150, lang), lang, f"src{doc_id % 12}")
        for doc_id, lang in zip(CLEAN_DOC_IDS, ["en", "de"] * 100)
    ]
    benchmark_text = generate_prose(rng, 30)
    edge_case_rows = [
        (1, None, "en", "src0"),
        (2, "", None, None),
        (3, "1234 5678", "en", "src0"),
        (4, generate_prose(rng, 50_000, "de"), None, None),
        (None, generate_prose(rng, 100), "en", "src0"),
        clean_rows[0],
        (400, clean_rows[1][1], "de", "src5"),
        (401, clean_rows[2][1] + " One more sentence.", "en", "src5"),
        (500, f"{generate_prose(rng, 100)} {benchmark_text.upper()}", "en", "src1"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, clean_rows + edge_case_rows),
        "score",
        "epoch",
        "contaminated",
        "domain",
        "a.`b",
    )
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    table(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, folder):
    input_docs = docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        ids_by_stage[name] = [doc_id for (doc_id,) in rows(docs, "doc_id")]
        assert docs.dtypes == input_docs.dtypes + [
            ("slot", "int"),
            ("shard", "int"),
        ] * (name == "sharding")

    assert ids_by_stage["language_id"] == [None, 4, 100, *CLEAN_DOC_IDS, 400, 401, 500]
    assert ids_by_stage["near_dedup"] == [None, 4, *CLEAN_DOC_IDS, 500]
    assert ids_by_stage["decontamination"] == [None, 4, *CLEAN_DOC_IDS]
    assert (
        set(ids_by_stage["mixing"]) <= set(ids_by_stage["decontamination"])
        and len(set(ids_by_stage["mixing"])) == len(ids_by_stage["mixing"]) > 100
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert set(rows(docs, "score", "epoch", "row", "kept")) == {("mine",) * 4}


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "slot",
        "shard",
    ]


def test_language_filter_keeps_texts_with_letters_when_labels_are_missing(
    spark, folder, caplog
):
    docs = make_documents(spark, [(1, "A good text."), (2, "1234"), (3, None, "en")])
    assert rows(
        corpus_pipeline.keep_known_languages(spark, docs, folder), "doc_id"
    ) == [(1,)]
    assert "no language is rejected" in caplog.text
