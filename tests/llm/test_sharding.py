from collections import Counter
from hashlib import sha256

import pytest

from settlebook.llm import queries
from settlebook.llm.corpus import read_corpus_table
from settlebook.llm.sharding import assign_shards, build_slot_table, write_shards
from tests.comparing import rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_documents,
    executed_plan,
    uses_python_udf,
    with_conflicting_columns,
)


def reference_slot_table(num_shards: int, num_slots: int) -> list[int]:
    """Build the Maglev lookup table naively, removing each assigned slot from every shard's full preference list."""
    preference_lists, slot_to_shard = [], {}
    for shard in range(num_shards):
        digest = sha256(b"%d" % shard).hexdigest()
        offset, stride = (
            int(digest[:16], 16),
            int(digest[16:32], 16) % (num_slots - 1) + 1,
        )
        preference_lists.append(
            [(offset + stride * step) % num_slots for step in range(num_slots)]
        )
    for i in range(num_slots):
        assigned_slot = preference_lists[i % num_shards][0]
        slot_to_shard[assigned_slot] = i % num_shards
        for preferences in preference_lists:
            preferences.remove(assigned_slot)
    return [slot_to_shard[slot] for slot in range(num_slots)]


def test_slot_table_is_balanced_and_independent_of_shard_order():
    slot_table = build_slot_table(range(64))
    assert sorted(set(Counter(slot_table).values())) == [1024, 1025]
    assert slot_table == build_slot_table(list(reversed(range(64))))


def test_removing_a_shard_reassigns_few_other_slots():
    before = build_slot_table(range(50))
    after = build_slot_table([shard for shard in range(50) if shard != 7])
    extra_reassignments = sum(old != new for old, new in zip(before, after) if old != 7)
    assert 7 not in after and extra_reassignments < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, slots", [([], 7), (range(8), 7), (range(3), 91), (range(3), 1 << 22)]
)
def test_rejects_invalid_slot_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_assigns_shards_from_slot_table_without_shuffle(spark):
    sharded = assign_shards(
        spark.range(4000).selectExpr("id AS doc_id", "'same' AS text"),
        range(4),
        slots=401,
    )
    slot_table = reference_slot_table(4, 401)
    assert all(
        slot_table[slot] == shard for slot, shard in rows(sharded, "slot", "shard")
    )
    assert all(850 < size < 1150 for _, size in rows(sharded.groupBy("shard").count()))
    assert "Exchange hashpartitioning" not in executed_plan(
        sharded
    ) and not uses_python_udf(sharded)


def test_write_shards_round_trips_edge_case_rows(spark, tmp_path):
    input_rows = [
        (1, None),
        (2, ""),
        (3, "x" * 500_000),
        (4, "a"),
        (4, "a"),
        (4, "b"),
        (None, "c"),
        (None, None),
    ]
    docs = with_conflicting_columns(make_documents(spark, input_rows), "shard", "slot")
    stored = write_shards(
        assign_shards(docs, range(3), slots=101), str(tmp_path / "shards")
    )
    assert Counter(rows(stored, "doc_id", "text")) == Counter(input_rows)
    assert len(set(rows(stored.filter("doc_id = 4"), "shard"))) == 1
    assert set(rows(stored, *CONFLICTING_COLUMN_NAMES)) == {
        ("mine",) * len(CONFLICTING_COLUMN_NAMES)
    }
    assert {f"shard={shard}" for (shard,) in rows(stored, "shard")} == {
        p.name for p in tmp_path.glob("shards/shard=*")
    }


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(
        assign_shards(make_documents(spark, []), range(3)), str(tmp_path / "shards")
    ).isEmpty()


def test_sharded_documents_query_preserves_rows_and_uses_all_shards(
    spark, corpus_folder
):
    stored = queries.sharded_documents(spark, corpus_folder)
    docs = read_corpus_table(spark, corpus_folder, "documents")
    assert rows(stored, *docs.columns) == rows(docs) and set(
        rows(stored, "shard")
    ) == set(zip(queries.SHARDS))
