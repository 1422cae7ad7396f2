"""Tests for the generic operators against brute-force results, using skewed data with half the rows on one key."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from settlebook.operators.components import connected_components, build_star_edges
from settlebook.operators.groups import (
    MAX_GROUP_ROWS_SETTING,
    SlicedGroups,
    as_of_join,
    join_skewed,
    apply_per_group,
)
from settlebook.operators.latest import apply_changes, top_per_group
from settlebook.operators.membership import bloom_semi_join
from settlebook.operators.merge import SchemaChangeError, diff_tables, upsert
from tests.builders import make_dataframe
from tests.comparing import rows

EVENTS_SCHEMA = "key string, time int, value int"


def generate_skewed_events(seed: int, count: int = 120) -> list[tuple]:
    rng = random.Random(seed)
    keys = ["hot"] * 30 + [None] * 10 + [f"k{n}" for n in range(20)]
    return [
        (rng.choice(keys), time, rng.choice([None, None, -3, 1, 8]))
        for time in rng.sample(range(999), count)
    ]


def group_events_by_key(events: list[tuple]) -> list[list[tuple]]:
    ordered = sorted(events, key=lambda event: (str(event[0]), event[1]))
    return [list(group) for _, group in groupby(ordered, key=lambda event: event[0])]


def test_running_values_and_totals(spark, either_path):
    events = generate_skewed_events(1)

    def add_aggregates(df, groups):
        value = F.col("value")
        running = groups.running(
            df, ["time"], sums={"so_far": value}, previous={"before": value}
        )
        return groups.totals(running, size=F.count("*"))

    expected = set()
    for group in group_events_by_key(events):
        seen = []
        for key, time, value in group:
            previous = seen[-1] if seen else None
            seen += [] if value is None else [value]
            expected.add(
                (key, time, value, sum(seen) if seen else None, previous, len(group))
            )
    actual = rows(
        apply_per_group(
            make_dataframe(spark, events, EVENTS_SCHEMA), ["key"], add_aggregates
        )
    )
    assert len(actual) == len(events) and set(actual) == expected


def test_hot_key_is_split_across_partitions(spark, either_path, request):
    def add_partition_id(df, groups):
        return groups.running(df, ["time"], sums={"place": F.lit(1)}).withColumn(
            "task", F.spark_partition_id()
        )

    result = apply_per_group(
        make_dataframe(spark, [("hot", time, 0) for time in range(400)], EVENTS_SCHEMA),
        ["key"],
        add_partition_id,
    )
    max_partition_rows = result.groupBy("task").count().agg(F.max("count")).first()[0]
    assert (max_partition_rows < 400) == (request.node.callspec.id == "slices")


def test_as_of_join_matches_latest_row_at_or_before_event_time(spark, either_path):
    left, right = generate_skewed_events(2), [
        *generate_skewed_events(3),
        ("hot", None, 99),
    ]
    right += [
        (key, time, 5)
        for key, time, _ in left[:10]
        if time not in {row[1] for row in right}
    ]

    def get_value_as_of(key, time):
        candidates = [
            (-1 if ts is None else ts, value)
            for k, ts, value in right
            if k == key and (ts or 0) <= time
        ]
        return max(candidates)[1] if candidates else None

    actual = as_of_join(
        make_dataframe(spark, left, EVENTS_SCHEMA),
        make_dataframe(spark, right, "key string, since int, state int"),
        ["key"],
        "time",
        "since",
    )
    assert set(rows(actual)) == {
        (key, time, value, get_value_as_of(key, time)) for key, time, value in left
    }


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_skew_join_matches_standard_join(spark, either_path, how):
    fact_df = make_dataframe(
        spark,
        generate_skewed_events(4) + [("hot orphan", time, 0) for time in range(9)],
        EVENTS_SCHEMA,
    )
    dim_df = make_dataframe(
        spark,
        [("hot", "a"), ("k1", "b"), ("unused", "c"), (None, "d")],
        "key string, label string",
    )
    assert rows(join_skewed(fact_df, dim_df, "key", how)) == rows(
        fact_df.join(dim_df, "key", how)
    )


def test_top_rows_per_group(spark):
    events = generate_skewed_events(5)
    expected = {
        (*event, rank)
        for group in group_events_by_key(events)
        for rank, event in enumerate(group[:2], 1)
    }
    assert (
        set(
            rows(
                top_per_group(
                    make_dataframe(spark, events, EVENTS_SCHEMA),
                    ["key"],
                    ["time"],
                    2,
                    "place",
                )
            )
        )
        == expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    memberships = [
        (f"chain{n + step}", f"link{n}") for n in range(150) for step in (0, 1)
    ]
    memberships += [(f"star{n}", "hub") for n in range(150)]
    memberships += [
        (f"node{rng.randrange(150)}", f"device{rng.randrange(100)}") for _ in range(150)
    ]

    groups = []
    for link in {link for _, link in memberships}:
        members = {node for node, node_link in memberships if node_link == link}
        overlapping = [group for group in groups if group & members]
        groups = [group for group in groups if not group & members] + [
            members.union(*overlapping)
        ]

    edges = build_star_edges(
        make_dataframe(spark, memberships, "node string, link string"), "node", "link"
    )
    assert edges.count() < len(memberships)
    actual = (
        connected_components(edges, "node")
        .groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
    )
    assert {members for _, members in rows(actual)} == {
        tuple(sorted(group)) for group in groups if len(group) > 1
    }


def test_latest_change_replaces_or_deletes_all_rows_for_key(spark):
    target = make_dataframe(
        spark,
        [("kept", 1), ("kept", 2), ("edited", 1), ("edited", 2), ("gone", 1)],
        "id string, value int",
    )
    change_log = [
        (4, False, "edited", 9),
        (3, True, "edited", 8),
        (4, False, "edited", 9),
        (5, True, "gone", 1),
    ]
    change_log += [(6, False, "new", 7), (7, True, "never", 0)]
    changes = make_dataframe(
        spark, change_log, "change_id long, deleted boolean, id string, value int"
    )
    assert rows(apply_changes(target, changes, "id")) == [
        ("edited", 9),
        ("kept", 1),
        ("kept", 2),
        ("new", 7),
    ]


def test_upsert_replaces_entire_rows_and_keeps_unmatched_rows(spark):
    target = make_dataframe(spark, [("a", 1), ("b", 2)], "id string, value int")
    updates = make_dataframe(spark, [(None, "b"), (3, "c")], "value int, id string")
    merged = upsert(target, updates, "id")
    assert (
        rows(merged)
        == rows(upsert(merged, updates, "id"))
        == [("a", 1), ("b", None), ("c", 3)]
    )
    assert rows(diff_tables(target, merged, "id"), "id", "old.value", "new.value") == [
        ("b", 2, None),
        ("c", None, 3),
    ]
    with pytest.raises(SchemaChangeError, match="value was retyped"):
        upsert(target, updates.withColumn("value", F.col("value").cast("long")), "id")


def test_all_oversized_groups_are_sliced_regardless_of_group_count(spark):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "3")
    events = session.range(6003).select(F.floor(F.col("id") / 4).alias("key"), "id")

    def add_row_numbers(df, groups):
        numbered = groups.running(df, ["id"], sums={"place": F.lit(1)})
        return numbered.withColumn("sliced", F.lit(isinstance(groups, SlicedGroups)))

    assert rows(
        apply_per_group(events, ["key"], add_row_numbers), "id", "place", "sliced"
    ) == [(n, n % 4 + 1, n < 6000) for n in range(6003)]


def test_bloom_semi_join_has_no_false_negatives_and_few_false_positives(spark):
    filtered = bloom_semi_join(
        spark.range(200_000),
        spark.range(0, 200_000, 10).selectExpr("int(id) AS id"),
        "id",
    )
    assert (
        filtered.filter("id % 10 = 0").count() == 20_000 and filtered.count() < 20_200
    )
