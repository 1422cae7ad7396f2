"""Test that the duplicate key check scales its partition count with the size of the delta."""

from settlebook.sizing import PARTITION_BYTES_SETTING
from settlebook.sources import upserts
from settlebook.sources.tables import Table
from tests.test_shuffle_volume import make_wide_rows


def test_unique_key_check_uses_more_partitions_for_large_delta(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    original_check = upserts._require_unique_keys
    partition_counts = []
    session.conf.set(PARTITION_BYTES_SETTING, "100000")
    table = Table(session, str(tmp_path), "day")
    table.replace(make_wide_rows(session))

    def spy_on_key_check(delta, key):
        partition_counts.append(
            int(
                session.conf.get(
                    "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
                )
            )
        )
        original_check(delta, key)

    monkeypatch.setattr(upserts, "_require_unique_keys", spy_on_key_check)
    assert not upserts.merge_into(table, table.read(), "id", restates_table=True).days
    assert partition_counts[0] > 24
