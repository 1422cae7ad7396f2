"""Test that the drift audit rebuilds the incremental report only once, with its own partition sizing."""

from settlebook.metering import measure_actions
from settlebook.plans.queries import incremental_drift_audit
from tests.builders import make_merchant, transaction, write_tables
from tests.comparing import rows


def test_collecting_drift_does_not_recompute_report(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        raw_transactions=[transaction("t")],
        raw_merchants=[make_merchant("m")],
    )
    drift_df = incremental_drift_audit(spark, folder)
    [(actual, usage)] = measure_actions(spark, [lambda: rows(drift_df)])
    assert actual == [] and usage.rows_shuffled == 0
