"""End-to-end CLI tests, from synthetic CSV files to query results."""

import pytest

from settlebook import cli
from tests.builders import brl, day
from tests.comparing import rows
from tests.odd_tables import MERCHANT_HEADER, SETTLEMENT_HEADER, TRANSACTION_HEADER

DELIVERY = {
    "transactions": [
        TRANSACTION_HEADER,
        "t1,m1,c1,12000,captured,pix,2026-04-02 09:00:00 UTC,2026-05-15 09:00:00 UTC,",
        "t2,m1,,2000,chargeback,credit_card,2026-05-03 21:30:00 UTC,,",
        "t3,m1,c2,1,test,pix,2026-05-04 08:00:00 UTC,,",
    ],
    "settlements": [SETTLEMENT_HEADER, "s1,11880,120,2026-04-03,,t1"],
    "merchants": [MERCHANT_HEADER, "m1,Café Aurora,5812,"],
}


@pytest.fixture
def settlebook(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command, *args: cli.main([command, warehouse.root, *map(str, args)])


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes the CSV feeds, plus any extra lines, and returns their CLI options."""

    def write_feeds(**extra_lines: list[str]) -> list[str]:
        for feed, lines in DELIVERY.items():
            (tmp_path / f"{feed}.csv").write_text(
                "\n".join([*lines, *extra_lines.get(feed, []), ""]), encoding="utf-8"
            )
        return [f"--{feed}={tmp_path / feed}.csv" for feed in DELIVERY]

    return write_feeds


def test_build_refresh_and_query(spark, settlebook, deliver, tmp_path, capsys):
    assert (
        settlebook("build", *deliver(), "--as-of", "2026-05-15", "--strict-headers")
        == 0
    )
    assert settlebook("load", *deliver(settlements=["s2,1920,80,2026-05-20,,t2"])) == 0
    assert settlebook("run", "--as-of", "2026-05-22", "--lookback-days", "3") == 0
    assert settlebook("test") == 0

    metrics_args = [
        "--metrics",
        "net_revenue",
        "fee_income",
        "--by",
        "merchant_name",
        "--grain",
        "month",
    ]
    assert settlebook("metrics", *metrics_args, "--output", tmp_path / "answer") == 0
    assert rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        ("Café Aurora", day("2026-04-01"), brl("120.00"), brl("1.20")),
        ("Café Aurora", day("2026-05-01"), brl("-20.00"), brl("0.80")),
    ]

    capsys.readouterr()
    assert (
        settlebook(
            "sql",
            "SELECT merchant_name FROM merchant_summary WHERE chargeback_rate > 0.02",
        )
        == 0
    )
    assert "Café Aurora" in capsys.readouterr().out
    assert settlebook("sql", "DESCRIBE revenue_report") == 0
    assert "Its sum is net revenue" in capsys.readouterr().out
    assert settlebook("unused") == 0
    assert "raw/settlements/_data/write=1-" in capsys.readouterr().out

    ask_args = [
        "--questions",
        "volume_last_month",
        "--merchant-id",
        "m1",
        "--as-of",
        "2026-05-22",
    ]
    assert settlebook("ask", *ask_args, "--output", tmp_path / "volume") == 0
    volume_df = spark.read.parquet(str(tmp_path / "volume"))
    assert rows(volume_df, "question", "merchant_id", "amount") == [
        ("pix_last_month", "m1", brl("120.00"))
    ]
    assert settlebook("catalog") == 0
    assert "stg_transactions" in capsys.readouterr().out
    assert settlebook("expired", "--as-of", "2026-05-24") == 0
    assert capsys.readouterr().out == ""
    assert settlebook("expired", "--as-of", "2026-05-25") == 0
    assert "transaction_date=2026-05-03" in capsys.readouterr().out


def test_bucketed_warehouse_supports_trial_runs_and_lookups(
    settlebook, deliver, warehouse, capsys
):
    assert (
        settlebook("build", *deliver(), "--as-of", "2026-05-15", "--buckets", "8") == 0
    )
    assert (
        settlebook("run", "--as-of", "2026-05-16", "--buckets", "8") == 0
        and warehouse.settled_digests.exists()
    )
    merchants_sql = "SELECT id AS merchant_id, {name} AS trade_name, mcc_code, created_at FROM {{raw_merchants}}"
    assert (
        settlebook(
            "trial", "stg_merchants", merchants_sql.format(name="upper(trade_name)")
        )
        == 0
    )
    assert (
        settlebook("trial", "stg_merchants", merchants_sql.format(name="string(NULL)"))
        == 1
    )

    capsys.readouterr()
    assert settlebook("find", "t2", "unknown") == 0
    assert (
        "chargeback" in (output := capsys.readouterr().out) and "captured" not in output
    )
    assert settlebook("files") == 0
    assert "{m1, captured, t1}" in capsys.readouterr().out
    folders = warehouse.report.version().folders
    assert (
        settlebook("recluster") == 0 and warehouse.report.version().folders == folders
    )


def test_missing_invalid_or_stale_data_returns_nonzero_exit_code(
    spark, settlebook, deliver, warehouse, tmp_path
):
    assert settlebook("run") == 1
    assert settlebook("build", *deliver(merchants=["m1,Outro Café,5812,"])) == 1
    assert warehouse.settled.exists() and not warehouse.report.exists()
    assert (
        settlebook("test", "--select", "staging", "--offenders", tmp_path / "offenders")
        == 1
    )
    violations_df = spark.read.parquet(str(tmp_path / "offenders"))
    assert rows(violations_df) == [
        ("stg_merchants", "unique", "merchant_id", "m1", 2, 1)
    ]
    assert settlebook("freshness", "--now", "2026-05-16T09:00") == 0
    assert settlebook("freshness", "--now", "2026-05-16T09:00:01") == 1
