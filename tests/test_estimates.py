"""Compare sketches and samples with exact results, on data that exceeds the sketches' capacity."""

import numpy as np
import pandas as pd
import pytest

from settlebook.analytics import queries
from tests.builders import utc_timestamp, transaction, write_tables
from tests.comparing import rows

ROW_COUNT = 60_000
APPROX_QUERIES = [
    queries.approx_distinct_customers,
    queries.approx_amount_quantiles,
    queries.approx_heavy_hitters,
    queries.audit_sample,
]


@pytest.fixture(scope="module")
def sales():
    """Generate skewed sales: one merchant has a third of the rows, and ids and amounts are long-tailed."""
    rng = np.random.default_rng(5)
    customers = np.where(
        rng.random(ROW_COUNT) < 0.2,
        rng.zipf(1.5, ROW_COUNT),
        rng.integers(100, 10**6, ROW_COUNT),
    )
    return pd.DataFrame(
        {
            "transaction_id": [f"t{n}" for n in range(ROW_COUNT)],
            "merchant_id": [f"m{n}" for n in rng.zipf(1.4, ROW_COUNT) % 400],
            "customer_id": [None if n % 17 == 0 else f"c{n}" for n in customers],
            "amount_cents": rng.lognormal(8, 1.5, ROW_COUNT).astype(int) - 20,
            "status": rng.choice(
                ["captured", "refunded", "chargeback"], ROW_COUNT, p=[0.9, 0.098, 0.002]
            ),
            "payment_method": rng.choice(
                ["pix", "boleto", "PIX"], ROW_COUNT, p=[0.9, 0.0995, 0.0005]
            ),
            "month": rng.choice(["2026-03-01", "2026-04-01"], ROW_COUNT),
        }
    )


def write_sales(sales: pd.DataFrame, folder) -> str:
    records = [
        {**transaction(""), **sale, "created_at": utc_timestamp(sale["month"])}
        for sale in sales.to_dict("records")
    ]
    records = [
        {name: None if pd.isna(value) else value for name, value in record.items()}
        for record in records
    ]
    return write_tables(
        folder, raw_transactions=[*records, transaction("ignored", status="test")]
    )


@pytest.fixture(scope="module")
def folder(sales, tmp_path_factory):
    return write_sales(sales, tmp_path_factory.mktemp("sales"))


def test_approx_distinct_customers_are_within_tolerance_in_every_scope(
    spark, folder, sales
):
    sales_with_customer = sales.dropna(subset="customer_id")
    expected = {}
    scopes = {
        "merchant_month": ["merchant_id", "month"],
        "merchant": ["merchant_id"],
        "month": ["month"],
    }
    for scope, keys in scopes.items():
        for values, group in sales_with_customer.groupby(keys):
            key = dict(zip(keys, values))
            expected[scope, key.get("merchant_id"), key.get("month")] = (
                len(group),
                group.customer_id.nunique(),
            )
    expected["all", None, None] = (
        len(sales_with_customer),
        sales_with_customer.customer_id.nunique(),
    )

    actual = rows(queries.approx_distinct_customers(spark, folder))
    assert len(actual) == len(expected)
    for scope, merchant_id, month, transactions, customers in actual:
        expected_transactions, expected_customers = expected[
            scope, merchant_id, month and str(month)
        ]
        assert transactions == expected_transactions
        assert abs(customers - expected_customers) <= max(2, 0.05 * expected_customers)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, folder, sales
):
    actual = rows(queries.approx_amount_quantiles(spark, folder))
    assert len(actual) == 3
    for _, method, count, *amounts in actual:
        cents = sales.amount_cents[sales.payment_method == method]
        min_cents, max_cents, *quantiles = [int(amount * 100) for amount in amounts]
        assert (count, min_cents, max_cents) == (len(cents), cents.min(), cents.max())
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (cents == value).any()
            assert (cents < value).sum() <= (probability + 0.002) * count + 1
            assert (cents <= value).sum() >= (probability - 0.002) * count - 1


@pytest.mark.parametrize("entity", ["merchant", "customer"])
def test_heavy_hitters_include_frequent_and_exclude_infrequent_ids(
    spark, folder, sales, entity
):
    counts = sales[f"{entity}_id"].value_counts()
    actual = [
        row[1:]
        for row in rows(queries.approx_heavy_hitters(spark, folder))
        if row[0] == entity
    ]
    reported_ids = {entity_id for entity_id, *_ in actual}
    total = counts.sum()
    assert (
        set(counts.index[counts >= 0.002 * total])
        <= reported_ids
        <= set(counts.index[counts >= 0.001 * total])
    )
    assert all(
        abs(estimate - counts[entity_id]) <= 0.001 * total and reported_total == total
        for entity_id, estimate, reported_total in actual
    )


def test_audit_sample_is_unbiased_and_independent_of_row_order(
    spark, folder, sales, tmp_path
):
    sample_df = queries.audit_sample(spark, folder)
    assert rows(sample_df) == rows(
        queries.audit_sample(spark, write_sales(sales[::-1], tmp_path))
    )

    sample_by_stratum = (
        sample_df.toArrow()
        .to_pandas()
        .astype({"month": str})
        .groupby(["month", "status"])
    )
    for key, stratum in sales.groupby(["month", "status"]):
        sampled = sample_by_stratum.get_group(key)
        cents = stratum.set_index("transaction_id").amount_cents
        assert (
            sorted(sampled.draw_no) == list(range(1, min(100, len(stratum)) + 1))
            and sampled.transaction_id.is_unique
        )
        assert sampled.weight.sum() == pytest.approx(len(stratum))
        assert (
            abs(cents[sampled.transaction_id].mean() - cents.mean())
            < 4 * cents.std() / 10
        )


@pytest.mark.parametrize("query", APPROX_QUERIES, ids=lambda query: query.__name__)
def test_approx_queries_handle_edge_case_and_empty_inputs(
    spark, query, odd_folder, empty_folder
):
    assert rows(query(spark, odd_folder)) and not rows(query(spark, empty_folder))
