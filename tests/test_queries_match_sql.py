"""Tests that every query with an exact result matches its independent DuckDB reference SQL."""

from contextlib import suppress

import pytest

from settlebook.operators.groups import MAX_GROUP_ROWS_SETTING
from tests.comparing import assert_matches_sql
from tests.expected_sql import EXPECTED_SQL

# The edge-case ("odd") dataset also exercises the large-data code paths: skewed groups and non-broadcast joins.
SETTINGS_BY_DATASET = {
    "generated": {},
    "odd": {MAX_GROUP_ROWS_SETTING: "3", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    "empty": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark, start_all_cases, odd_folder, empty_folder):
    folders = {"odd": odd_folder, "empty": empty_folder}
    with suppress(pytest.skip.Exception):
        folders["generated"] = request.getfixturevalue("generated_folder")

    def compare(query, tables):
        session = spark.newSession()
        for name, value in SETTINGS_BY_DATASET[tables].items():
            session.conf.set(name, value)
        assert_matches_sql(
            query(session, folders[tables]), folders[tables], EXPECTED_SQL[query]
        )

    return start_all_cases(compare)


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", SETTINGS_BY_DATASET)
def test_query_matches_reference_sql(request, comparisons, query, tables):
    request.getfixturevalue(f"{tables}_folder")
    comparisons[request.node.callspec.id].result()
