"""DuckDB SQL reference implementation of the loading rules, used to cross-check the Spark code."""

from collections.abc import Callable

from pyspark.sql.types import ArrayType, DateType, LongType, StringType, StructField

from settlebook.models.duckdb_sql import (
    STAGED_COLUMNS,
    changed_tables,
    count_where,
    day_of,
)
from settlebook.sources.extracts import FEEDS, Feed

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def _cast_field_sql(field: StructField) -> str:
    column = f'"{field.name}"'
    if isinstance(field.dataType, StringType):
        return column
    if isinstance(field.dataType, ArrayType):
        trimmed = f"regexp_replace(piece, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
        elements = f"list_transform(string_split(coalesce({column}, ''), '|'), lambda piece: {trimmed})"
        return f"list_filter({elements}, lambda piece: piece <> '')"
    if isinstance(field.dataType, LongType):
        return f"CASE WHEN regexp_full_match({column}, '[+-]?[0-9]+') THEN try_cast({column} AS BIGINT) END"
    pattern = (
        "%Y-%m-%d" if isinstance(field.dataType, DateType) else "%Y-%m-%d %H:%M:%S UTC"
    )
    parsed = f"try_strptime({column}, '{pattern}')"
    value = (
        f"CAST({parsed} AS DATE)"
        if isinstance(field.dataType, DateType)
        else f"timezone('UTC', {parsed})"
    )
    return f"CASE WHEN strftime({parsed}, '{pattern}') = {column} AND year({parsed}) BETWEEN 1 AND 9999 THEN {value} END"


def _required_columns(feed: Feed) -> list[str]:
    return [
        f.name
        for f in feed.schema.fields
        if not f.nullable and not isinstance(f.dataType, ArrayType)
    ]


def _feed_ctes(feed: Feed) -> str:
    """Build the CTEs for a feed's `_text` and `_checked` records, `_rejects`, `_refused` files and loaded rows."""
    name, columns = feed.name, feed.schema.names
    header = "h.fields" if feed.read_by_header else repr(columns)
    is_valid_header = " AND ".join(
        f"len(list_filter(fields, lambda f: f = '{column}')) = 1" for column in columns
    )
    typed_columns = ", ".join(
        f'{_cast_field_sql(field)} AS "{field.name}"' for field in feed.schema.fields
    )
    missing_cases = " ".join(
        f"WHEN \"{column}\" IS NULL THEN '{column}'"
        for column in _required_columns(feed)
    )
    mistyped_cases = " ".join(
        f"WHEN \"{field.name}\" IS NOT NULL AND {_cast_field_sql(field)} IS NULL THEN '{field.name}'"
        for field in feed.schema.fields
    )
    has_header = (
        f"file_name IN (SELECT file_name FROM {name}_headers)"
        if feed.read_by_header
        else "true"
    )
    return f"""
    {name}_lines AS (
        SELECT *, regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AS quoted_well,
               list_transform(regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1),
                   lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
        FROM {feed.csv_table} WHERE line_text <> ''),
    {name}_headers AS (SELECT * FROM {name}_lines WHERE line_no = 1 AND quoted_well AND {is_valid_header}),
    {name}_text AS (
        SELECT l.file_name, l.line_no, l.line_text, l.quoted_well AND len(l.fields) = len({header}) AS well_formed,
               {", ".join(f"l.fields[list_position({header}, '{column}')] AS {column}" for column in columns)}
        FROM {name}_lines l {f"JOIN {name}_headers h USING (file_name)" if feed.read_by_header else ""}
        WHERE l.line_no <> 1),
    {name}_checked AS (
        SELECT file_name, line_no, line_text, well_formed, {typed_columns},
               CASE WHEN well_formed THEN CASE {missing_cases} {mistyped_cases} END END AS column_name,
               CASE WHEN NOT well_formed THEN 'malformed' WHEN CASE {missing_cases} END IS NOT NULL THEN 'missing'
                    WHEN CASE {mistyped_cases} END IS NOT NULL THEN 'type' END AS reason
        FROM {name}_text),
    {name}_rejects AS (
        SELECT file_name, line_no, reason, column_name, line_text FROM {name}_checked WHERE reason IS NOT NULL
        UNION ALL
        SELECT file_name, line_no, 'header', NULL, line_text FROM {name}_lines WHERE line_no = 1 AND NOT {has_header}),
    {name}_refused AS (
        SELECT file_name FROM {name}_rejects UNION SELECT file_name FROM {feed.csv_table} WHERE NOT {has_header}),
    loaded_{name} AS (
        SELECT {", ".join(columns)} FROM {name}_checked
        WHERE file_name NOT IN (SELECT file_name FROM {name}_refused))"""


def _union_all_feeds(build_query: Callable[[Feed], str]) -> str:
    return " UNION ALL ".join(f"({build_query(feed)})" for feed in FEEDS)


def _load_report_sql(feed: Feed) -> str:
    null_count = " + ".join(
        count_where(f"{column} IS NULL") for column in _required_columns(feed)
    )
    return f"""
    SELECT '{feed.name}' AS table_name,
           (SELECT count(DISTINCT file_name) FROM {feed.csv_table}) - count(*) AS files_loaded,
           count(*) AS files_refused,
           (SELECT count(*) FROM loaded_{feed.name}) AS row_count,
           (SELECT {null_count} FROM {feed.name}_text WHERE well_formed) AS null_required
    FROM {feed.name}_refused"""


def _missing_required_sql(feed: Feed) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{feed.name}' AS feed, '{column}' AS column_name, {count_where(f"{column} IS NULL")} AS null_rows
        FROM {feed.name}_text WHERE well_formed"""
        for column in _required_columns(feed)
    )


def _header_problems_sql(feed: Feed) -> str:
    expected = repr(feed.schema.names)
    position_mismatch = (
        f"list_position(names, column_name) <> list_position({expected}, column_name)"
    )
    is_moved = "false" if feed.read_by_header else position_mismatch
    return f"""
    SELECT '{feed.name}' AS feed, file_name, column_name,
           CASE WHEN NOT list_contains({expected}, column_name) THEN 'unexpected'
                WHEN NOT list_contains(names, column_name) THEN 'missing'
                WHEN len(list_filter(names, lambda n: n = column_name)) > 1 THEN 'repeated'
                WHEN {is_moved} THEN 'moved' END AS problem
    FROM (SELECT *, unnest(list_distinct(names || {expected})) AS column_name
          FROM (SELECT file_name, coalesce(string_split(max(line_text) FILTER (line_no = 1 AND line_text <> ''), ','),
              []) AS names
                FROM {feed.csv_table} GROUP BY file_name))
    WHERE problem IS NOT NULL"""


LOAD_CTES = ",".join(map(_feed_ctes, FEEDS))

LOADED_TRANSACTIONS = f"WITH {LOAD_CTES} SELECT * FROM loaded_transactions"

LOADED_SETTLEMENTS = f"WITH {LOAD_CTES} SELECT * FROM loaded_settlements"

LOADED_MERCHANTS = f"WITH {LOAD_CTES} SELECT * FROM loaded_merchants"

LOAD_REPORT = f"WITH {LOAD_CTES} {_union_all_feeds(_load_report_sql)}"

REJECTED_LINES = f"WITH {LOAD_CTES} " + _union_all_feeds(
    lambda feed: f"SELECT '{feed.name}' AS feed, * FROM {feed.name}_rejects"
)

MISSING_REQUIRED = f"WITH {LOAD_CTES} {_union_all_feeds(_missing_required_sql)}"

HEADER_PROBLEMS = _union_all_feeds(_header_problems_sql)

TRANSACTIONS_FROM_TEXT = f"""WITH {LOAD_CTES}
    SELECT file_name, line_no, {STAGED_COLUMNS} FROM transactions_checked WHERE well_formed AND status <> 'test'"""

SETTLEMENTS_FROM_TEXT = f"""WITH {LOAD_CTES}
    SELECT * EXCLUDE (line_text, well_formed, column_name, reason) FROM settlements_checked WHERE well_formed"""

EXTRACT_ROW_COUNTS = f"WITH {changed_tables()} " + _union_all_feeds(lambda feed: f"""
    SELECT 'first' AS extract, '{feed.name}' AS table_name, count(*) AS row_count FROM raw_{feed.name}
    UNION ALL SELECT 'next', '{feed.name}', count(*) FROM next_{feed.name}""")

SETTLEMENTS_UNCHANGED = "SELECT * FROM raw_settlements"

UPSERTED_TRANSACTIONS = f"""
    SELECT * EXCLUDE (change_id, changed_at, deleted), {day_of("created_at")} AS transaction_date
    FROM (FROM raw_transactions UNION ALL BY NAME FROM transaction_changes WHERE NOT deleted)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC NULLS LAST,
        updated_at DESC NULLS LAST) = 1"""
