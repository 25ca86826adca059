"""Tests for running user-supplied SQL scripts."""

import json

from footfall.plans.health import run_sql_file
from footfall.plans.sessions import FUNNEL_DISTRIBUTION_SQL
from footfall.sources.dataset import Dataset
from footfall.sql_scripts import run_script, split_statements
from tests.support import NOON, assert_same_rows, rows_of, run_sql


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        "-- it's one; not two\nSELECT ';', \"a;b\", `c;d`",
        r"SELECT 'it\'s;' /* ; */, r'\', 1 - -2",
        "SELECT 3",
    ]

    assert split_statements(";\n".join(statements) + ";; -- the end;") == statements


def test_statements_run_in_order_with_as_of_parameter(spark, awkward_data, tmp_path):
    script_path = tmp_path / "mine.sql"
    script_path.write_text(
        "CREATE OR REPLACE TEMPORARY VIEW sales AS SELECT * FROM web_events WHERE event_type = 'purchase';"
        "SELECT count(*) AS sales, max(NULL) AS nothing FROM sales WHERE event_time <= :as_of"
    )
    sales_sql = "SELECT count(*) FROM web_events WHERE event_type = 'purchase' AND event_time <= '2024-05-10 18:00:00'"
    [(expected,)] = rows_of(run_sql(awkward_data, sales_sql))

    [(statement_number, result)] = rows_of(
        run_sql_file(spark, awkward_data, str(script_path))
    )

    assert (statement_number, json.loads(result)) == (
        2,
        {"sales": expected, "nothing": None},
    )


def test_statements_can_query_reports(spark, awkward_data):
    script = "SELECT level_hour, count(*) FROM session_funnel_levels GROUP BY ALL"

    [levels_df] = run_script(Dataset(spark, awkward_data), script, NOON)

    assert_same_rows(
        levels_df,
        run_sql(
            awkward_data, f"SELECT level, sessions FROM ({FUNNEL_DISTRIBUTION_SQL})"
        ),
    )


def test_default_health_checks_cover_all_rows_of_three_tables(spark, awkward_data):
    results = [
        (number, json.loads(result))
        for number, result in rows_of(run_sql_file(spark, awkward_data))
    ]
    counts_sql = "SELECT (SELECT count(*) FROM web_events), sum(event_count), (SELECT count(*) FROM query_log)"

    def sum_column(statement_number: int, column: str) -> int:
        return sum(row[column] for number, row in results if number == statement_number)

    assert [
        (sum_column(2, "events"), sum_column(3, "events"), sum_column(4, "statements"))
    ] == rows_of(run_sql(awkward_data, f"{counts_sql} FROM minute_partials"))
