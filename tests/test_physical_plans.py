"""Tests that physical plans prune scans, shuffle events only once and never pass rows through Python."""

import re

import pytest

from footfall.plans.snapshot import SNAPSHOT_TIME
from footfall.reports import conversion, funnels, kpis, revenue, sessions, traffic
from footfall.sources.dataset import Dataset
from footfall.sources.messages import decode_valid_events
from tests.support import make_event, list_data_files, make_df


@pytest.fixture
def events(spark, sample_data):
    return Dataset(spark, sample_data).events()


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(events, plan_of):
    plan = plan_of(revenue.revenue_by_country(events))

    assert "EqualTo(event_type,purchase)" in plan
    assert (
        "ReadSchema: struct<event_type:string,country:string,price:decimal(10,2)>"
        in plan
    )


def test_recent_purchases_prunes_older_month_partitions(spark, warehouse):
    table = warehouse.events.create()
    table.append(
        make_df(
            spark,
            [
                make_event("purchase", day, price="1")
                for day in ("2024-03-31", "2024-05-01")
            ],
        )
    )
    for file in list_data_files(table, 202403):
        # Corrupt the file so that the query fails if it reads this partition.
        file.write_bytes(b"not Parquet")

    assert revenue.recent_purchases(table.read(), SNAPSHOT_TIME).count() == 1


def test_recent_events_avoids_global_sort(events, plan_of):
    plan = plan_of(traffic.recent_events(events))

    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_approximate_kpis_scan_once_without_shuffling_by_id(events, plan_of):
    plan = plan_of(kpis.kpi_summary(events))

    assert plan.count("ReadSchema") == 1
    assert not re.search(r"hashpartitioning\([^)]*_id", plan)


def test_all_funnel_steps_and_windows_share_one_shuffle(events, plan_of):
    assert plan_of(funnels.session_funnel_levels(events)).count("hashpartitioning") == 1


@pytest.mark.parametrize(
    "report",
    [
        funnels.session_funnel_levels,
        funnels.funnel_distribution,
        sessions.session_steps,
        sessions.session_sequences,
        sessions.view_purchase_sequences,
        sessions.busiest_session_timeline,
        conversion.purchase_attribution,
    ],
)
def test_events_with_skewed_session_are_shuffled_by_slice_and_scanned_twice(
    spark, events, tiny_slices, report
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    report(events.mapInArrow(count_rows, events.schema))
    scans_while_planning = rows_read.value / events.count()

    result_df = report(events)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert scans_while_planning + plan.count("FileScan") == 2
    assert (
        len(
            re.findall(r"- Exchange hashpartitioning.*_slice.*REPARTITION_BY_NUM", plan)
        )
        == 1
    )
    assert "SortMergeJoin" not in plan


def test_messages_are_decoded_once_in_the_jvm(spark, sample_data, plan_of):
    plan = plan_of(
        decode_valid_events(Dataset(spark, sample_data).messages()).filter(
            "price > 0 AND country = 'DE'"
        )
    )

    assert plan.count("parseJson") == plan.count("regexp_replace") == 1
    assert "Python" not in plan
