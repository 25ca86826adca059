from collections import Counter, defaultdict

import pytest

from footfall.llm import plans
from footfall.llm.curriculum import Curriculum
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_rows, rows_of


def make_schedules_df(spark, **schedules_by_source):
    return spark.createDataFrame(
        list(schedules_by_source.items()), "source string, schedule array<double>"
    )


def compute_expected_targets(sizes: dict) -> dict:
    """Compute the standard mix targets by capping sources and redistributing the excess until none exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        shares = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_standard_mix(rows: list[dict]) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
        assert row["taken"] == len(row["positions"]) * row["size"] <= 2 * row["size"]
        assert all(0 < position < 1 for position in row["positions"])
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_plan_meets_targets_and_is_sorted_by_first_position(spark, sample_data):
    rows = collect_rows(plans.source_mix(spark, sample_data))
    first_positions = [row["positions"][0] for row in rows if row["positions"]]

    assert_standard_mix(rows)
    assert len(rows) == plans.read_table(spark, sample_data).count()
    assert first_positions == sorted(first_positions)


def test_mix_is_independent_of_partitioning_with_edge_cases_and_skew(
    spark, tiny_slices
):
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (100 + seed, prose(seed, 300), ["hot", "hot", None, "Z", "é"][seed % 5])
        for seed in range(150)
    ]
    rows += [
        (None, "no id", "Z"),
        (7, "twice", ""),
        (7, "twice", ""),
        (8, None, "wordless"),
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows))
    curriculum = Curriculum(docs_df)
    plan_df = plans.plan_standard_mix(curriculum).cache()
    plan_rows = collect_rows(plan_df)
    arranged_df = curriculum.arrange(plan_df)

    assert_standard_mix(plan_rows)
    assert len(plan_rows) == len(rows) and arranged_df.columns == docs_df.columns
    assert rows_of(
        plans.plan_standard_mix(Curriculum(docs_df.repartition(3)))
    ) == rows_of(plan_df)
    expected_counts = Counter(
        row["doc_id"] for row in plan_rows for _ in row["positions"]
    )
    assert (
        Counter(row["doc_id"] for row in collect_rows(arranged_df)) == expected_counts
    )


def test_source_proportions_follow_weight_schedules(spark):
    sources = ["early", "middle", "late", "unlisted"]
    curriculum = Curriculum(
        make_corpus_df(
            spark,
            [(doc_id, "two words", sources[doc_id % 4]) for doc_id in range(3200)],
        )
    )
    weights_df = make_schedules_df(
        spark, early=[1.0, 0.0, 0.0], middle=[0.0, 1.0, 0.0], late=[0.0, 0.0, 1.0]
    )

    source_order = [
        row["source"]
        for row in collect_rows(
            curriculum.arrange(curriculum.plan(weights_df, budget=0.5))
        )
    ]

    assert [
        Counter(source_order[start : start + 400])
        for start in range(0, len(source_order), 400)
    ] == [
        {"early": 300, "middle": 100},
        {"early": 100, "middle": 300},
        {"middle": 300, "late": 100},
        {"middle": 100, "late": 300},
    ]


def test_empty_corpus_produces_empty_mix(spark):
    curriculum = Curriculum(make_corpus_df(spark, []))

    assert curriculum.arrange(plans.plan_standard_mix(curriculum)).isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(Exception, match="none of them negative"):
        Curriculum(make_corpus_df(spark, [(1, "text", "web")])).plan(
            make_schedules_df(spark, web=[2.0, -1.0])
        )
