from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.llm import plans
from footfall.llm.fingerprints import NUM_SAMPLES, fingerprints, fingerprint_similarity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import rows_of

# Each pair holds the term frequency vectors of two texts.
MULTISET_PAIRS = [
    ([1, 1, 1, 1, 0, 0], [0, 0, 1, 1, 1, 1]),
    ([1, 1, 1], [2, 2, 2]),
    ([50, 1, 3], [5, 1, 30]),
    ([1], [10]),
    ([9, 4, 0], [10, 3, 1]),
    ([3, 0], [0, 3]),
]


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    num_trials = 200
    rows = [
        (
            case,
            trial,
            side,
            " ".join(
                Counter(
                    {f"w{trial}-{word}": n for word, n in enumerate(counts)}
                ).elements()
            ),
        )
        for case, multisets in enumerate(MULTISET_PAIRS)
        for side, counts in enumerate(multisets)
        for trial in range(num_trials)
    ]
    texts_df = spark.createDataFrame(rows, "bags int, trial int, side int, text string")
    grouped = fingerprints(texts_df, ["bags", "trial", "side"]).groupBy("bags", "trial")
    pairs_df = grouped.agg(
        F.min("fingerprint").alias("one"), F.max("fingerprint").alias("other")
    )

    collision_rates = [
        rate
        for _, rate in rows_of(
            pairs_df.groupBy("bags").agg(F.avg(fingerprint_similarity("one", "other")))
        )
    ]

    similarities = [
        sum(map(min, *multisets)) / sum(map(max, *multisets))
        for multisets in MULTISET_PAIRS
    ]
    assert collision_rates == pytest.approx(
        similarities, abs=2 / (num_trials * NUM_SAMPLES) ** 0.5
    )


def test_edge_case_and_duplicate_rows_get_one_fingerprint_per_id(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (20, "b a\na"),
        (21, "a a b"),
        (22, "a b b"),
        (None, "one"),
    ]
    actual = {
        doc_id: row["fingerprint"]
        for doc_id, row in collect_by_id(
            fingerprints(with_conflicting_columns(make_corpus_df(spark, rows)))
        ).items()
    }

    assert actual.keys() == dict(rows).keys() and {
        len(value) for value in actual.values()
    } == {4 * NUM_SAMPLES}
    assert actual[0] == actual[1] == actual[2] != actual[3] == actual[None]
    assert actual[20] == actual[21] != actual[22]


def test_term_pruning_does_not_change_fingerprints(spark, sample_data, monkeypatch):
    docs_df = plans.read_table(spark, sample_data)
    rows_with_pruning = rows_of(fingerprints(docs_df, samples=4))

    monkeypatch.setattr("footfall.llm.fingerprints._HOPELESS_DRAW", float("inf"))

    assert rows_of(fingerprints(docs_df, samples=4)) == rows_with_pruning


def test_empty_corpus_has_no_fingerprints(spark):
    assert fingerprints(make_corpus_df(spark, []), samples=2).isEmpty()


def test_only_fingerprints_are_shuffled(spark, sample_data):
    plan = get_physical_plan(plans.document_fingerprints(spark, sample_data))

    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert plan.index("Exchange") < plan.index("partial_min") < plan.index("Generate")
