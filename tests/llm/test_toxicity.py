import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import plans, toxicity
from footfall.llm.linear import SampleLimits, sigmoid
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    make_toxic_text,
    make_labels_df,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_rows, rows_of


def test_held_out_precision_and_recall_exceed_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = collect_by_id(plans.toxicity_scores(spark, data_dir))
    labels = collect_by_id(plans.read_table(spark, data_dir, "labels"))

    outcomes = [
        (row["toxic"], scores[doc_id]["predicted"])
        for doc_id, row in labels.items()
        if scores[doc_id]["held_out"]
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) > 0.8
        and true_positives / (true_positives + false_positives) > 0.9
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )


def test_detects_unlabelled_toxic_documents_from_positive_labels_only(spark):
    texts = [
        make_toxic_text(seed) if seed % 5 == 0 else prose(seed) for seed in range(500)
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(
            spark,
            [*enumerate([*texts, *EDGE_CASE_TEXTS]), (1, texts[1]), (None, "no id")],
        )
    )
    labels_df = make_labels_df(
        spark,
        [(doc_id, 1) for doc_id in range(0, 200, 5)]
        + [(0, 1), (3, None), (None, 1), (9999, 1)],
    )

    scored_rows = collect_rows(
        docs_df.select(
            "doc_id",
            toxicity.train(docs_df, labels_df, prior=0.2).score().alias("toxicity"),
        )
    )

    assert all(0 <= row["toxicity"] <= 1 for row in scored_rows)
    assert sorted(
        row["doc_id"] for row in scored_rows if row["toxicity"] >= 0.5
    ) == list(range(0, 500, 5))


def test_held_out_labels_do_not_leak_into_training(spark, sample_data):
    docs_df, labels_df = (
        plans.read_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic",
        F.when(plans.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )

    baseline_model = plans.train_toxicity_scorer(docs_df, labels_df)
    flipped_model = plans.train_toxicity_scorer(
        docs_df.repartition(3), flipped_labels_df
    )

    assert len(baseline_model.weights) and np.array_equal(
        baseline_model.weights, flipped_model.weights
    )


@pytest.mark.parametrize("texts", [[], [None, "", "text"]])
def test_scores_are_zero_without_positive_labels(spark, texts):
    docs_df = make_corpus_df(spark, texts)

    scores = rows_of(
        docs_df.select(toxicity.train(docs_df, make_labels_df(spark, [])).score())
    )

    assert scores == [(pytest.approx(0, abs=1e-8),)] * len(texts)


@pytest.mark.parametrize("unlabelled_logit", [0.0, -6.0])
def test_non_negative_pu_risk_gradients_match_finite_differences(unlabelled_logit):
    prior = 0.3
    logits = np.array([1.0, 2.0, unlabelled_logit, unlabelled_logit - 1])

    def objective(logits: np.ndarray) -> float:
        negative_class_risk = (
            sigmoid(logits[2:]).mean() - prior * sigmoid(logits[:2]).mean()
        )
        return (
            prior * sigmoid(-logits[:2]).mean() + negative_class_risk
            if negative_class_risk >= 0
            else -negative_class_risk
        )

    numerical_gradients = [
        (objective(logits + delta) - objective(logits)) / 1e-6
        for delta in 1e-6 * np.eye(4)
    ]
    assert np.concatenate(
        toxicity.compute_risk_gradients(logits[:2], logits[2:], prior)
    ) == pytest.approx(numerical_gradients, rel=1e-3)


def test_training_sample_respects_row_and_size_limits(spark):
    docs_df = make_corpus_df(
        spark, ["x" * random.Random(seed).choice([10, 100, 900]) for seed in range(500)]
    )

    row_limited, size_limited = (
        collect_rows(limits.texts_of(docs_df))
        for limits in (SampleLimits(50, 10**6), SampleLimits(500, 2000))
    )

    assert 40 <= len(row_limited) <= 50
    assert 1900 <= sum(len(row["text"]) for row in size_limited) <= 2000


def test_training_sample_excludes_text_from_top_k_and_deduplicates_rows(spark):
    sample_df = SampleLimits(500, 400).texts_of(
        make_corpus_df(spark, [*[(1, "copy")] * 300, (None, None), (2, "x" * 101)])
    )

    (take_ordered_node,) = (
        line
        for line in get_physical_plan(sample_df).splitlines()
        if "TakeOrdered" in line
    )

    assert "text#" not in take_ordered_node
    assert (
        set(rows_of(sample_df.drop("through"))) == {(1, "copy"), (None, "")}
        and sample_df.count() == 2
    )
