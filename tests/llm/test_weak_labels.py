import numpy as np
import pytest

from footfall.llm import plans, weak_labels
from footfall.llm.weak_labels import ABSTAINS, GOOD, JUNK, LABELLING_FUNCTIONS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_rows


def test_predictions_match_held_out_labels(spark, sample_data):
    scores = collect_by_id(plans.quality_scores(spark, sample_data))
    labels = plans.read_table(spark, sample_data, "labels")

    outcomes = [
        (row["quality"], scores[row["doc_id"]]["predicted"])
        for row in collect_rows(labels)
    ]

    for label in (0, 1):
        assert outcomes.count((label, label)) > 0.95 * (
            outcomes.count((label, 0)) + outcomes.count((label, 1))
        )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng, num_docs = np.random.default_rng(0), 200_000
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.6, 0.85])
    accuracy_on_junk = np.array([0.6, 0.9, 0.8, 0.95, 0.5])
    true_labels = np.where(rng.random((num_docs, 1)) < 0.8, GOOD, JUNK)
    votes = np.where(
        rng.random((num_docs, 5))
        < np.where(true_labels == GOOD, accuracy_on_good, accuracy_on_junk),
        true_labels,
        -true_labels,
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAINS

    model = weak_labels.estimate_label_model(
        LABELLING_FUNCTIONS[:5], *np.unique(votes, axis=0, return_counts=True)
    )

    assert model.good_share == pytest.approx(0.8, abs=0.01)
    assert np.array(list(model.accuracies().values())) == pytest.approx(
        np.column_stack([accuracy_on_good, accuracy_on_junk]), abs=0.02
    )


def test_scores_edge_case_and_duplicate_rows(spark):
    # Two kinds of synthetic junk, detected by different labelling functions.
    junk = [prose(seed).replace(" ", " | ") + " |" for seed in range(10)]
    junk += [
        " ".join(word for word in prose(seed, 20).split() for _ in range(6))
        for seed in range(10)
    ]
    texts = [*junk, *map(prose, range(100)), *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        make_corpus_df(spark, [*enumerate(texts), (20, texts[20]), (None, texts[21])])
    )

    scorer = weak_labels.train_scorer(docs, weak_labels.fit_label_model(docs))

    scores = [
        row["quality"]
        for row in collect_rows(docs.select(scorer.score().alias("quality")))
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[-2:] == scores[20:22]
    assert max(scores[:20]) < 0.5 < min(scores[20:120])
    assert scores[120] == scores[121] == scores[122] < 0.5


def test_scorer_trained_on_empty_corpus_returns_neutral_score(spark):
    docs = make_corpus_df(spark, [])

    scorer = weak_labels.train_scorer(docs, weak_labels.fit_label_model(docs))

    assert docs.select(scorer.score()).isEmpty()
    assert make_corpus_df(spark, ["text"]).select(scorer.score()).first()[0] == 0.5
