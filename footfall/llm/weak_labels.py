"""A quality classifier trained with weak supervision. It needs no labelled documents.

Several heuristic labelling functions each vote good or junk on a document, or abstain. Expectation-maximisation (EM)
estimates their accuracies from their agreement across the corpus (Dawid and Skene, 1979). The posterior labels then
train a hashed linear scorer, which uses only the text and so generalizes to documents on which all heuristics abstain.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import linear
from footfall.llm.linear import SparseFeatures, HashedScorer, SampleLimits, sigmoid
from footfall.llm.quality_rules import compute_metrics
from footfall.llm.words import TokenizedTexts, hash_strings
from footfall.operators.skew import collect_bounded

QUALITY_THRESHOLD = 0.5

GOOD, ABSTAINS, JUNK = 1, 0, -1

_MAX_VOTE_PATTERNS = 3**11
_MAX_EM_ITERATIONS = 1000


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic defined by two SQL predicates on `quality_rules.compute_metrics` output. Abstains if neither holds."""

    name: str
    junk_if: str
    good_if: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.junk_if), JUNK)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAINS)
        )


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"
    ),
    LabellingFunction(
        "words_with_letters",
        "n_letter_words <= 0.8 * n_words",
        "n_letter_words > 0.95 * n_words",
    ),
    LabellingFunction(
        "punctuation",
        r"regexp_count(text, r'\p{Punct}') >= 0.12 * word_chars",
        r"regexp_count(text, r'\p{Punct}') < 0.08 * word_chars",
    ),
    LabellingFunction(
        "stutters", "n_stutters > 0.15 * n_words", "n_stutters < 0.05 * n_words"
    ),
    LabellingFunction(
        "variety",
        "n_distinct_words < pow(n_words, 0.8)",
        "n_distinct_words > pow(n_words, 0.88)",
    ),
    LabellingFunction(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_dup_lines = 0 AND n_lines > 2",
    ),
    LabellingFunction(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "n_words >= 20",
    ),
    LabellingFunction(
        "ending",
        r"n_words = 0 OR right(rtrim(text), 1) RLIKE r'[#*%&|]'",
        "right(rtrim(text), 1) = '.'",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each labeller's per-class accuracy when it does not abstain."""

    labellers: Sequence[LabellingFunction]
    good_share: float
    right_on_good: np.ndarray
    right_on_junk: np.ndarray

    def accuracies(self) -> Mapping[str, tuple[float, float]]:
        return dict(
            zip(
                (labeller.name for labeller in self.labellers),
                zip(self.right_on_good, self.right_on_junk),
            )
        )

    def chance_of_good(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the document is good, for each row of votes."""
        good_vote_weights = np.log(self.right_on_good / (1 - self.right_on_junk))
        junk_vote_weights = np.log((1 - self.right_on_good) / self.right_on_junk)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weights
            + (votes == JUNK) @ junk_vote_weights
        )


def fit_label_model(
    docs: DataFrame, labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS
) -> LabelModel:
    """Apply the labelling functions to every row, including duplicates, and estimate their accuracies.

    Only the document count per vote pattern is collected to the driver. For empty input, all estimates are 0.5.
    """
    pattern_counts = (
        compute_metrics(docs).groupBy(_votes_column(labellers)).count().orderBy("votes")
    )
    patterns = collect_bounded(pattern_counts, _MAX_VOTE_PATTERNS, "patterns of votes")
    votes = np.array([pattern["votes"] for pattern in patterns]).reshape(
        -1, len(labellers)
    )
    return estimate_label_model(
        labellers, votes, np.array([pattern["count"] for pattern in patterns], float)
    )


def estimate_label_model(
    labellers: Sequence[LabellingFunction], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Run expectation-maximisation over the vote patterns, with Laplace (add-one) smoothing."""
    # Each labeller detects only some kinds of junk, so initialize to junk on a few junk votes, even without a majority.
    posterior = 0.5 ** (votes == JUNK).sum(axis=1) ** 2
    for _ in range(_MAX_EM_ITERATIONS):
        good_counts = counts * posterior
        junk_counts = counts * (1 - posterior)
        model = LabelModel(
            labellers,
            good_share=(good_counts.sum() + 1) / (counts.sum() + 2),
            right_on_good=(good_counts @ (votes == GOOD) + 1)
            / (good_counts @ (votes != ABSTAINS) + 2),
            right_on_junk=(junk_counts @ (votes == JUNK) + 1)
            / (junk_counts @ (votes != ABSTAINS) + 2),
        )
        previous_posterior = posterior
        posterior = model.chance_of_good(votes)
        if np.abs(posterior - previous_posterior).max(initial=0) < 1e-9:
            break
    return model


def train_scorer(
    docs: DataFrame,
    label_model: LabelModel,
    sample_limits: SampleLimits = SampleLimits(),
    steps: int = 300,
) -> HashedScorer:
    """Train a logistic regression on the posterior labels of a bounded sample. A null text is treated as empty.

    For empty input, the scorer returns the label model's prior (`good_share`) for every text.
    """
    sample_df = sample_limits.texts_of(docs).repartition("doc_id")
    votes_df = compute_metrics(sample_df).select(
        "doc_id",
        "text",
        _votes_column(label_model.labellers),
        F.xxhash64("text").alias("lot"),
    )
    examples = votes_df.toArrow().sort_by("lot")
    if not len(examples):
        return HashedScorer.constant(style_features, label_model.good_share)
    texts = examples["text"].combine_chunks()
    targets = label_model.chance_of_good(
        pc.list_flatten(examples["votes"]).to_numpy().reshape(len(texts), -1)
    )

    is_frequent = linear.compute_document_frequencies(style_features, texts) >= max(
        2, len(texts) // 500
    )
    batches = linear.TrainingBatches(
        style_features, [texts], np.flatnonzero(is_frequent)
    )
    parameters = np.zeros(batches.n_columns + 1)
    optimizer = linear.AdamOptimizer(rate=0.3, steps=steps)
    weight_decay = np.append(np.full(batches.n_columns, 1e-4), 0.0)
    for step in range(steps):
        ((batch_indices, features),) = batches.at(step)
        errors = (
            sigmoid(features.times(parameters) + parameters[-1])
            - targets[batch_indices]
        )
        parameters += optimizer.step(
            batches.gradient(features, errors / len(batch_indices))
            + weight_decay * parameters
        )
    return batches.scorer(parameters)


def style_features(texts: pa.Array) -> SparseFeatures:
    """Return the square root of the relative frequency of each word and word shape in each text.

    A shape combines the last character (if not a letter), whether the word is capitalized, and whether it repeats the
    previous word. Texts with no words get a dedicated feature.
    """
    tokens = TokenizedTexts.of(texts)
    last_chars = pc.utf8_slice_codeunits(tokens.vocabulary, -1)
    shape_hashes = hash_strings(
        pc.if_else(pc.utf8_is_alpha(last_chars), "", last_chars), seed=1
    )
    shape_hashes += pc.utf8_is_title(tokens.vocabulary).to_numpy(
        zero_copy_only=False
    ) * np.uint64(2)
    is_repeat = (np.diff(tokens.codes, prepend=-1) == 0) & (
        np.diff(tokens.rows, prepend=-1) == 0
    )
    empty_rows = np.flatnonzero(tokens.counts == 0)
    hashes = [
        hash_strings(tokens.plain_vocabulary())[tokens.codes],
        shape_hashes[tokens.codes] + is_repeat,
    ]
    columns = linear.to_feature_indices(
        np.concatenate([*hashes, np.zeros(len(empty_rows), np.uint64)])
    )
    counts = SparseFeatures.counted(
        np.concatenate([tokens.rows, tokens.rows, empty_rows]), columns, len(texts)
    )
    return counts.with_values(
        np.sqrt(counts.values / np.maximum(tokens.counts, 1)[counts.rows])
    )


def _votes_column(labellers: Sequence[LabellingFunction]) -> Column:
    return F.array(*[labeller.vote() for labeller in labellers]).alias("votes")
