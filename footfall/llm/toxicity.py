"""A toxicity classifier trained with positive-unlabelled (PU) learning. It needs no negative labels.

See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). Unlabelled text is a mixture
in which a fraction `prior` of the documents is toxic. The risk on non-toxic documents is therefore the risk on the
unlabelled ones minus `prior` times that on the toxic ones. Overfitting drives this estimate below zero, which is
impossible for a true risk, so training then takes a gradient ascent step on it instead.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.errors import SettingsError
from footfall.llm import linear, minhash
from footfall.llm.linear import SparseFeatures, HashedScorer, SampleLimits, sigmoid
from footfall.llm.tasks import slice_by_size
from footfall.llm.words import TokenizedTexts, hash_strings

TOXICITY_THRESHOLD = 0.5

_STEM_LENGTHS = (4, 5, 6, 7)


@dataclass(frozen=True)
class TrainingConfig:
    toxic: SampleLimits = SampleLimits(rows=6000, text_bytes=16 << 20)
    unlabelled: SampleLimits = SampleLimits(rows=10_000, text_bytes=24 << 20)
    min_evidence: float = 6.0
    """Minimum log-likelihood ratio for a feature to be selected; see `_select_features`."""
    steps: int = 600
    rate: float = 0.2
    sparsity: float = 1e-5


def train(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> HashedScorer:
    """Train a scorer. Documents whose `doc_id` has `toxic` = 1 in `labels` are positives; all `docs` are unlabelled.

    `prior` is the fraction of toxic documents in `docs`. It defaults to their fraction among the non-null labels,
    which is valid if the labelled documents were sampled at random; labels of 0 are used for nothing else. Duplicate
    and near-duplicate rows count once, and a null text is treated as empty. With no positives, as with empty tables,
    every score is effectively 0.
    """
    if prior is None:
        prior = (
            labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
        )
    if not 0 <= prior <= 1:
        raise SettingsError("The share of toxic documents must lie between 0 and 1.")
    toxic_ids = config.toxic.rows_of(
        labels.filter(F.col("toxic") == 1).select("doc_id")
    )
    toxic_df = config.toxic.texts_of(
        docs.select("doc_id", "text").join(
            F.broadcast(toxic_ids), "doc_id", "left_semi"
        )
    )
    unlabelled_df = config.unlabelled.texts_of(docs)
    sample_df = toxic_df.withColumn("is_confirmed", F.lit(True)).union(
        unlabelled_df.withColumn("is_confirmed", F.lit(False))
    )

    def fit_sample(sample: pa.Table) -> HashedScorer:
        groups = (
            sample.filter(pc.field("is_confirmed") == is_positive).sort_by("through")
            for is_positive in (True, False)
        )
        return fit(
            *(
                _drop_near_duplicates(group["text"].combine_chunks())
                for group in groups
            ),
            prior,
            config,
        )

    return linear.fit_on_executor(
        sample_df, fit_sample, HashedScorer.constant(word_features, 0.0)
    )


def fit(
    toxic_texts: pa.Array,
    unlabelled_texts: pa.Array,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> HashedScorer:
    """Minimize the non-negative PU risk under the sigmoid loss, which is bounded and so tolerates some label noise.

    Weights are constrained to be non-negative, so benign words cannot cancel out toxic ones.
    """
    if not (len(toxic_texts) and len(unlabelled_texts) and prior):
        return HashedScorer.constant(word_features, 0.0)
    feature_indices = _select_features(
        toxic_texts, unlabelled_texts, prior, config.min_evidence
    )
    batches = linear.TrainingBatches(
        word_features, [toxic_texts, unlabelled_texts], feature_indices
    )
    parameters, optimizer = np.zeros(len(feature_indices) + 1), linear.AdamOptimizer(
        config.rate, config.steps
    )
    l1_penalty = np.append(np.full(len(feature_indices), config.sparsity), 0.0)
    for step in range(config.steps):
        batch_features = [features for _, features in batches.at(step)]
        logit_gradients = compute_risk_gradients(
            *(
                features.times(parameters) + parameters[-1]
                for features in batch_features
            ),
            prior,
        )
        parameters += optimizer.step(
            sum(map(batches.gradient, batch_features, logit_gradients)) + l1_penalty
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return batches.scorer(parameters)


def compute_risk_gradients(
    toxic_logits: np.ndarray, unlabelled_logits: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the training objective with respect to the toxic and the unlabelled logits."""
    toxic_scores = sigmoid(toxic_logits)
    unlabelled_scores = sigmoid(unlabelled_logits)
    toxic_gradients = prior * toxic_scores * (1 - toxic_scores) / len(toxic_logits)
    unlabelled_gradients = (
        unlabelled_scores * (1 - unlabelled_scores) / len(unlabelled_logits)
    )
    negative_class_risk = unlabelled_scores.mean() - prior * toxic_scores.mean()
    if negative_class_risk < 0:
        return toxic_gradients, -unlabelled_gradients
    # Raising a toxic document's score lowers both the positive-class risk and the estimated negative-class risk.
    return -2 * toxic_gradients, unlabelled_gradients


def word_features(texts: pa.Array) -> SparseFeatures:
    """Return hashed word and stem frequencies. Long texts are downweighted, as they match more features by chance."""
    tokens = TokenizedTexts.of(texts)
    normalized_vocabulary = tokens.plain_vocabulary()
    word_lengths = pc.utf8_length(normalized_vocabulary).to_numpy()[tokens.codes]
    rows = [tokens.rows]
    columns = [
        linear.to_feature_indices(hash_strings(normalized_vocabulary))[tokens.codes]
    ]
    for stem_length in _STEM_LENGTHS:
        stem_indices = linear.to_feature_indices(
            hash_strings(
                pc.utf8_slice_codeunits(normalized_vocabulary, 0, stem_length),
                seed=stem_length,
            )
        )
        rows.append(tokens.rows[word_lengths >= stem_length])
        columns.append(stem_indices[tokens.codes[word_lengths >= stem_length]])
    counts = SparseFeatures.counted(
        np.concatenate(rows), np.concatenate(columns), len(texts)
    )
    return counts.with_values(
        np.sqrt(counts.values) * ((1 + tokens.counts / 100) ** -0.25)[counts.rows]
    )


def _select_features(
    toxic_texts: pa.Array,
    unlabelled_texts: pa.Array,
    prior: float,
    min_log_ratio: float,
) -> np.ndarray:
    """Select features by the log-likelihood ratio of "occurs only in toxic texts" to "occurs equally in all texts".

    Without feature selection, the model could overfit to rare words in the few confirmed toxic texts.
    """
    toxic_counts, unlabelled_counts = (
        linear.compute_document_frequencies(word_features, texts)
        for texts in (toxic_texts, unlabelled_texts)
    )
    candidates = np.flatnonzero(toxic_counts)
    log_ratio_per_text = np.log(
        (len(toxic_texts) + len(unlabelled_texts))
        / (len(toxic_texts) + prior * len(unlabelled_texts))
    )
    return candidates[
        toxic_counts[candidates] * log_ratio_per_text
        + unlabelled_counts[candidates] * (log_ratio_per_text + np.log(prior))
        >= min_log_ratio
    ]


def _drop_near_duplicates(texts: pa.Array) -> pa.Array:
    """Keep the first text of each near-duplicate group, whose shared words would otherwise all look predictive."""
    signatures = [
        minhash.compute_signatures(texts[row_slice], width=5, hashes=64)
        for row_slice in slice_by_size(pc.binary_length(texts))
    ]
    bands = np.concatenate([np.zeros((0, 64), np.uint16), *signatures]).view(np.uint64)
    return texts.take(
        reduce(
            np.intersect1d, (np.unique(band, return_index=True)[1] for band in bands.T)
        )
    )
