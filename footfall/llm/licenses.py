"""Detect the licences declared in documents.

A logistic regression over word n-grams from known licence phrases gives each paragraph a probability for each family
and for "unknown" (no licence, or one not seen in training). The probabilities are calibrated on held-out examples.
A prediction is accepted only if the paragraph also matches one of the predicted family's templates.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.license_texts import (
    LICENSE_FAMILIES,
    SENTENCE_TEMPLATES,
    HARD_NEGATIVES,
    UNKNOWN_LICENSE_NAMES,
    LicenseFamily,
)
from footfall.llm.linear import AdamOptimizer, SparseFeatures, SampleLimits
from footfall.llm.ragged import to_list_array
from footfall.llm.tasks import map_slices
from footfall.llm.words import TokenizedTexts, text_or_empty

UNKNOWN = "unknown"

_MAX_NGRAM_LENGTH = 3
_EXAMPLES_PER_FAMILY = 200
_FINDING_TYPE = pa.struct(
    {
        "paragraph": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
        "template": pa.string(),
        "similarity": pa.float64(),
    }
)


class NgramVocabulary:
    """An index of the word n-grams in a set of phrases. Ignores case, surrounding punctuation and comment markers."""

    def __init__(self, phrases: Sequence[str]):
        self._words = pa.array(
            sorted(
                set(
                    _normalize_spelling(
                        TokenizedTexts.of(pa.array(phrases))
                    ).to_pylist()
                )
                - {""}
            )
        )
        self._codes = np.unique(self._found_in(pa.array(phrases))[1])

    def __len__(self) -> int:
        return len(self._codes)

    def of(self, texts: pa.Array) -> SparseFeatures:
        """Return binary features indicating which vocabulary n-grams occur in each text."""
        rows, codes = self._found_in(texts)
        columns = np.minimum(np.searchsorted(self._codes, codes), len(self) - 1)
        is_known = self._codes[columns] == codes
        counts = SparseFeatures.counted(rows[is_known], columns[is_known], len(texts))
        return counts.with_values(np.ones(len(counts.rows)))

    def _found_in(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and code of each n-gram of known words. Codes use one base-N digit per word."""
        tokens = TokenizedTexts.of(texts)
        normalized = _normalize_spelling(tokens)
        is_word = (pc.binary_length(normalized).to_numpy() > 0)[tokens.codes]
        word_ids = np.append(
            pc.index_in(normalized, self._words)
            .fill_null(-1)
            .to_numpy()[tokens.codes[is_word]]
            + 1,
            0,
        )
        text_indices = np.append(tokens.rows[is_word], -1)
        ends = np.flatnonzero(word_ids)
        rows = [text_indices[ends]]
        codes = [word_ids[ends]]
        for _ in range(_MAX_NGRAM_LENGTH - 1):
            can_extend = (word_ids[ends + 1] > 0) & (
                text_indices[ends + 1] == text_indices[ends]
            )
            ends = ends[can_extend] + 1
            rows.append(text_indices[ends])
            codes.append(
                codes[-1][can_extend] * (len(self._words) + 1) + word_ids[ends]
            )
        return np.concatenate(rows), np.concatenate(codes)


@dataclass(frozen=True)
class LicenseModel:
    grams: NgramVocabulary
    classes: np.ndarray
    """Class labels: `UNKNOWN` followed by the family names."""
    weights: np.ndarray
    biases: np.ndarray
    templates: np.ndarray
    template_classes: np.ndarray

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        return _softmax(
            np.column_stack([features.times(weights) for weights in self.weights.T])
            + self.biases
        )

    def findings(self, paragraphs: pa.ListArray) -> pa.ListArray:
        """For each document, return the paragraphs classified as a licence family, with its closest template."""
        features = self.grams.of(paragraphs.values)
        probabilities = self.probabilities(features)
        hits = np.flatnonzero(probabilities.argmax(axis=1))
        predicted = probabilities[hits].argmax(axis=1)

        template_features = _to_dense(
            self.grams.of(pa.array(self.templates)), len(self.grams)
        )
        overlap = _to_dense(features, len(self.grams), hits) @ template_features.T
        similarities = np.where(
            predicted[:, None] == self.template_classes,
            overlap / template_features.sum(axis=1),
            -1,
        )
        closest = similarities.argmax(axis=1)

        doc_indices = pc.list_parent_indices(paragraphs).to_numpy()[hits]
        paragraph_indices = hits - paragraphs.offsets.to_numpy()[doc_indices]
        fields = (
            paragraph_indices,
            self.classes[predicted],
            probabilities[hits, predicted],
            self.templates[closest],
        )
        findings = pa.record_batch(
            [*fields, similarities.max(axis=1)], schema=pa.schema(_FINDING_TYPE)
        ).to_struct_array()
        return to_list_array(
            findings, np.bincount(doc_indices, minlength=len(paragraphs))
        )


def train(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    sample_limits: SampleLimits = SampleLimits(500, 2 << 20),
) -> LicenseModel:
    """Train the classifier on licence phrases mixed with background paragraphs, if any, from a bounded `docs` sample."""
    paragraphs = pc.list_flatten(
        pc.split_pattern(sample_limits.texts_of(docs).toArrow()["text"], "\n")
    )
    return fit(paragraphs.to_pylist(), families)


def fit(
    background: Sequence[str],
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    steps: int = 200,
) -> LicenseModel:
    """Train on 80% of the examples, then calibrate the temperature and unknown-class offset on the held-out 20%."""
    labelled_templates = [
        (text, label)
        for label, family in enumerate(families.values(), 1)
        for text in sum(family, ())
    ]
    templates, template_classes = map(
        np.array, zip(*sorted(labelled_templates, key=lambda entry: -len(entry[0])))
    )
    vocabulary = NgramVocabulary([*templates, *SENTENCE_TEMPLATES])

    # Exclude background paragraphs that contain a full template, since they would produce mislabelled examples.
    template_features = _to_dense(vocabulary.of(pa.array(templates)), len(vocabulary))
    features = vocabulary.of(pa.array(background, pa.string()))
    has_notice = np.any(
        [features.times(template) == template.sum() for template in template_features],
        axis=0,
    )
    texts, labels = _generate_training_examples(
        families, [text for text, skip in zip(background, has_notice) if not skip]
    )
    inputs = _to_dense(vocabulary.of(pa.array(texts)), len(vocabulary))
    targets = np.eye(len(families) + 1, dtype=np.float32)[labels]
    inputs, n_holdout = (
        np.column_stack([inputs, np.ones(len(inputs), np.float32)]),
        len(inputs) // 5,
    )

    parameters = np.zeros((len(vocabulary) + 1, len(families) + 1), np.float32)
    optimizer = AdamOptimizer(rate=0.3, steps=steps)
    for _ in range(steps):
        errors = _softmax(inputs[n_holdout:] @ parameters) - targets[n_holdout:]
        parameters += optimizer.step(
            inputs[n_holdout:].T @ errors / len(errors) + 1e-4 * parameters
        )
    temperature, offsets = _calibrate(
        inputs[:n_holdout] @ parameters, targets[:n_holdout]
    )
    weights = parameters[:-1] / temperature
    biases = parameters[-1] / temperature + offsets
    return LicenseModel(
        vocabulary,
        np.array([UNKNOWN, *families]),
        weights,
        biases,
        templates,
        template_classes,
    )


def detect_licenses(
    docs: DataFrame,
    model: LicenseModel,
    separator: str = "\n",
    min_similarity: float = 0.8,
) -> DataFrame:
    """Split each text into paragraphs on `separator` and assign at most one licence family to each paragraph.

    Returns one row per input row, including duplicates and null ids, with these columns:

    - `doc_id`.
    - `license`: the family of the first confirmed paragraph, or "unknown" if there is none.
    - `families`: the distinct confirmed families, sorted.
    - `findings`: all findings, each with its zero-based `paragraph` index, `family`, `probability`, closest
      `template`, `similarity` (the fraction of the template's n-grams present in the paragraph) and `confirmed`
      (whether that reaches `min_similarity`).

    A null or empty text has no findings. Does not trigger a shuffle.
    """
    predictions = map_slices(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")),
        lambda batch: [
            batch["doc_id"],
            model.findings(pc.split_pattern(batch["text"], separator)),
        ],
        pa.schema({"doc_id": pa.int64(), "findings": pa.list_(_FINDING_TYPE)}),
    )
    findings = F.transform(
        "findings",
        lambda finding: finding.withField(
            "confirmed", finding["similarity"] >= min_similarity
        ),
    )
    confirmed_families = F.filter(findings, lambda finding: finding["confirmed"])[
        "family"
    ]
    return predictions.select(
        "doc_id",
        F.coalesce(F.get(confirmed_families, 0), F.lit(UNKNOWN)).alias("license"),
        F.sort_array(F.array_distinct(confirmed_families)).alias("families"),
        findings.alias("findings"),
    )


def _generate_training_examples(
    families: Mapping[str, LicenseFamily], background: Sequence[str]
) -> tuple[list[str], list[int]]:
    """Return shuffled paragraphs and labels. Word dropout and noise words make the model rely on discriminative terms."""
    rng = random.Random(0)
    noise_words = (
        " ".join(SENTENCE_TEMPLATES + UNKNOWN_LICENSE_NAMES).replace("{}", "").split()
    )
    unknown_family = LicenseFamily(
        UNKNOWN_LICENSE_NAMES, HARD_NEGATIVES + ("",) * len(HARD_NEGATIVES)
    )
    examples = []
    for label, family in enumerate([unknown_family, *families.values()]):
        for _ in range(_EXAMPLES_PER_FAMILY * (1 if label else 5)):
            phrase = rng.choice(family.names + family.notices)
            words = (
                rng.choice(SENTENCE_TEMPLATES).format(phrase)
                if phrase in family.names
                else phrase
            ).split()
            if len(phrase.split()) > 5 and rng.random() < 0.3:
                del words[rng.randrange(len(words))]
            context = (
                rng.choice(background) if background and rng.random() < 0.5 else ""
            )
            examples.append(
                (
                    " ".join(
                        [context, *rng.sample(noise_words, rng.randrange(8)), *words]
                    ),
                    label,
                )
            )
    rng.shuffle(examples)
    return [text for text, _ in examples], [label for _, label in examples]


def _calibrate(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the temperature and offsets that minimize log loss. Platt-style label smoothing keeps them finite."""
    smoothed = (targets * targets.sum(axis=0) + 1 / targets.shape[1]) / (
        targets @ targets.sum(axis=0) + 1
    )[:, None]
    param_grid = product(
        np.geomspace(0.25, 4, 13),
        np.linspace(-3, 3, 13)[:, None] * np.eye(targets.shape[1])[0],
    )
    return min(
        param_grid,
        key=lambda params: -np.sum(
            smoothed * np.log(_softmax(logits / params[0] + params[1]))
        ),
    )


def _normalize_spelling(tokens: TokenizedTexts) -> pa.Array:
    return pc.replace_substring(tokens.plain_vocabulary(), "licence", "license")


def _to_dense(
    features: SparseFeatures, n_columns: int, rows: np.ndarray | None = None
) -> np.ndarray:
    rows = np.arange(features.n_rows) if rows is None else rows
    matrix = np.zeros((len(rows), n_columns), np.float32)
    is_selected = np.isin(features.rows, rows)
    matrix[
        np.searchsorted(rows, features.rows[is_selected]), features.columns[is_selected]
    ] = 1
    return matrix


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
