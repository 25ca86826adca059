"""Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

See Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (2012).

1. Deduplicate identical texts, so exact duplicates cost no more than a single document.
2. Find candidates: texts whose MinHash signatures match in at least one LSH band. Instead of enumerating pairs,
   group likely neighbours into size-bounded blocks ("packs"). Two packs that share a band form a "tile", the unit
   of work for a task. A large cluster of near-duplicates spans many tiles, and each pair belongs to exactly one.
3. Within each tile, compare candidate signatures a few hashes at a time, and prune a pair as soon as the posterior
   probability that it meets the threshold falls below the tolerance.
4. Fetch texts only for the remaining pairs, and verify their exact shingle similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.errors import SettingsError
from footfall.llm import minhash
from footfall.llm.ragged import to_list_array, parent_indices
from footfall.llm.tasks import map_slices
from footfall.llm.words import text_or_empty
from footfall.operators.components import connected_components
from footfall.operators.skew import with_group_totals
from footfall.scratch import materialize

_TILE_COLUMNS = ["low_pack", "high_pack"]
_SIGNATURES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "n_bytes": pa.int32(),
        "signature": pa.binary(),
    }
)
_CANDIDATES_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_TILE_COLUMNS, "doc_id", "copies"], pa.int64()),
        "partners": pa.list_(pa.int64()),
    }
)
_EDGES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "linked_docs": pa.int64(),
        "tile_root": pa.int64(),
        "partners": pa.list_(pa.int64()),
        "similarities": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class JoinSettings:
    """Join parameters. The defaults miss about 1 in 200,000 pairs at the threshold, and far fewer above it."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_hashes: int = 5
    hashes_per_look: int = 32
    tolerance: float = 1e-7
    pack_texts: int = 100
    pack_bytes: int = 2 << 20
    """Target pack size, in texts and in bytes. Neither affects the result."""

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_hashes) < 1
        ):
            raise SettingsError(
                "A join needs a threshold above 0 and up to 1, and at least one word, band and hash."
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes


class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    The join runs eagerly on construction. A text shorter than one shingle is treated as a single shingle, so all
    texts without words, including nulls, match each other. Rows with the same `doc_id` count as one document, whose
    text is chosen deterministically. Rows with a null id cannot be matched and are dropped. Empty input produces
    empty results.
    """

    def __init__(self, docs: DataFrame, settings: JoinSettings = JoinSettings()):
        self._docs = docs
        texts = docs.where(F.isnotnull("doc_id")).select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        self._members = _compute_signatures(texts, settings)
        unique_docs = self._members.where(F.col("doc_id") == F.col("original_id"))
        candidates = _prune_candidates(
            _assign_to_tiles(unique_docs, settings).join(unique_docs, "doc_id"),
            settings,
        )
        self._links = materialize(_verify_candidates(candidates, texts, settings))

    def pairs(self) -> DataFrame:
        """Return the matching pairs (`left_id` < `right_id`) with their exact `similarity`.

        Identical texts are represented by their `original_id`.
        """
        edges = self._links.select(
            "doc_id", F.inline(F.arrays_zip("partners", "similarities"))
        )
        return edges.toDF("left_id", "right_id", "similarity")

    def classes(self) -> DataFrame:
        """Return the cluster assignment for each `doc_id`.

        `class_id` is the smallest id in the connected component, `n_links` is the number of other documents matched
        directly, including exact duplicates, and `original_id` is the smallest id with identical text.
        """
        roots = connected_components(self._links, "doc_id", "tile_root")
        node_stats = self._links.select(
            F.col("doc_id").alias("node"), "linked_docs"
        ).unionByName(roots, True)
        agg_exprs = [
            F.min("root").alias("root"),
            F.sum("linked_docs").alias("linked_docs"),
        ]
        text_stats = materialize(
            node_stats.groupBy(F.col("node").alias("original_id")).agg(*agg_exprs)
        )
        return self._members.join(text_stats, "original_id", "left").select(
            "doc_id",
            F.coalesce("root", "original_id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("linked_docs", F.lit(0))).alias(
                "n_links"
            ),
            "original_id",
        )

    def one_per_class(self) -> DataFrame:
        """Deduplicate the input to one row per cluster: the smallest `doc_id`, with the text that was compared."""
        canonical_ids = (
            self.classes().where(F.col("doc_id") == F.col("class_id")).select("doc_id")
        )
        rows = self._docs.select(
            "doc_id", _text_digest().alias("digest"), F.struct("*").alias("row")
        )
        sort_key = F.struct(
            "digest", F.xxhash64(F.col("row").dropFields("text").cast("string"))
        )
        deduplicated = rows.groupBy("doc_id").agg(
            F.min_by("row", sort_key).alias("row")
        )
        return deduplicated.join(canonical_ids, "doc_id", "left_semi").select("row.*")


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _compute_signatures(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each document's size and MinHash signature, plus its text's `original_id` and number of `copies`."""

    def hash_batch(batch: pa.RecordBatch) -> list:
        signatures = minhash.compute_signatures(
            batch["text"], settings.shingle_words, settings.hashes
        )
        return [
            batch["doc_id"],
            batch["digest"],
            pc.binary_length(batch["text"]),
            [row.tobytes() for row in signatures],
        ]

    hashed = map_slices(
        texts.withColumn("digest", _text_digest()), hash_batch, _SIGNATURES_SCHEMA
    )
    deduplicated = hashed.groupBy("doc_id").agg(
        F.min(F.struct("digest", "n_bytes", "signature")).alias("sketch")
    )
    sketches = materialize(deduplicated.select("doc_id", "sketch.*"))
    with_counts = with_group_totals(
        sketches,
        "digest",
        ["doc_id"],
        original_id=(F.min, "doc_id"),
        copies=(F.sum, F.lit(1)),
    )
    return materialize(with_counts.drop("digest"))


def _assign_to_tiles(unique_docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per text and tile in which the text has a candidate match.

    Both sides of the joins on `bucket` are materialized first so adaptive query execution can split skewed buckets.
    """
    band_bytes = 2 * settings.band_hashes
    band_keys = [
        F.xxhash64(F.lit(pos), F.substring("signature", pos, band_bytes))
        for pos in range(1, 2 * settings.hashes, band_bytes)
    ]
    banded = unique_docs.select(
        "doc_id", "n_bytes", F.explode(F.array(*band_keys)).alias("bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.count("*").alias("texts"), F.min("doc_id").alias("leader")
    )
    collisions = materialize(
        banded.join(materialize(buckets.where(F.col("texts") > 1)), "bucket")
    )

    # Group texts by the leader (smallest id) of their largest bucket, then hash each group into as many packs as needed.
    pack_fraction = F.greatest(
        F.max("n_bytes") / settings.pack_bytes, F.lit(1 / settings.pack_texts)
    )
    leader = F.min_by("leader", F.struct(-F.col("texts"), "leader"))
    doc_leaders = materialize(
        collisions.groupBy("doc_id").agg(
            leader.alias("leader"), pack_fraction.alias("share")
        )
    )
    pack_id = F.xxhash64("leader", F.pmod(F.xxhash64("doc_id"), F.ceil("packs"))).alias(
        "pack"
    )
    doc_packs = with_group_totals(
        doc_leaders, "leader", ["doc_id"], packs=(F.sum, "share")
    ).select("doc_id", pack_id)

    # Self-join packs rather than individual texts on bucket. Every collected list is bounded by the pack size.
    with_packs = collisions.select("doc_id", "bucket").join(doc_packs, "doc_id")
    bucket_packs = materialize(
        with_packs.groupBy("bucket", "pack").agg(
            F.collect_list("doc_id").alias("texts")
        )
    )
    pack_pairs = bucket_packs.join(
        bucket_packs.select("bucket", F.col("pack").alias("other")), "bucket"
    )
    distinct_doc_ids = F.array_distinct(F.flatten(F.collect_set("texts"))).alias(
        "texts"
    )
    tile_key = [
        F.least("pack", "other").alias("low_pack"),
        F.greatest("pack", "other").alias("high_pack"),
    ]
    return (
        pack_pairs.where((F.col("pack") != F.col("other")) | (F.size("texts") > 1))
        .groupBy("pack", "other")
        .agg(distinct_doc_ids)
        .select(F.explode("texts").alias("doc_id"), "pack", *tile_key)
    )


def _prune_candidates(tile_assignments: DataFrame, settings: JoinSettings) -> DataFrame:
    """Prune unlikely pairs in each tile. Return the texts still in a pair, each with its higher-id `partners`."""
    round_ends = [
        *range(settings.hashes_per_look, settings.hashes, settings.hashes_per_look),
        settings.hashes,
    ]
    pruning_rounds = [
        (
            slice(start, end),
            minhash.min_required_matches(settings.threshold, settings.tolerance, end),
        )
        for start, end in zip([0, *round_ends], round_ends)
    ]

    def prune_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_numpy()), np.uint16
        ).reshape(len(tile), -1)
        left, right = _find_candidate_pairs(signatures, tile, settings.bands)
        matches = np.zeros(len(left), np.int64)
        for hash_slice, min_matches in pruning_rounds:
            matches += (
                signatures[left, hash_slice] == signatures[right, hash_slice]
            ).sum(axis=1)
            left, right, matches = (
                column[matches >= min_matches] for column in (left, right, matches)
            )
        partners = to_list_array(
            tile["doc_id"].to_numpy()[right], np.bincount(left, minlength=len(tile))
        )
        candidates = pa.table(
            [*tile.select(_CANDIDATES_SCHEMA.names[:-1]).columns, partners],
            _CANDIDATES_SCHEMA,
        )
        return candidates.take(np.union1d(left, right))

    tiles = tile_assignments.select(
        *_TILE_COLUMNS, "pack", "doc_id", "copies", "signature"
    ).groupBy(*_TILE_COLUMNS)
    return tiles.applyInArrow(prune_tile, from_arrow_schema(_CANDIDATES_SCHEMA))


def _find_candidate_pairs(
    signatures: np.ndarray, tile: pa.Table, n_bands: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that have one text in each of the tile's packs and match in at least one band."""
    band_type = pa.binary(signatures[0].nbytes // n_bands)
    bands = pa.Array.from_buffers(
        band_type, len(signatures) * n_bands, [None, pa.py_buffer(signatures)]
    )
    band_codes = (
        bands.dictionary_encode().indices.to_numpy().reshape(len(signatures), n_bands)
    )
    shares_band = (band_codes[:, None] == band_codes).any(axis=2)
    is_low, is_high = (
        tile["pack"].to_numpy() == tile[side][0].as_py() for side in _TILE_COLUMNS
    )
    return np.nonzero(
        np.triu(
            shares_band & (is_low[:, None] & is_high | is_high[:, None] & is_low), 1
        )
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity.

    Returns one row per tile and matched text, with its matches and the smallest id in its component within the tile.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        left = parent_indices(pc.list_value_length(tile["partners"]).to_numpy())
        right = np.searchsorted(ids, pc.list_flatten(tile["partners"]).to_numpy())
        similarities = minhash.compute_exact_jaccard(
            tile["text"].combine_chunks(), settings.shingle_words, left, right
        )
        left, right, similarities = (
            column[similarities >= settings.threshold]
            for column in (left, right, similarities)
        )

        linked_docs = np.zeros(len(tile), np.int64)
        np.add.at(linked_docs, np.append(left, right), copies[np.append(right, left)])
        counts = np.bincount(left, minlength=len(tile))
        roots = ids[_find_component_roots(len(tile), left, right)]
        edges = pa.table(
            [
                ids,
                linked_docs,
                roots,
                to_list_array(ids[right], counts),
                to_list_array(similarities, counts),
            ],
            _EDGES_SCHEMA,
        )
        return edges.filter(linked_docs > 0)

    one_text_per_id = texts.groupBy("doc_id").agg(
        F.min(F.struct(_text_digest(), "text"))["text"].alias("text")
    )
    tiles = candidates.join(one_text_per_id, "doc_id").groupBy(*_TILE_COLUMNS)
    return tiles.applyInArrow(verify_tile, from_arrow_schema(_EDGES_SCHEMA))


def _find_component_roots(
    n_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each row's component, so global clustering needs one edge per tile and text."""
    roots = np.arange(n_rows)
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
        roots = roots[roots]
    return roots
