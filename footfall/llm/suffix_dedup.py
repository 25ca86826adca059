"""Exact substring deduplication across documents, using sharded suffix arrays.

A suffix array only finds matches within its own shard, so text is sharded by content:

1. Documents are hash-partitioned into blocks of a few megabytes and split into segments (see `anchors`). Exact
   duplicates are skipped, as they contribute no new windows and are removed in full.
2. Anchor hashes are counted globally to tell each block which of its anchors occur elsewhere. A segment whose anchor
   is in no other document cannot match, so it is not shuffled.
3. The remaining segments are partitioned by anchor. Each shard builds the suffix array of its distinct segments and
   uses the longest common prefixes (LCP) to find the earliest document containing each window.
4. Windows that also occur in an earlier document are shuffled back to their blocks and removed.

Anchors only determine partitioning; matching compares the actual bytes. A hot anchor (too frequent for one task) is
spread across shards by routing each of its windows separately, after deduplicating those windows within each block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from footfall.errors import SettingsError
from footfall.llm.anchors import MIN_WINDOW_BYTES, Segments, split_into_segments
from footfall.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
)
from footfall.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from footfall.llm.tasks import prepare_session, release_memory
from footfall.operators.skew import with_group_totals
from footfall.scratch import materialize
from footfall.session import get_shuffle_partitions

_MAX_DOC_ID = np.iinfo(np.int64).max

_ANCHORS_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "tags": pa.list_(pa.int32()),
        "pieces": pa.list_(pa.int16()),
    }
)
_SHARED_ANCHORS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "keys": pa.list_(pa.int64()),
        "is_crowded": pa.list_(pa.bool_()),
    }
)
# A null `start` means the whole document. A span with `echoes` set is removed only if the window at that offset is.
_SPANS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "length": pa.int32(),
        "echoes": pa.int32(),
    }
)
_SEGMENTS_SCHEMA = pa.schema(
    [*_SPANS_SCHEMA, ("route", pa.int32()), ("content", pa.binary())]
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_DEDUP_RESULT_SCHEMA = pa.schema(
    {
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
        "text": pa.string(),
    }
)


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. They affect performance only, never the result."""

    block_bytes: int = 2 << 20
    shard_bytes: int = 2 << 20
    crowded_pieces: int = 8192
    """Segment count above which an anchor is a hot key and is spread across shards. Must be at most 32,766."""


def find_duplicate_spans(
    docs: DataFrame, window: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every substring of `window` UTF-8 bytes that also occurs in a document with a smaller `doc_id`.

    Substrings are matched against the original input and never cross documents; repeats within one document are
    kept. Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` (byte offsets,
    end exclusive), the `kept` bytes, `text` (those bytes decoded, dropping any partially removed characters) and
    `row`, a struct of the input's other columns.

    A null text counts as zero bytes and stays null. Rows with equal ids are not deduplicated against each other, and
    null ids sort last. Each text is loaded whole by one task, which needs about ten times its size in memory.
    """
    if window < MIN_WINDOW_BYTES:
        raise SettingsError(f"Repeats must be at least {MIN_WINDOW_BYTES} bytes long.")
    prepare_session(docs.sparkSession)
    other_columns = F.struct(
        *[docs[f"`{name}`"] for name in docs.columns if name != "text"]
    )
    non_null_doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    rows = docs.select(
        non_null_doc_id.alias("doc_id"),
        F.col("text").cast("binary"),
        other_columns.alias("row"),
    )

    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    digests = materialize(
        rows.select("doc_id", F.zeroifnull(F.length("text")).alias("size"), digest)
    )
    exact_duplicates = _find_exact_duplicates(digests, window)
    total_bytes = digests.agg(F.sum(F.col("size") + window)).first()[0] or 0
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_blocks = max(2 * n_partitions, math.ceil(total_bytes / sharding.block_bytes))
    job = _DedupJob(window, sharding, n_buckets=max(n_partitions, n_blocks // 4))

    def group_by_block(rows: DataFrame) -> GroupedData:
        return rows.withColumn(
            "block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
        ).groupBy("block")

    def cogroup_blocks(
        grouped: GroupedData, func: Callable, schema: StructType
    ) -> DataFrame:
        """Apply `func` to each block and its matching group in `grouped`. All calls reuse one shuffle of the texts."""
        return (
            group_by_block(rows)
            .cogroup(grouped)
            .applyInArrow(lambda block, group: func(block, group), schema)
        )

    anchors = cogroup_blocks(
        group_by_block(exact_duplicates),
        job.list_anchors,
        from_arrow_schema(_ANCHORS_SCHEMA),
    )
    shared_anchors = anchors.groupBy("bucket").applyInArrow(
        lambda bucket: job.take_census(bucket),
        from_arrow_schema(_SHARED_ANCHORS_SCHEMA),
    )
    segments = cogroup_blocks(
        shared_anchors.groupBy("block"), job.route, from_arrow_schema(_SEGMENTS_SCHEMA)
    )
    shards = segments.repartition("route").sortWithinPartitions("route", "doc_id")
    spans = shards.mapInArrow(job.search_shards, from_arrow_schema(_SPANS_SCHEMA))
    spans = spans.unionByName(exact_duplicates, allowMissingColumns=True)
    deduplicated = cogroup_blocks(
        group_by_block(spans),
        _remove_spans,
        from_arrow_schema(_DEDUP_RESULT_SCHEMA).add(rows.schema["row"]),
    )
    return deduplicated.select("row.doc_id", "*")


def remove_duplicate_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return `docs` with the text deduplicated by `find_duplicate_spans`, dropping documents that lose all of it."""
    deduplicated = find_duplicate_spans(docs, window).where(
        (F.col("n_removed") == 0) | (F.col("text") != "")
    )
    return deduplicated.select(
        *[
            "text" if name == "text" else F.col("row")[name].alias(name)
            for name in docs.columns
        ]
    )


def _find_exact_duplicates(digests: DataFrame, window: int) -> DataFrame:
    """Return the ids whose text is at least `window` bytes long and identical to that of a smaller id."""
    is_duplicate = (F.col("doc_id") > F.col("first")) & (F.col("size") >= window)
    with_first_id = with_group_totals(
        digests, "digest", ["doc_id"], first=(F.min, "doc_id")
    )
    flagged_ids = with_first_id.groupBy(F.col("doc_id").alias("id")).agg(
        F.bool_and(is_duplicate).alias("is_copy")
    )
    return materialize(flagged_ids.where("is_copy").select(F.col("id").alias("doc_id")))


class _TextBlock:
    """A block's texts, each followed by a separator, concatenated in a deterministic order shared by all passes."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = self.rows["text"].to_pylist()
        self.data = np.frombuffer(
            b"".join((text or b"") + b"\0" for text in self.texts), np.uint8
        )
        self.offsets = lengths_to_offsets([len(text or b"") + 1 for text in self.texts])

    def pieces(self, window: int) -> Segments:
        return split_into_segments(self.data, self.offsets[1:] - 1, window)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def doc_id_at(self, positions: np.ndarray) -> np.ndarray:
        return self.rows["doc_id"].to_numpy()[self.row_at(positions)]

    def first_copies(self, segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset of each segment's first occurrence and whether that is in an earlier document."""
        content = segments.content(self.data)
        first_starts = segments.starts[pc.index_in(content, content).to_numpy()]
        return first_starts, self.doc_id_at(first_starts) < self.doc_id_at(
            segments.starts
        )


@dataclass(frozen=True)
class _DedupJob:
    window: int
    sharding: ShardingConfig
    n_buckets: int

    def list_anchors(self, rows: pa.Table, exact_duplicates: pa.Table) -> pa.Table:
        """Return a block's distinct anchors and their segment counts, as one row per hash bucket."""
        block = _TextBlock(
            rows.filter(pc.invert(pc.is_in(rows["doc_id"], exact_duplicates["doc_id"])))
        )
        keys, counts = np.unique(
            self._keys(block.pieces(self.window)), return_counts=True
        )
        buckets, sizes = np.unique(keys >> 32, return_counts=True)
        counts = np.minimum(counts, np.iinfo(np.int16).max).astype(np.int16)
        block_ids = np.full(len(buckets), rows["block"][0].as_py())
        return pa.table(
            [
                buckets,
                block_ids,
                to_list_array(keys.astype(np.int32), sizes),
                to_list_array(counts, sizes),
            ],
            _ANCHORS_SCHEMA,
        )

    def take_census(self, anchors: pa.Table) -> pa.Table:
        """Return, per block, the anchors in this bucket that also occur in another block, flagging the hot ones."""
        codes = pc.list_flatten(anchors["tags"]).combine_chunks().dictionary_encode()
        tags = codes.dictionary.to_numpy().view(np.uint32)
        codes = codes.indices.to_numpy()
        is_hot = (
            np.bincount(codes, pc.list_flatten(anchors["pieces"]).to_numpy())
            > self.sharding.crowded_pieces
        )
        is_shared = (np.bincount(codes) > 1)[codes]
        row_indices = parent_indices(pc.list_value_length(anchors["tags"]).to_numpy())
        row_indices, sizes = np.unique(row_indices[is_shared], return_counts=True)
        keys = anchors["bucket"][0].as_py() << 32 | tags[codes[is_shared]].astype(
            np.int64
        )
        columns = [
            anchors["block"].take(row_indices),
            to_list_array(keys, sizes),
            to_list_array(is_hot[codes[is_shared]], sizes),
        ]
        return pa.table(columns, _SHARED_ANCHORS_SCHEMA)

    def route(self, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Return a block's candidate segments. A hot window is emitted once; its duplicates omit the content."""
        block = _TextBlock(rows)
        segments = block.pieces(self.window)
        keys, first_indices, codes = np.unique(
            self._keys(segments), return_index=True, return_inverse=True
        )
        shared_indices = np.searchsorted(
            keys, pc.list_flatten(shared_anchors["keys"]).to_numpy()
        )
        doc_ids = block.doc_id_at(segments.starts)
        is_shared, is_hot = np.zeros((2, len(keys)), bool)
        is_shared[shared_indices] = is_shared[
            codes[doc_ids != doc_ids[first_indices][codes]]
        ] = True
        is_hot[shared_indices] = pc.list_flatten(
            shared_anchors["is_crowded"]
        ).to_numpy()

        hot_segments = segments.only(is_hot[codes])
        _, is_duplicate_segment = block.first_copies(hot_segments)
        windows = hot_segments.only(~is_duplicate_segment).single_windows(
            block.data, self.window
        )
        first_starts, is_duplicate_window = block.first_copies(windows)
        duplicates = Segments(
            *map(
                np.concatenate,
                zip(
                    hot_segments.only(is_duplicate_segment),
                    windows.only(is_duplicate_window),
                ),
            )
        )
        is_same_doc_repeat = (first_starts != windows.starts) & ~is_duplicate_window

        def to_segment_table(segments: Segments) -> pa.Table:
            span_columns = [
                block.doc_id_at(segments.starts),
                segments.starts,
                segments.lengths,
                pa.nulls(len(segments.starts)),
            ]
            return pa.table(
                [
                    *span_columns,
                    (segments.hashes >> 1).astype(np.int32),
                    segments.content(block.data),
                ],
                _SEGMENTS_SCHEMA,
            )

        def to_span_table(
            starts: np.ndarray,
            ends: np.ndarray,
            source_starts: np.ndarray | None = None,
        ) -> pa.Table:
            nulls = pa.nulls(len(starts))
            span_columns = [
                block.doc_id_at(starts),
                starts,
                ends - starts,
                nulls if source_starts is None else source_starts,
            ]
            return pa.table([*span_columns, starts, nulls], _SEGMENTS_SCHEMA)

        return pa.concat_tables(
            [
                to_segment_table(segments.only((is_shared & ~is_hot)[codes])),
                to_segment_table(windows.only(first_starts == windows.starts)),
                to_span_table(
                    *_merge(duplicates.starts, duplicates.starts + duplicates.lengths)
                ),
                to_span_table(
                    windows.starts[is_same_doc_repeat],
                    windows.starts[is_same_doc_repeat] + self.window,
                    first_starts[is_same_doc_repeat],
                ),
            ]
        )

    def search_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the spans to remove, one shard at a time, from segments sorted by `route` and `doc_id`.

        A shard boundary can fall within a route, so the last route's distinct segments carry over to the next shard.
        """
        carryover = pa.RecordBatch.from_pylist([], _SEGMENTS_SCHEMA)
        buffer = []
        buffered_bytes = 0
        for batch in batches:
            batch = batch.cast(_SEGMENTS_SCHEMA)
            yield batch.filter(batch["content"].is_null()).select(_SPANS_SCHEMA.names)
            buffer.append(batch.filter(batch["content"].is_valid()))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= self.sharding.shard_bytes:
                shard = pa.concat_batches([carryover, *buffer])
                buffer = []
                buffered_bytes = 0
                yield _find_shard_duplicate_spans(shard, self.window)
                carryover = _get_last_route_segments(shard)
        yield _find_shard_duplicate_spans(
            pa.concat_batches([carryover, *buffer]), self.window
        )
        release_memory()

    def _keys(self, segments: Segments) -> np.ndarray:
        """Pack each anchor into an int64 key, with its bucket in the high 32 bits and a tag in the low 32 bits."""
        hashes = (segments.hashes >> 1).astype(np.int64)
        return (hashes >> 32) % self.n_buckets << 32 | hashes & 0xFFFFFFFF


def _find_shard_duplicate_spans(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the runs of windows in a shard's segments that also occur in a document with a smaller `doc_id`."""
    doc_ids = shard["doc_id"].to_numpy()
    contents, codes, content_doc_ids = _deduplicate_contents(shard["content"], doc_ids)
    lengths = pc.binary_length(contents).to_numpy()
    offsets = lengths_to_offsets(lengths)[:-1]
    n_windows = lengths - window + 1
    data = np.frombuffer(b"".join(contents.to_numpy(zero_copy_only=False)), np.uint8)

    min_doc_ids = np.full(len(data), _MAX_DOC_ID)
    min_doc_ids[concat_ranges(offsets, n_windows)] = np.repeat(
        content_doc_ids, n_windows
    )
    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        (compute_permuted_lcp(data, suffix_array) < window).take(suffix_array)
    )
    min_doc_ids[suffix_array] = np.repeat(
        np.minimum.reduceat(min_doc_ids.take(suffix_array), group_starts),
        np.diff(group_starts, append=len(data)),
    )

    row_indices = parent_indices(n_windows[codes])
    positions = concat_ranges(offsets[codes], n_windows[codes])
    duplicate_indices = np.flatnonzero(min_doc_ids[positions] < doc_ids[row_indices])
    run_starts = find_run_starts(
        duplicate_indices
        - np.arange(len(duplicate_indices))
        + row_indices[duplicate_indices]
    )
    row_indices = row_indices[duplicate_indices[run_starts]]
    positions = positions[duplicate_indices[run_starts]]
    starts = (
        shard["start"].to_numpy()[row_indices] + positions - offsets[codes[row_indices]]
    )
    lengths = np.diff(run_starts, append=len(duplicate_indices)) + window - 1
    return pa.record_batch(
        [doc_ids[row_indices], starts, lengths, pa.nulls(len(row_indices))],
        schema=_SPANS_SCHEMA,
    )


def _get_last_route_segments(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Return the first row of each distinct segment in a sorted shard's last route."""
    rows = shard.filter(pc.equal(shard["route"], pc.max(shard["route"])))
    return rows.take(pc.index_in(rows["content"].unique(), rows["content"]))


def _deduplicate_contents(
    contents: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct contents, each row's index into them, and the minimum `doc_id` per distinct content."""
    encoded = contents.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return encoded.dictionary, codes, min_doc_ids


def _merge(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def _remove_spans(rows: pa.Table, spans: pa.Table) -> pa.Table:
    block = _TextBlock(rows)
    is_exact_duplicate = np.isin(
        block.rows["doc_id"], spans["doc_id"].filter(spans["start"].is_null())
    )
    spans = spans.filter(spans["start"].is_valid())
    is_unconditional = spans["echoes"].is_null()
    spans = spans.filter(
        pc.or_(
            is_unconditional,
            pc.is_in(spans["echoes"], spans["start"].filter(is_unconditional)),
        )
    )
    starts, ends = _merge(
        np.append(spans["start"], block.offsets[:-1][is_exact_duplicate]),
        np.append(
            pc.add(spans["start"], spans["length"]),
            block.offsets[1:][is_exact_duplicate] - 1,
        ),
    )
    row_indices = block.row_at(starts)
    n_bytes = np.diff(block.offsets) - 1
    n_removed = np.bincount(row_indices, ends - starts, len(rows)).astype(np.int64)
    doc_spans = pa.StructArray.from_arrays(
        [starts - block.offsets[row_indices], ends - block.offsets[row_indices]],
        type=_SPAN_TYPE,
    )

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
    )
    remaining_data = block.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ].tobytes()
    offsets = lengths_to_offsets(n_bytes - n_removed + 1).tolist()
    kept_bytes = [
        remaining_data[start : end - 1] for start, end in zip(offsets, offsets[1:])
    ]
    texts = [
        None if text is None else doc_bytes.decode(errors="ignore")
        for text, doc_bytes in zip(block.texts, kept_bytes)
    ]
    result = pa.table(
        [
            n_bytes,
            n_removed,
            to_list_array(doc_spans, np.bincount(row_indices, None, len(rows))),
            kept_bytes,
            texts,
        ],
        _DEDUP_RESULT_SCHEMA,
    )
    return result.append_column(rows.field("row"), block.rows["row"])
