import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import plans
from footfall.llm.anchors import split_into_segments
from footfall.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from footfall.llm.suffix_dedup import (
    ShardingConfig,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    replace_random_words,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_rows, rows_of

fragments = st.sampled_from([b"a", b"b", b"abab", b"\0", b"\xff", b"a" * 20])
repetitive_bytes = st.lists(fragments, max_size=40).map(b"".join)


def brute_force_dedup(rows: list[tuple], window: int = 50) -> list[tuple]:
    """Return the document ID, removed spans and remaining bytes for each row."""
    ranked_docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(ranked_docs, key=lambda row: -row[1]):
        min_rank_by_window.update(
            (data[start : start + window], rank)
            for start in range(len(data) - window + 1)
        )
    results = []
    for doc_id, rank, data in ranked_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if min_rank_by_window[data[start : start + window]] < rank:
                removal_mask[start : start + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


@settings(deadline=None, max_examples=300)
@given(repetitive_bytes | st.binary())
def test_suffix_array_and_lcp_match_brute_force(text):
    expected_suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    adjacent_suffixes = zip([len(text), *expected_suffix_array], expected_suffix_array)
    expected_lcp = [
        len(os.path.commonprefix([text[previous:], text[current:]]))
        for previous, current in adjacent_suffixes
    ]

    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))

    assert suffix_array.tolist() == expected_suffix_array
    assert (
        compute_permuted_lcp(np.frombuffer(text, np.uint8), suffix_array)[
            suffix_array
        ].tolist()
        == expected_lcp
    )


@settings(deadline=None)
@given(st.lists(repetitive_bytes, min_size=1, max_size=4), st.integers(16, 51))
def test_segments_cover_each_window_once_and_equal_windows_share_routing_key(
    texts, window
):
    data = b"".join(text + b"\0" for text in texts)
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1

    segments = split_into_segments(np.frombuffer(data, np.uint8), ends, window)

    keyed_offsets = [
        (offset, key)
        for start, length, key in zip(*segments)
        for offset in range(start, start + length - window + 1)
    ]
    expected_offsets = [
        offset
        for text, end in zip(texts, ends)
        for offset in range(end - len(text), end - window + 1)
    ]
    key_by_window = {
        data[offset : offset + window]: key for offset, key in keyed_offsets
    }
    assert [offset for offset, _ in keyed_offsets] == expected_offsets
    assert all(
        key_by_window[data[offset : offset + window]] == key
        for offset, key in keyed_offsets
    )


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize(
    "window, sharding",
    [
        (50, ShardingConfig()),
        (50, ShardingConfig(block_bytes=8000, shard_bytes=1, crowded_pieces=10)),
        (17, ShardingConfig(shard_bytes=1)),
    ],
)
def test_dedup_matches_brute_force_regardless_of_sharding(
    spark, tiny_batches, window, sharding
):
    footer, base_text = prose(1, 14), prose(2, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:-1],
        base_text,
        base_text,
        EDGE_CASE_TEXTS[-1][-400:],
        "é" * 24,
        "é" * 25,
        "xé" + "é" * 25,
    ]
    texts += [replace_random_words(base_text, seed, 3) for seed in range(20)] + [
        base_text[:size] for size in range(35, 55)
    ]
    texts += [
        f"{prose(seed, 6)} {footer} {prose(-seed, 6)} {footer}"
        for seed in range(10, 110)
    ]
    texts += [f"{prose(seed, 3)}{' ho hum' * seed}" for seed in range(5, 60)]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (900, prose(3)),
        (900, prose(3)),
        (900, prose(4)),
        (None, prose(4) + prose(5)),
    ]

    result_rows = collect_rows(
        find_duplicate_spans(
            with_conflicting_columns(make_corpus_df(spark, rows)), window, sharding
        )
    )

    actual = [
        (
            row["doc_id"],
            tuple(tuple(span.values()) for span in row["spans"]),
            row["kept"],
        )
        for row in result_rows
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, window))
    assert all(
        row["n_bytes"] == row["n_removed"] + len(row["kept"]) for row in result_rows
    )


def test_plan_matches_brute_force_and_shuffles_texts_once(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = brute_force_dedup(
        rows_of(plans.read_table(spark, data_dir).select("doc_id", "text"))
    )
    report_df = plans.repeated_passages(spark, data_dir).select(
        "doc_id", "n_removed", "n_spans", "kept_sha256"
    )

    assert rows_of(report_df) == [
        (
            doc_id,
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, spans, remaining_bytes in expected
    ]
    assert get_physical_plan(report_df).count("ReusedExchange") == 2


def test_span_removal_preserves_columns_and_utf8_character_boundaries(spark):
    passage = prose(1, 20)
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, [f"{passage}é", f"new {passage}è!", passage, None, ""])
    )

    cleaned_df = remove_duplicate_spans(docs_df)

    assert cleaned_df.columns == docs_df.columns
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(cleaned_df).items()
    } == {0: f"{passage}é", 1: "new !", 3: None, 4: ""}


def test_empty_corpus_has_no_duplicate_spans(spark):
    assert collect_rows(find_duplicate_spans(make_corpus_df(spark, []))) == []
