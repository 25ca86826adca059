import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import minhash, plans
from footfall.llm.jaccard_join import JaccardJoin, JoinSettings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import rows_of


def brute_force_similar_pairs(
    texts: dict[int, str | None], threshold: float = 0.8
) -> list[tuple]:
    def get_shingles(text: str) -> set:
        words = text.encode().split()
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    shingle_sets = [
        (doc_id, get_shingles(text or "")) for doc_id, text in sorted(texts.items())
    ]
    overlaps = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    )
    pairs = (
        (a, b, intersection_size / (total_size - intersection_size))
        for a, b, intersection_size, total_size in overlaps
    )
    return [pair for pair in pairs if pair[2] >= threshold]


def brute_force_classes(texts: dict[int, str | None]) -> list[tuple]:
    components = {doc_id: {doc_id} for doc_id in texts}
    degrees = dict.fromkeys(texts, 0)
    for left, right, _ in brute_force_similar_pairs(texts):
        degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(components[doc_id]), degrees[doc_id]) for doc_id in texts
    )


def test_plan_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(rows_of(plans.read_table(spark, data_dir).select("doc_id", "text")))

    assert rows_of(
        plans.near_duplicate_classes(spark, data_dir).drop("original_id")
    ) == brute_force_classes(texts)


def test_group_spanning_many_tiles_has_no_missing_or_duplicate_pairs(spark):
    base_text = prose(1, 200)
    words = prose(2, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "one two",
        replace_random_words(EDGE_CASE_TEXTS[-1], 1, 300),
        *[base_text] * 30,
    ]
    texts += [replace_random_words(base_text, seed, seed % 7) for seed in range(60)]
    chained_texts = [
        " ".join(words[start : start + 104]) for start in range(0, 200, 10)
    ]
    threshold_boundary_texts = [" ".join(words[-size:]) for size in (54, 44, 43)]
    texts = dict(enumerate([*texts, *chained_texts, *threshold_boundary_texts]))
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, [*texts.items(), (3, "one"), (None, base_text)])
    )

    join = JaccardJoin(docs_df, JoinSettings(pack_texts=8))

    expected_classes = brute_force_classes(texts)
    distinct_texts = {
        doc_id: text
        for text, doc_id in {
            text or "": key for key, text in reversed(texts.items())
        }.items()
    }
    deduplicated_df = join.one_per_class()
    assert rows_of(join.classes().drop("original_id")) == expected_classes
    assert rows_of(join.pairs()) == brute_force_similar_pairs(distinct_texts)
    assert 0.8 in [
        similarity for *_, similarity in brute_force_similar_pairs(distinct_texts)
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert set(rows_of(deduplicated_df.select("doc_id"))) == {
        (class_id,) for _, class_id, _ in expected_classes
    }


def test_duplicate_ids_keep_the_compared_row(spark):
    compared_text, other_text = sorted(
        [prose(1), prose(2)], key=lambda text: hashlib.sha256(text.encode()).digest()
    )
    docs_df = make_corpus_df(
        spark,
        [
            (1, other_text, "web"),
            (2, other_text, "web"),
            (2, compared_text, "books"),
            (2, compared_text, "news"),
        ],
    )

    asc_rows, desc_rows = (
        rows_of(
            JaccardJoin(
                docs_df.coalesce(1).sortWithinPartitions(order("source"))
            ).one_per_class()
        )
        for order in (F.asc, F.desc)
    )

    assert [(doc_id, text) for doc_id, text, _ in desc_rows] == [
        (1, other_text),
        (2, compared_text),
    ]
    assert asc_rows == desc_rows


def test_empty_corpus_has_no_classes(spark):
    join = JaccardJoin(make_corpus_df(spark, []))

    assert join.classes().isEmpty() and join.pairs().isEmpty()


def test_minhash_match_rate_has_binomial_mean_and_std():
    texts = [
        " ".join(f"w{trial}-{word}" for word in range(size))
        for trial in range(1000)
        for size in (104, 84)
    ]

    signatures = minhash.compute_signatures(pa.array(texts), width=5, hashes=160)

    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.004)
    assert match_rates.std() == pytest.approx(np.sqrt(0.8 * 0.2 / 160), rel=0.1)


def test_pruning_threshold_increases_with_hashes_compared():
    min_match_rates = [
        minhash.min_required_matches(0.8, 1e-7, compared) / compared
        for compared in (32, 64, 160)
    ]

    assert minhash.probability_above_threshold(
        0.8, matches=0, compared=0
    ) == pytest.approx(0.2)
    assert minhash.probability_above_threshold(
        0.8, matches=3, compared=3
    ) == pytest.approx(1 - 0.8**4)
    assert 0.3 < min_match_rates[0] < min_match_rates[1] < min_match_rates[2] < 0.65
