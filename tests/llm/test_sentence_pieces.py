import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from footfall.llm import plans
from footfall.llm.sentence_pieces import DEFAULT_MODEL, Tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, with_conflicting_columns
from tests.support import rows_of


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_plan_matches_sentencepiece(spark, sample_data, library):
    texts = rows_of(plans.read_table(spark, sample_data).select("doc_id", "text"))
    encoded = [(doc_id, library.encode(text)) for doc_id, text in texts]

    assert rows_of(plans.tokenized_documents(spark, sample_data)) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in encoded
    ]


def test_encode_matches_sentencepiece_on_edge_cases_and_tied_scores(spark, library):
    rng = random.Random(0)
    fragments = [
        " ",
        "  ",
        " " * 9,
        "a",
        "in",
        "the",
        ".",
        "=",
        "\n",
        "\r",
        ";",
        "▁",
        "🙂",
        "漢",
    ]
    texts = [*EDGE_CASE_TEXTS, *(" " * size + "x" for size in range(40)), "ab" * 50_000]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2000)
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]

    encoded_df = Tokenizer(check_every=1).encode(
        with_conflicting_columns(make_corpus_df(spark, rows))
    )

    expected = Counter(
        (doc_id, tuple(library.encode(text or ""))) for doc_id, text in rows
    )
    assert (
        Counter((doc_id, tuple(ids)) for doc_id, ids in rows_of(encoded_df)) == expected
    )


def test_decode_matches_sentencepiece_on_random_token_ids(spark, library):
    rng = random.Random(0)
    special_ids = [
        0,
        1,
        2,
        *(
            library.piece_to_id(f"<0x{byte:02X}>")
            for byte in b" \xc3\xa9\xe2\x96\x81\xfe\xff"
        ),
    ]
    candidate_ids = [*special_ids, library.piece_to_id("▁"), *range(259, 270)]
    rows = [
        (doc_id, rng.choices(candidate_ids, k=rng.randint(1, 6)))
        for doc_id in range(3000)
    ]

    decoded_df = Tokenizer().decode(
        spark.createDataFrame(
            [(-2, None), (-1, []), *rows], "doc_id long, ids array<int>"
        )
    )

    assert rows_of(decoded_df) == [
        (-2, ""),
        (-1, ""),
        *((doc_id, library.decode(ids)) for doc_id, ids in rows),
    ]


def test_empty_corpus_has_no_tokens(spark):
    assert rows_of(Tokenizer().round_trip(make_corpus_df(spark, []))) == []
