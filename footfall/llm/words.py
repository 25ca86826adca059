"""Tokenization on ASCII whitespace, for Spark columns and for Arrow arrays inside a task."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARACTER = r"[^\x20\x09-\x0D]"

_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str = "text") -> Column:
    """Split a text into an array of words. A null text produces an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(f"{WORD_CHARACTER}+"), 0)


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts, in order. Per-word operations run once, on `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    """The vocabulary index of each word."""
    rows: np.ndarray
    """The index of the text that each word belongs to."""
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.not_equal(token_lists.values, "")
        encoded = token_lists.values.filter(is_word).dictionary_encode()
        row_indices = pc.list_parent_indices(token_lists).filter(is_word)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            row_indices.to_numpy(),
            len(texts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.bincount(self.rows, minlength=self.n_texts)

    def plain_vocabulary(self) -> pa.Array:
        """Return the vocabulary lowercased, with leading and trailing punctuation stripped."""
        return pc.utf8_trim(pc.utf8_lower(self.vocabulary), _PUNCTUATION)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).dictionary_encode()
    hashes = [
        xxhash.xxh3_64_intdigest(value, seed)
        for value in encoded.dictionary.to_numpy(zero_copy_only=False)
    ]
    return np.array(hashes, np.uint64)[encoded.indices.to_numpy()]
