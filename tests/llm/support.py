"""Helpers for building small synthetic test corpora and inspecting results."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import collect_rows

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "size key row lot block bucket words lines terms count digest kept score position through paragraph failure_bits"
    " n_words n_bytes ids spans content payload newest class_id document _salt"
).split() + ["odd.name"]

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
]
_STOP_WORDS = "the of and to in is that with".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    rng = random.Random(seed)
    parts = []
    for _ in range(words):
        word = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [84, 6, 8, 2])[0])
    return "".join(parts).strip()


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_toxic_text(seed: int) -> str:
    """Generate prose with a few nonsense words as placeholders for toxic terms."""
    return f"{prose(seed)} {' '.join(random.Random(seed).sample(['xyxxy', 'Qwacker,', 'jjorch!', 'whyxq'], 3))}"


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " no break\u0085space  here\x1c",
    "🙂 漢字かな交じり文 é \x00 � ▁ <s>",
    "a" * 3000,
    "ha " * 500,
    "line\n\nline\r\nline\n \n \nline",
    prose(-1, 30_000),
]


def make_corpus_df(
    spark: SparkSession, rows: Iterable[str | None | tuple]
) -> DataFrame:
    """Build a documents DataFrame from texts (assigned IDs from 0) or from (doc_id, text[, source]) tuples."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
        )
    )


def make_labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def run_sql(data_dir: str, table: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
