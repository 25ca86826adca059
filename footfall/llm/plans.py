"""Predefined corpus jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory holds whichever of `documents.parquet`, `labels.parquet` and `pages.parquet` the plan reads. Where a
result can be expressed in SQL, a DuckDB reference query follows the plan, and the tests compare the two.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import licenses, quality_rules, toxicity, warc, weak_labels
from footfall.llm.curriculum import Curriculum
from footfall.llm.fingerprints import fingerprints
from footfall.llm.jaccard_join import JaccardJoin
from footfall.llm.linear import HashedScorer
from footfall.llm.page_records import (
    parse_page_id,
    build_page_records,
    build_record_index,
)
from footfall.llm.sentence_pieces import Tokenizer
from footfall.llm.suffix_dedup import find_duplicate_spans
from footfall.scratch import create_scratch_dir
from footfall.session import configure

# Sampling weights at the start, middle and end of training. They sum to 6 at every point and average 3, 1 and 2.
SCHEDULES = ((4.0, 3.25, 1.5), (0.5, 0.75, 2.0), (1.5, 2.0, 2.5))
MIX_BUDGET = 1.5
MIX_EPOCHS = 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bits and pass/fail results under the base and standard policies."""
    results = quality_rules.apply_policy(
        quality_rules.build_ledger(read_table(spark, data_dir))
    )
    results = results.withColumn("base_failed", ~quality_rules.BASE_POLICY.keeps())
    leading = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(*leading, *results.drop(*leading).columns)


BASE_MEASUREMENTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
         IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING) AS eight
    FROM placed
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows WHERE len(eight) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1),
        range(8) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many documents each policy keeps, and how many it would recover by dropping each rule."""
    return quality_rules.compute_ablations(
        quality_rules.build_ledger(read_table(spark, data_dir))
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families detected in each document, with the matching paragraphs."""
    docs = read_table(spark, data_dir)
    return licenses.detect_licenses(docs, licenses.train(docs))


def plan_standard_mix(curriculum: Curriculum) -> DataFrame:
    """Plan the standard mix: `SCHEDULES` assigned to sources round-robin, a 150% word budget, at most two epochs."""
    return curriculum.plan(curriculum.in_rotation(SCHEDULES), MIX_BUDGET, MIX_EPOCHS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document the standard mix samples and at which positions, ordered by first use."""
    plan = plan_standard_mix(Curriculum(read_table(spark, data_dir)))
    return plan.drop("lot").orderBy(F.array_min("positions").asc_nulls_last(), "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, learned from heuristic weak labels only, and whether to keep it."""
    docs = read_table(spark, data_dir)
    scorer = weak_labels.train_scorer(docs, weak_labels.fit_label_model(docs))
    scored = docs.select("doc_id", scorer.score().alias("score"))
    meets_threshold = F.col("score") >= weak_labels.QUALITY_THRESHOLD
    return scored.withColumns(
        {"predicted": meets_threshold.cast("int"), "kept": meets_threshold}
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, at Jaccard similarity 0.8 on five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir)).classes()


def is_held_out() -> Column:
    """Flag a deterministic 20% of documents as the holdout set, excluded from training and used for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_scorer(docs: DataFrame, labels: DataFrame) -> HashedScorer:
    return toxicity.train(docs.filter(~is_held_out()), labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score (0 to 1), predicted label and holdout flag."""
    docs = read_table(spark, data_dir)
    scorer = train_toxicity_scorer(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), scorer.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


def compute_token_digests(
    docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's token ids, token count, and SHA-256 digests of the ids and of the decoded text."""
    return (
        Tokenizer()
        .round_trip(docs, keep_cols)
        .select(
            *keep_cols,
            F.size("ids").cast("long").alias("n_tokens"),
            F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
                "ids_sha256"
            ),
            F.sha2("text", 256).alias("decoded_sha256"),
            "ids",
        )
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_token_digests` on every document, to compare tokenizer runs without storing the tokens."""
    return compute_token_digests(read_table(spark, data_dir)).drop("ids")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, for comparison with `fingerprints.fingerprint_similarity`."""
    return fingerprints(read_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans removed from each document by deduplicating 50-byte substrings against earlier documents."""
    return find_duplicate_spans(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives in scratch storage, read them back and return the record index."""
    archive_dir = create_scratch_dir(spark, "archives")
    records = build_page_records(
        read_table(spark, data_dir, "pages"), captured_at=datetime.now(timezone.utc)
    )
    warc.write_archives(warc.to_chunks(records), archive_dir)
    return build_record_index(warc.read_archives(spark, archive_dir)).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload,
        if(strlen(html) >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages
)
"""
