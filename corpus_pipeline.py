"""Corpus preprocessing pipeline: raw documents to token ids in training order.

Each stage takes the session, the previous stage's output and the data directory. Its result is written as Parquet to
shared storage before the next stage starts, so losing an executor never triggers recomputation of an earlier stage.
Null, empty and duplicate rows are handled as each operator documents; other columns pass through to the last stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import plans
from footfall.llm.curriculum import Curriculum
from footfall.llm.jaccard_join import JaccardJoin
from footfall.llm.suffix_dedup import remove_duplicate_spans
from footfall.llm.toxicity import TOXICITY_THRESHOLD
from footfall.scratch import create_scratch_dir

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the `labels` table and drop the documents it flags as toxic."""
    scorer = plans.train_toxicity_scorer(
        docs, plans.read_table(spark, sf_dir, "labels")
    )
    return docs.filter(scorer.score() < TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    _enable_shuffle_cleanup(spark)
    return JaccardJoin(docs).one_per_class()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 bytes or more that occur in an earlier document, and drop documents left empty."""
    _enable_shuffle_cleanup(spark)
    deduped_df = remove_duplicate_spans(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents of the standard mix in training order. A document sampled twice appears twice."""
    _enable_shuffle_cleanup(spark)
    curriculum = Curriculum(docs)
    return curriculum.arrange(plans.plan_standard_mix(curriculum))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and of the decoded text.

    Spark reads the mix's sorted files in arbitrary order, so `training_order` records each row's original position.
    """
    position = F.struct(
        F.regexp_extract(F.input_file_name(), r"part-(\d+)[^/]*$", 1)
        .try_cast("int")
        .alias("file"),
        F.input_file_block_start().alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )
    return plans.compute_token_digests(
        docs.withColumn("training_order", position), ["doc_id", "training_order"]
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage writes to a new subdirectory of `output_dir` named after it. The default is a scratch directory.
    """
    output_dir = output_dir or create_scratch_dir(spark, "corpus")
    docs = plans.read_table(spark, sf_dir)
    cleanup_was_unset = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
    try:
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
            docs = spark.read.parquet(f"{output_dir}/{name}")
    finally:
        if cleanup_was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
    return docs


def _enable_shuffle_cleanup(spark: SparkSession) -> None:
    """Have Spark delete a stage's shuffle files once its output is written, unless the session overrides this.

    The files hold a copy of the corpus and would otherwise stay on disk during later stages until garbage collection.
    """
    spark.conf.set(
        _SHUFFLE_CLEANUP_SETTING, spark.conf.get(_SHUFFLE_CLEANUP_SETTING, "true")
    )
