from collections import Counter
from contextlib import nullcontext

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

import corpus_pipeline
from footfall.llm.sentence_pieces import Tokenizer
from tests.llm.support import (
    make_corpus_df,
    replace_random_words,
    make_toxic_text,
    make_labels_df,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_rows


def run_pipeline_stages(
    spark, folder, rows: list[tuple], labels: list[tuple]
) -> dict[str, list[dict]]:
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(str(folder / "documents.parquet"))
    make_labels_df(spark, labels).write.parquet(str(folder / "labels.parquet"))
    tokens_df = corpus_pipeline.run(spark, str(folder), str(folder / "stages"))
    stage_dfs = {
        name: spark.read.parquet(str(folder / "stages" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs.values())
    stage_dfs["decoded"] = (
        Tokenizer()
        .decode(tokens_df, ["doc_id", "training_order"])
        .orderBy("training_order")
    )
    return {name: collect_rows(df) for name, df in stage_dfs.items()}


@pytest.mark.parametrize("with_losses", [False, True])
def test_each_stage_consumes_previous_stage_output(
    spark, tmp_path, losing_shuffles, with_losses
):
    texts = {
        doc_id: make_toxic_text(doc_id) if doc_id % 4 == 0 else prose(doc_id)
        for doc_id in range(200)
    }
    texts |= {
        200: texts[1],
        201: replace_random_words(texts[2], 0, 1),
        202: f"{prose(202)}|{texts[3][:300]}",
        203: None,
        204: "",
    }
    rows = [
        (doc_id, text, [None, "web", "books"][doc_id % 3])
        for doc_id, text in texts.items()
    ]

    with losing_shuffles(every_jobs=4) if with_losses else nullcontext():
        stages = run_pipeline_stages(
            spark,
            tmp_path,
            [*rows, rows[5]],
            [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(160)],
        )

    docs_by_stage = {
        name: {row["doc_id"]: row for row in stage_rows}
        for name, stage_rows in stages.items()
    }
    assert docs_by_stage["toxicity"].keys() == texts.keys() - range(0, 200, 4)
    assert docs_by_stage["near_duplicates"].keys() == docs_by_stage[
        "toxicity"
    ].keys() - {200, 201, 204}
    assert (
        docs_by_stage["repeated_passages"].keys()
        == docs_by_stage["near_duplicates"].keys()
    )
    deduplicated = docs_by_stage["repeated_passages"]
    assert {
        doc_id: row["text"]
        for doc_id, row in deduplicated.items()
        if row["text"] != texts[doc_id]
    } == {202: f"{prose(202)}|"}
    assert deduplicated[202]["n_chars"] == len(deduplicated[202]["text"])
    mix_counts = Counter((row["doc_id"], row["text"]) for row in stages["mix"])
    assert set(mix_counts.values()) == {1, 2} and all(
        text == deduplicated[doc_id]["text"] for doc_id, text in mix_counts
    )
    assert (
        Counter((row["doc_id"], row["text"]) for row in stages["decoded"]) == mix_counts
    )
    ids_in_file_order = parquet.read_table(
        sorted((tmp_path / "stages" / "mix").glob("*.parquet"))
    )["doc_id"].to_pylist()
    assert [row["doc_id"] for row in stages["decoded"]] == ids_in_file_order


def test_empty_input_produces_empty_stages(spark, tmp_path):
    assert not any(run_pipeline_stages(spark, tmp_path, [], []).values())
