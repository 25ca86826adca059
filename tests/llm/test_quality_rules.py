from collections import Counter

import pytest

from footfall.errors import SettingsError
from footfall.llm import plans
from footfall.llm.__main__ import main
from footfall.llm.quality_rules import (
    POLICIES,
    RULES,
    STRICT_POLICY,
    Policy,
    Rule,
    compute_ablations,
    apply_policy,
    build_ledger,
    compute_metrics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    get_physical_plan,
    prose,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, rows_of

# Synthetic low-quality texts, keyed by the rule each is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_few_words": prose(1, 19),
    "repeated_passages": f"{prose(2, 40)} {prose(3, 60)} {prose(2, 40)}",
    "many_symbols": prose(4).replace(", ", "### "),
    "few_words_with_letters": prose(5).replace(" ", " 1234 "),
    "stuttering": " ".join(f"{word} {word}" for word in prose(6).split()),
    "odd_word_length": " ".join(word * 5 for word in prose(7).split()),
    "repeated_lines": prose(8) + "\nhome" * 7,
    "mostly_bullets": "\n".join(
        f"- {prose(seed, 9)}".replace("\n", " ") for seed in range(10, 20)
    ),
    "many_ellipses": prose(9, 300).replace(".\n", "...\n"),
    "not_article_length": prose(20, 49),
}


def test_plan_matches_reference_sql(spark, sample_data):
    expected = run_sql(sample_data, "documents", plans.BASE_MEASUREMENTS_SQL)
    ledger_df = plans.quality_ledger(spark, sample_data)

    assert_same_rows(ledger_df.select(expected.column_names), expected)
    assert ledger_df.filter("base_failed AND kept").isEmpty()


def test_edge_case_metrics_match_brute_force(spark):
    def compute_expected_metrics(text: str) -> tuple:
        words = text.encode().split()
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        counts = Counter(ngrams)
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
        lines = [line for line in text.split("\n") if line.encode().split()]
        return (
            len(words),
            len(b"".join(words).decode()),
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )

    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        "a b c d e f g h - a b c d e f g h i",
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    ledger_df = build_ledger(with_conflicting_columns(make_corpus_df(spark, rows)))

    actual = rows_of(
        ledger_df.select(
            "doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words"
        )
    )
    assert Counter(actual) == Counter(
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text in rows
    )


def test_each_rule_rejects_its_low_quality_text_and_keeps_prose(spark):
    results = collect_by_id(
        apply_policy(
            build_ledger(
                make_corpus_df(spark, [*LOW_QUALITY_TEXTS.values(), prose(0)])
            ),
            STRICT_POLICY,
        )
    )

    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in RULES]
    assert all(
        name in results[doc_id]["failed_rules"]
        for doc_id, name in enumerate(LOW_QUALITY_TEXTS)
    )
    assert [doc_id for doc_id, row in results.items() if row["kept"]] == [
        len(LOW_QUALITY_TEXTS)
    ]


def test_ablations_match_applying_each_policy_without_the_rule(spark, tmp_path):
    build_ledger(
        make_corpus_df(spark, [*LOW_QUALITY_TEXTS.values(), prose(0), None]),
        str(tmp_path / "ledger"),
    )
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    failures = [
        (set(row["failed_rules"]), row["n_words"])
        for row in collect_rows(apply_policy(ledger_df, STRICT_POLICY))
    ]

    def compute_expected_ablation(policy: Policy, rule: Rule) -> tuple:
        policy_failures = [
            (failed & {policy_rule.name for policy_rule in policy.rules}, n_words)
            for failed, n_words in failures
        ]
        recovered_word_counts = [
            n_words for failed, n_words in policy_failures if failed == {rule.name}
        ]
        n_kept = sum(not failed for failed, _ in policy_failures)
        n_failing = sum(rule.name in failed for failed, _ in policy_failures)
        return (
            policy.version,
            rule.name,
            n_kept,
            n_failing,
            len(recovered_word_counts),
            sum(recovered_word_counts),
        )

    assert rows_of(compute_ablations(ledger_df)) == sorted(
        compute_expected_ablation(policy, rule)
        for policy in POLICIES
        for rule in policy.rules
    )


def test_cli_writes_job_output(spark, data_root, tmp_path):
    main(
        [
            "quality_ablations",
            "--data",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "result"),
        ]
    )

    assert spark.read.parquet(str(tmp_path / "result")).count() == sum(
        len(policy.rules) for policy in POLICIES
    )


def test_empty_corpus_produces_empty_ledger(spark):
    ledger_df = build_ledger(make_corpus_df(spark, []))

    assert apply_policy(ledger_df).isEmpty() and compute_ablations(ledger_df).isEmpty()


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(SettingsError):
        build_ledger(
            make_corpus_df(spark, []), rules=[*RULES, Rule(0, "again", "true")]
        )


def test_compute_metrics_avoids_python_udfs_and_shuffles(spark, sample_data):
    plan = get_physical_plan(compute_metrics(plans.read_table(spark, sample_data)))

    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
