"""Heuristic quality rules, with results stored as a ledger of failure bitmasks.

The text is scanned once: `build_ledger` stores each document's metrics and one bit per failed rule. A policy is a
mask over those bits, so changing or comparing policies never rescans the text. Most thresholds come from
Rae et al., "Scaling Language Models" (2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.errors import SettingsError
from footfall.functions.binding import let
from footfall.llm.words import WORD_CHARACTER, text_or_empty, split_words
from footfall.scratch import create_scratch_dir

REPEAT_WINDOW_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """A quality rule: its bit position in the ledger and its SQL failure condition over `compute_metrics` columns."""

    bit: int
    name: str
    fails_if: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass. Never edit a published version; add a new one."""

    version: int
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({rule.mask for rule in self.rules})

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass every rule in the policy."""
        return F.col("failure_bits").bitwiseAND(self.mask) == 0


# Persisted ledgers depend on these bit positions, so a new rule must use the next unused bit.
RULES = (
    Rule(0, "too_few_words", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "few_words_with_letters", "100 * n_letter_words < 80 * n_words"),
    Rule(4, "stuttering", "100 * n_stutters > 20 * n_words"),
    Rule(5, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(6, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(7, "mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(8, "many_ellipses", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(9, "not_article_length", "n_words NOT BETWEEN 50 AND 100000"),
)

BASE_POLICY = Policy(1, RULES[:2])
STANDARD_POLICY = Policy(2, RULES[:6])
STRICT_POLICY = Policy(3, RULES)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and the counts below for each input row. All counts are 0 for null or empty text.

    - `n_words`, `n_distinct_words`, `n_letter_words` (containing a letter) and `word_chars` (code points in words)
    - `n_symbols`: occurrences of the characters `#*$%&|<>`
    - `n_repeat_words`: words covered by an eight-word window that occurs more than once in the text
    - `n_stutters`: words equal to the previous word
    - `n_lines`: lines containing a word; among these, `n_dup_lines` (duplicates of an earlier line),
      `n_bullet_lines` and `n_ellipsis_lines`
    """
    text = text_or_empty()
    words = F.col("words")
    lines = F.col("lines")
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(words) > REPEAT_WINDOW_WORDS, let(words, _count_repeated_words)
        ).otherwise(0),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_letter_words": F.regexp_count(text, F.lit(rf"\p{{L}}{WORD_CHARACTER}*")),
        "n_stutters": let(
            words,
            lambda arr: F.size(
                F.filter(arr, lambda word, i: word == F.get(arr, i - 1))
            ),
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]"))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    split_df = docs.select(
        "doc_id", "text", split_words().alias("words"), lines_with_words.alias("lines")
    )
    return split_df.select(
        "doc_id",
        "text",
        *[metric.cast("long").alias(name) for name, metric in metrics.items()],
    )


def build_ledger(
    docs: DataFrame, path: str | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write `doc_id`, the `compute_metrics` counts and `failure_bits` to Parquet, and return the written table.

    `path` must not exist yet; if omitted, the ledger goes to scratch storage for the lifetime of the application.
    Every input row produces one output row, including duplicates and rows with a null id. No shuffle is needed.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits) & set(range(63))) < len(bits):
        raise SettingsError("Every rule needs a bit of its own, from 0 to 62.")
    failure_masks = [
        F.when(F.expr(rule.fails_if), rule.mask).otherwise(0).cast("long")
        for rule in rules
    ]
    failure_bits = reduce(
        lambda acc, mask: acc.bitwiseOR(mask), failure_masks, F.lit(0).cast("long")
    )
    ledger = compute_metrics(docs).withColumn("failure_bits", failure_bits).drop("text")
    path = path or f"{create_scratch_dir(docs.sparkSession, 'ledger')}/rows"
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add `kept`, `policy_version` and `failed_rules` (names of the policy's rules that failed) to the ledger."""
    failed_names = [
        F.when(F.col("failure_bits").bitwiseAND(rule.mask) != 0, rule.name)
        for rule in policy.rules
    ]
    return ledger.withColumns(
        {
            "kept": policy.keeps(),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.array_compact(
                F.array(*failed_names).cast("array<string>")
            ),
        }
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Measure the effect of removing each rule from each policy. An empty ledger returns no rows.

    For each `policy_version` and `rule`, count the documents the policy keeps, the documents that fail the rule,
    and the documents and words that removing the rule would recover because they fail no other rule in the policy.
    """
    policy_rule_pairs = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule.name).alias("rule"),
            F.lit(policy.mask).cast("long").alias("policy_mask"),
            F.lit(rule.mask).cast("long").alias("rule_mask"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    policy_failures = F.col("failure_bits").bitwiseAND(F.col("policy_mask"))

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    return (
        ledger.groupBy("failure_bits")
        .agg(F.count("*").alias("docs"), F.sum("n_words").alias("words"))
        .select("*", F.inline(F.array(*policy_rule_pairs)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("docs", policy_failures == 0).alias("kept_docs"),
            sum_if("docs", policy_failures.bitwiseAND(F.col("rule_mask")) != 0).alias(
                "failed_docs"
            ),
            sum_if("docs", policy_failures == F.col("rule_mask")).alias(
                "regained_docs"
            ),
            sum_if("words", policy_failures == F.col("rule_mask")).alias(
                "regained_words"
            ),
        )
    )


def _count_repeated_words(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW_WORDS + 1)
    windows = F.transform(
        starts,
        lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW_WORDS)),
    )

    def count_words_in_duplicates(windows: Column) -> Column:
        indexed = F.transform(
            windows,
            lambda window, start: F.struct(window.alias("text"), start.alias("start")),
        )
        covered_count = let(
            let(F.sort_array(indexed), _repeated_window_starts), _count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), covered_count
        ).otherwise(0)

    return let(windows, count_words_in_duplicates)


def _repeated_window_starts(sorted_windows: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return window["text"].isin(
            F.get(sorted_windows, i - 1)["text"], F.get(sorted_windows, i + 1)["text"]
        )

    return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, i: F.least(
            start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW_WORDS)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, words: acc + words)
