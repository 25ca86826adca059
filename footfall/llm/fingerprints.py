"""Weighted MinHash document fingerprints, computed by consistent weighted sampling.

See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). A text is a bag of words
weighted by their counts. Two fingerprints match on a sample with probability equal to the generalised Jaccard
similarity of the bags: the sum of the per-word minimum weights divided by the sum of the per-word maximum weights.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.binding import let
from footfall.llm.words import split_words

NUM_SAMPLES = 64

_SAMPLE_BITS = 16
_SAMPLE_HEX_DIGITS = _SAMPLE_BITS // 4
# Fixed-point scale. A term's draw is below 128, so the scaled draw and its sample hash fit together in one long.
_DRAW_SCALE = 2.0**40
# Pruning threshold. A text's minimum draw is exponentially distributed with its total weight as the rate,
# so it exceeds this value divided by that rate with a probability of about 10^-13.
_HOPELESS_DRAW = 30.0


def fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = NUM_SAMPLES,
    weight_fn: Callable[[Column], Column] = lambda count: count,
) -> DataFrame:
    """Return the `keys` columns and a `fingerprint` of each `text`, with four hex digits per sample.

    `weight_fn` maps a word's count to its weight, which must be at least 1. Null texts and texts without words share
    one fingerprint. Rows with equal keys, including null keys, are merged using each word's maximum weight, so
    duplicate rows do not affect the result. Samples are aggregated map-side, so only fingerprints are shuffled.
    """
    key_cols = [f"key_{i}" for i in range(len(keys))]
    bags_df = docs.select(*keys, _weighted_terms(weight_fn)).toDF(*key_cols, "terms")
    threshold = _HOPELESS_DRAW / F.aggregate(
        F.col("terms.weight"), F.lit(0.0), lambda acc, weight: acc + weight
    )
    terms_df = bags_df.withColumn("hopeless", threshold).select(
        *key_cols, "hopeless", F.inline_outer("terms")
    )
    min_draws = F.array(
        *[F.min(_draw_weighted_sample(sample_idx)) for sample_idx in range(samples)]
    )
    hex_values = F.transform(
        min_draws,
        lambda draw: F.hex(F.zeroifnull(draw).bitwiseAND(2**_SAMPLE_BITS - 1)),
    )
    fingerprint = F.lower(
        F.concat_ws(
            "", F.transform(hex_values, lambda x: F.lpad(x, _SAMPLE_HEX_DIGITS, "0"))
        )
    )
    return terms_df.groupBy(*key_cols).agg(fingerprint).toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, from 0 to 1, or null if either is null."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(_SAMPLE_HEX_DIGITS))
    matches = F.transform(
        starts,
        lambda pos: F.substring(left, pos, _SAMPLE_HEX_DIGITS)
        == F.substring(right, pos, _SAMPLE_HEX_DIGITS),
    )
    return F.aggregate(
        matches, F.lit(0), lambda acc, is_match: acc + is_match.cast("int")
    ) / F.size(starts)


def _weighted_terms(weight_fn: Callable[[Column], Column]) -> Column:
    """Return each distinct word's hash and weight, counted by an in-row sort. A text without words yields one term."""
    words = let(
        split_words(),
        lambda tokens: F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit(""))),
    )

    def count_runs(terms: Column) -> Column:
        positions = F.sequence(F.lit(1), F.size(terms))
        run_ends = F.filter(
            positions,
            lambda end: ~F.equal_null(F.get(terms, end - 1), F.get(terms, end)),
        )

        def build_term(end: Column, previous_end: Column) -> Column:
            count = end - F.coalesce(previous_end, F.lit(0))
            return F.struct(
                F.get(terms, end - 1).alias("term"),
                weight_fn(count).cast("double").alias("weight"),
            )

        return let(
            run_ends,
            lambda ends: F.transform(
                ends, lambda end, i: build_term(end, F.get(ends, i - 1))
            ),
        )

    return let(
        F.sort_array(F.transform(words, lambda word: F.xxhash64(word))), count_runs
    )


def _draw_weighted_sample(sample_idx: int) -> Column:
    """Return a term's draw for one sample, with the hash of (term, level) in the low bits. The minimum is selected.

    The paper takes r and c from Gamma(2, 1) and a uniform beta, sets level = floor(ln(weight) / r + beta) and draws
    c * exp(-r * (level - beta + 1)). Here r = -ln(u1 * u2), c = -ln(u3 * u4) and beta = -ln(u1) / r, which is uniform
    and independent of r. Logarithms dominate the cost, so the result is null when a logarithm-free lower bound on
    the draw already exceeds the pruning threshold.
    """
    u1, u2, u3, u4 = (_uniform_sql(4 * sample_idx + stream) for stream in range(4))
    lower_bound = f"(1d - {u3} * {u4}) * {u2} * if(weight > 1d, {u1} / weight, 1d)"
    level_zero_draw = f"-ln({u3} * {u4}) * {u2}"
    level = f"floor(ln({u1} / weight) / ln({u1} * {u2}))"

    def pack_draw(draw: str, level: str) -> str:
        sample_hash = (
            f"xxhash64({-1 - sample_idx}, term, {level}) & {2**_SAMPLE_BITS - 1}L"
        )
        return f"shiftleft(floor({draw} * {_DRAW_SCALE}d), {_SAMPLE_BITS}) | ({sample_hash})"

    return F.expr(f"""
        CASE WHEN {lower_bound} > hopeless THEN NULL
             WHEN weight * {u2} < 1d THEN {pack_draw(level_zero_draw, "0L")}
             ELSE {pack_draw(f"{level_zero_draw} * pow({u1} * {u2}, {level})", level)} END
        """)


def _uniform_sql(stream: int) -> str:
    """Return SQL for a uniform pseudorandom value in (0, 1) that depends only on the term and the stream index."""
    return f"((shiftrightunsigned(xxhash64({stream}, term), 12) + 0.5d) * {2.0**-52}d)"
