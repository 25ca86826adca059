"""Tests of funnels, sequences, as-of joins and ranks against brute-force implementations on random rows."""

import itertools
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.operators.as_of import as_of_join
from footfall.operators.funnel import window_funnel
from footfall.operators.gap_fill import fill_gaps
from footfall.operators.ranks import (
    descending_ranks,
    exact_quantiles,
    concentration_curve,
)
from footfall.operators.sequences import sequence_count
from footfall.schema import LONG, TEXT, nullable_fields, required_fields
from tests.support import make_df, rows_of

MARKER_SCHEMA = required_fields(key=LONG, millis=LONG, serial=LONG, kinds=TEXT)


@pytest.fixture(params=["whole keys", "sliced keys"])
def marks(request) -> list[dict]:
    """Return rows for many small keys and one skewed key; `kinds` has a letter for each condition a row meets."""
    if request.param == "sliced keys":
        request.getfixturevalue("tiny_slices")
    rng = random.Random(5)
    keys = [0] * 150 + [rng.randrange(1, 60) for _ in range(450)]
    return [
        {
            "key": key,
            "millis": rng.randrange(12_000 if key else 900_000),
            "serial": serial,
            "kinds": rng.choice(["a", "a", "b", "c", "d", "ab", "bc", ""]),
        }
        for serial, key in enumerate(keys)
    ]


def group_by_key(rows: list[dict]) -> dict[int, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["millis"], row["serial"])):
        groups[row["key"]].append(row)
    return dict(sorted(groups.items()))


def meets(letter: str):
    return F.col("kinds").contains(letter)


def test_window_funnel_returns_max_level_across_all_chains(spark, marks):
    def compute_funnel_level(rows: list[dict], window: int) -> int:
        chains = [()]
        for depth, letter in enumerate("abcd"):
            seconds = {row["millis"] // 1000 for row in rows if letter in row["kinds"]}
            chains = [
                (*c, s)
                for c in chains
                for s in seconds
                if not c or c[-1] <= s <= c[0] + window
            ]
            if not chains:
                return depth
        return 4

    df = make_df(spark, marks, MARKER_SCHEMA).withColumn(
        "time", F.timestamp_millis("millis")
    )
    windows = {"same_second": 0, "short": 3, "long": 25}

    assert rows_of(
        window_funnel(df, "key", "time", list(map(meets, "abcd")), windows)
    ) == [
        (key, *(compute_funnel_level(group, window) for window in windows.values()))
        for key, group in group_by_key(marks).items()
    ]


def test_sequence_count_equals_regex_match_count(spark, marks):
    def count_matches(rows: list[dict]) -> int:
        return len(re.findall("a.*?d", "".join(row["kinds"] for row in rows)))

    df = make_df(spark, marks, MARKER_SCHEMA)
    order_cols = ["millis", "serial"]
    (all_rows,) = group_by_key([row | {"key": 0} for row in marks]).values()

    assert rows_of(sequence_count(df, [], order_cols, meets("a"), meets("d"))) == [
        (count_matches(all_rows),)
    ]
    assert rows_of(sequence_count(df, ["key"], order_cols, meets("a"), meets("d"))) == [
        (key, count_matches(group)) for key, group in group_by_key(marks).items()
    ]


def test_as_of_join_matches_latest_candidate_at_or_before_left_row(spark, marks):
    expected = []
    for key, group in group_by_key(marks).items():
        candidates = [
            (row["millis"] // 1000, row["serial"])
            for row in group
            if "a" in row["kinds"]
        ]
        for left_row in (row for row in group if "b" in row["kinds"]):
            eligible = [
                candidate
                for candidate in candidates
                if candidate[0] <= left_row["millis"] // 1000
            ]
            expected.append(
                (key, left_row["serial"], *max(eligible, default=(None, None)))
            )

    joined_df = as_of_join(
        make_df(spark, marks, MARKER_SCHEMA),
        "key",
        F.expr("millis div 1000"),
        seeker=meets("b"),
        candidate=meets("a"),
        keep=["serial"],
        value=F.col("serial"),
    )

    assert rows_of(joined_df) == sorted(expected)


def test_exact_quantiles_interpolate_like_numpy(spark, marks):
    probabilities = {"least": 0.0, "third": 1 / 3, "p99": 0.99, "greatest": 1.0}
    quantiles = rows_of(
        exact_quantiles(
            make_df(spark, marks, MARKER_SCHEMA), ["key"], "millis", probabilities
        )
    )

    assert quantiles == [
        pytest.approx(
            (
                key,
                len(group),
                *np.quantile(
                    [row["millis"] for row in group], list(probabilities.values())
                ),
            )
        )
        for key, group in group_by_key(marks).items()
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(st.integers(-3, 6), min_size=1, max_size=40),
    points=st.integers(1, 12),
)
def test_concentration_curve_sums_the_largest_values(spark, values, points):
    prefix_sums = list(itertools.accumulate(sorted(values, reverse=True), initial=0))
    sizes = {
        point: math.ceil(point * len(values) / points) for point in range(1, points + 1)
    }
    df = make_df(
        spark, ({"value": value} for value in values), required_fields(value=LONG)
    )

    assert rows_of(concentration_curve(df, "value", points)) == [
        (p, size, prefix_sums[size], prefix_sums[-1]) for p, size in sizes.items()
    ]


def test_ties_share_a_rank_and_nulls_are_excluded(spark):
    df = make_df(
        spark,
        ({"value": value} for value in [5, 9, None, 9, 1, 5, 5]),
        nullable_fields(value=LONG),
    )

    assert rows_of(descending_ranks(df, "value", "rank")) == [(1, 6), (5, 3), (9, 1)]


def test_gaps_are_filled_between_observed_or_explicit_bounds(spark):
    series_df = make_df(
        spark,
        [{"day": 3, "n": 7}, {"day": 5, "n": 1}],
        required_fields(day=LONG, n=LONG),
    )

    assert rows_of(fill_gaps(series_df, "day", F.lit(1))) == [(3, 7), (4, 0), (5, 1)]
    assert rows_of(fill_gaps(series_df, "day", F.lit(1), F.lit(2), F.lit(6))) == [
        (2, 0),
        (3, 7),
        (4, 0),
        (5, 1),
        (6, 0),
    ]
