"""Test connected components, Markov chains and factor fitting against plain Python reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.errors import LimitError
from footfall.operators.components import connected_components
from footfall.operators.factors import fit_rates
from footfall.operators.markov import (
    compute_removal_effects,
    compute_success_probabilities,
)
from footfall.operators.skew import collect_bounded, is_broadcastable, with_group_totals
from footfall.plans import revenue
from footfall.plans.sessions import SESSION_SUMMARY_SQL
from footfall.schema import BOOLEAN, LONG, TEXT, nullable_fields, required_fields
from tests.support import assert_same_rows, make_df, collect_rows, rows_of, run_sql

TRANSITION_SCHEMA = nullable_fields(state=TEXT, next_state=TEXT, success=BOOLEAN)

Journey = tuple[list[str], bool]


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr("footfall.operators.skew.MAX_BROADCAST_BYTES", 0)


def generate_random_journeys() -> list[Journey]:
    rng = random.Random(11)
    journeys = [
        (rng.choices(["a", "b", "c", ""], k=rng.randint(1, 4)), rng.random() < 0.3)
        for _ in range(60)
    ]
    edge_cases = [
        (["only first", "a", "only last", "only last"], True),
        (["from", "to"], True),
        (["x", "y"] * 500, True),
    ]
    return [
        *journeys,
        *edge_cases,
        (["dead end"] * 3, False),
        ([f"link {i}" for i in range(40)], True),
    ]


def build_transitions(journeys: list[Journey]) -> list[dict]:
    return [
        {
            "state": state,
            "next_state": next_state,
            "success": success and next_state is None,
        }
        for states, success in journeys
        for state, next_state in zip(states, [*states[1:], None])
    ]


def compute_conversion_probability(
    journeys: list[Journey], removed_state: str | None = None
) -> float:
    """Solve the Markov chain from scratch, treating every transition out of `removed_state` as a failure."""
    transitions = build_transitions(journeys)
    states = sorted({transition["state"] for transition in transitions})
    coefficients = np.zeros((len(states), len(states)))
    successes = np.zeros(len(states))
    for transition in transitions:
        row = states.index(transition["state"])
        coefficients[row, row] += 1
        if transition["state"] != removed_state:
            successes[row] += transition["success"]
            if transition["next_state"] is not None:
                coefficients[row, states.index(transition["next_state"])] -= 1
    probabilities = np.linalg.solve(coefficients, successes)
    return np.mean([probabilities[states.index(path[0])] for path, _ in journeys])


def expected_removal_effects(journeys: list[Journey]) -> list[tuple]:
    visits = Counter(state for states, _ in journeys for state in states)
    return [
        (
            state,
            count,
            pytest.approx(compute_conversion_probability(journeys)),
            pytest.approx(compute_conversion_probability(journeys, state)),
        )
        for state, count in sorted(visits.items())
    ]


def assert_marginal_totals_match(
    cells: list[dict],
    dimensions: list[str],
    trials_col: str,
    outcomes_col: str,
    rate_col: str,
) -> None:
    for dimension in dimensions:
        observed, expected = Counter(), Counter()
        for cell in cells:
            observed[cell[dimension]] += cell[outcomes_col]
            expected[cell[dimension]] += cell[trials_col] * cell[rate_col]
        assert dict(expected) == pytest.approx(dict(observed), rel=0.001, abs=0.05)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(1000), 200)
    chain = nodes[:60]
    star = nodes[60:195]
    ring = nodes[195:]
    pairs = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    edges = make_df(
        spark, ({"a": a, "b": b} for a, b in pairs * 2), required_fields(a=LONG, b=LONG)
    )

    assert rows_of(connected_components(edges, "a", "b")) == sorted(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    )


def test_removal_effects_match_solving_each_reduced_chain(spark, either_join):
    journeys = generate_random_journeys()
    transitions = make_df(spark, build_transitions(journeys), TRANSITION_SCHEMA)

    assert rows_of(compute_removal_effects(transitions)) == expected_removal_effects(
        journeys
    )


def test_channel_removal_effect_matches_per_user_journeys(spark, data_dir):
    journeys, open_journeys = [], defaultdict(list)
    for touchpoint in collect_rows(
        run_sql(data_dir, f"{SESSION_SUMMARY_SQL} ORDER BY started_at, session_id")
    ):
        open_journeys[touchpoint["user_id"]].append(touchpoint["referrer"])
        if touchpoint["purchases"]:
            journeys.append((open_journeys.pop(touchpoint["user_id"]), True))
    journeys += [(states, False) for states in open_journeys.values()]

    assert rows_of(
        revenue.channel_removal_effect(spark, data_dir)
    ) == expected_removal_effects(journeys)


def test_removal_effects_scale_to_thousands_of_referrers(spark):
    rng = random.Random(5)
    names = [f"site {i}" for i in range(5000)]
    journeys = [
        (["", name, *rng.choices(names[:300], k=rng.randrange(3))], rng.random() < 0.3)
        for name in names
    ]
    state_index = {name: i for i, name in enumerate(["", *names, None])}
    transitions = build_transitions(journeys)
    sources, targets, successes = np.array(
        [
            (state_index[t["state"]], state_index[t["next_state"]], t["success"])
            for t in transitions
        ]
    ).T

    def compute_probability_without(removed_state: str) -> float:
        probabilities = np.zeros(len(state_index))
        for _ in range(300):
            probabilities[:-1] = np.bincount(
                sources, successes + probabilities[targets]
            ) / np.bincount(sources)
            probabilities[state_index[removed_state]] = 0
        return probabilities[state_index[""]]

    actual = dict(
        rows_of(
            compute_removal_effects(
                make_df(spark, transitions, TRANSITION_SCHEMA)
            ).select("state", "chance_without")
        )
    )

    assert len(actual) == 5001
    for name in ["", *names[::100]]:
        assert actual[name] == pytest.approx(
            compute_probability_without(name), abs=1e-10
        )


def test_success_probabilities_respect_step_limit(spark, either_join):
    transitions = make_df(
        spark,
        build_transitions([(["a", "b", "c", "d"], True), (["c"], False)]),
        TRANSITION_SCHEMA,
    )

    assert rows_of(
        compute_success_probabilities(transitions, 3).select("state", "chance")
    ) == [("a", 0), ("b", 0.5), ("c", 0.5), ("d", 1)]


def test_fit_rates_recovers_known_factors(spark, either_join):
    devices = {"desktop": 0.08, "mobile": 0.04, "tv": 0.0}
    channels = {"search": 1.25, "": 1.0, "social": 0.5}
    rates = {
        (device, channel): devices[device] * channels[channel]
        for device in devices
        for channel in channels
    }
    cells = [
        {
            "device": device,
            "channel": channel,
            "views": 10_000 * size,
            "sales": round(10_000 * size * rate),
        }
        for size, ((device, channel), rate) in enumerate(rates.items(), start=1)
    ]
    cells_df = make_df(
        spark, cells, required_fields(device=TEXT, channel=TEXT, views=LONG, sales=LONG)
    )

    fitted = collect_rows(fit_rates(cells_df, ["device", "channel"], "views", "sales"))

    assert_marginal_totals_match(
        fitted, ["device", "channel"], "views", "sales", "rate"
    )
    assert {
        (cell["device"], cell["channel"]): cell["rate"] for cell in fitted
    } == pytest.approx(rates, rel=0.002)


def test_fit_rates_matches_marginal_totals_for_100k_cells(spark):
    dimensions = {
        "device": "id % 4",
        "site": "id div 4 % 5000",
        "country": "id div 20000",
    }
    cells = spark.range(100_000).selectExpr(
        *(f"{expr} AS {name}" for name, expr in dimensions.items()),
        "50 + pmod(hash(id), 500) AS views",
        "pmod(hash(id, 1), 3 + id % 4 + id div 20000) AS sales",
    )

    fitted = collect_rows(fit_rates(cells, list(dimensions), "views", "sales"))

    assert len(fitted) == 100_000
    assert_marginal_totals_match(fitted, list(dimensions), "views", "sales", "rate")


def test_conversion_factors_match_marginal_totals(spark, data_dir):
    segments_sql = """
        SELECT device, referrer, country, count(*) FILTER (event_type = 'page_view') AS page_views,
               count(*) FILTER (event_type = 'purchase')
        FROM web_events GROUP BY ALL HAVING page_views > 0
    """
    fitted = revenue.conversion_factors(spark, data_dir)

    assert_same_rows(fitted.drop("fitted_conversion"), run_sql(data_dir, segments_sql))
    assert_marginal_totals_match(
        collect_rows(fitted),
        fitted.columns[:3],
        "page_views",
        "purchases",
        "fitted_conversion",
    )


def test_group_totals_are_added_to_every_row(spark):
    df = spark.range(100).selectExpr(
        "id", "CASE WHEN id < 90 THEN 'large' WHEN id < 95 THEN 'small' END AS key"
    )
    totals = with_group_totals(
        df, "key", ["id"], size=(F.sum, F.lit(1)), first=(F.min, "id")
    )

    assert rows_of(totals.groupBy("key", "size", "first").count()) == [
        (None, 5, 95, 5),
        ("large", 90, 0, 90),
        ("small", 5, 90, 5),
    ]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(LimitError):
        collect_bounded(spark.range(4), 3, "rows")


def test_is_broadcastable_accounts_for_row_size(spark):
    assert is_broadcastable(spark.range(20_000).selectExpr("'/' AS url"))
    assert not is_broadcastable(
        spark.range(20_000).selectExpr("repeat('/', 6000) AS url")
    )
