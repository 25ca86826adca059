"""Success probabilities and removal effects for an absorbing Markov chain estimated from observed walks.

Both operators take `transitions` with one row per observed transition: `state`, `next_state` (null when the
walk ends there) and `success` (whether it ends in success).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.errors import LimitError
from footfall.functions.measures import count_sum
from footfall.operators.chain_columns import SOLUTION_SCHEMA, solve_block
from footfall.operators.skew import is_broadcastable, look_up, estimate_size_bytes
from footfall.scratch import cached, materialize
from footfall.session import get_shuffle_partitions
from footfall.shipping import ship_package

MAX_CORE_BYTES = 1 << 30

_CHECKPOINT_INTERVAL = 5
_MIN_STATES_PER_BLOCK = 16


def compute_success_probabilities(transitions: DataFrame, max_steps: int) -> DataFrame:
    """Return each `state`'s probability of success in one step (`direct_chance`) and within `max_steps` (`chance`).

    The result also has the state's transition count, `moves`. Each iteration joins the current probabilities to the
    transition counts. If the states are small enough to broadcast, the counts are not reshuffled between
    iterations; otherwise each iteration is a salted shuffle join.
    """
    counts = _count_transitions(transitions)
    direct_prob = (_count_moves_where(F.col("success")) / F.sum("moves")).alias(
        "direct_chance"
    )
    states = counts.groupBy("state").agg(F.sum("moves").alias("moves"), direct_prob)
    transition_value = F.when(F.col("success"), 1.0).otherwise(
        F.coalesce("onward", F.lit(0.0))
    )
    success_prob = (F.sum(F.col("moves") * transition_value) / F.sum("moves")).alias(
        "chance"
    )
    use_broadcast = is_broadcastable(states)

    with cached(counts.repartition("state") if use_broadcast else counts) as edges:
        # Populate the cache first; only then does the planner know that it is already partitioned by state.
        edges.count()
        probs = states.select("state", "direct_chance")
        for step in range(2, max_steps + 1):
            joined_df = look_up(
                edges,
                probs.toDF("next_state", "onward"),
                "next_state",
                ["state"],
                use_broadcast,
            )
            probs = joined_df.groupBy("state").agg(success_prob)
            if step == max_steps or step % _CHECKPOINT_INTERVAL == 0:
                probs = materialize(probs)
    return states.join(probs.toDF("state", "chance"), "state")


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Return the overall success probability with (`base_chance`) and without (`chance_without`) each `state`.

    The result also has the state's transition count, `moves`.

    Each state is entered as often as it is left in the observed data, so the chain's success probability and
    expected visits per state equal the observed averages. Dividing a state's visits by the expected visits of a walk
    that starts there gives the number of walks that reach it, and removing the state loses their subsequent
    successes. This requires only the diagonal of the inverse flow matrix and one solution vector.

    Source and sink states, which make up most of a long tail, are eliminated with joins. The remaining core is
    solved in column blocks, each by a task that holds the core's sparse transition matrix.
    """
    counts = _count_transitions(transitions)
    changes_state = F.col("next_state") != F.col("state")
    edges = counts.filter(changes_state).drop("success")
    totals = counts.groupBy("state").agg(
        F.sum("moves").alias("moves"),
        _count_moves_where(changes_state | F.isnull("next_state")).alias("leaving"),
        _count_moves_where(F.isnull("next_state")).alias("ends"),
        _count_moves_where(F.col("success")).alias("successes"),
    )
    target_states = edges.select(
        F.col("next_state").alias("state"), F.lit(True).alias("is_entered")
    ).distinct()
    is_core = F.isnotnull("is_entered") & (F.col("leaving") > F.col("ends"))
    states = materialize(
        totals.join(target_states, "state", "left").withColumn("is_core", is_core)
    )
    num_walks, successes, core_size = states.agg(
        F.sum("ends"), F.sum("successes"), F.count_if("is_core")
    ).first()
    use_broadcast = is_broadcastable(states)

    def with_expected_successes(probs: DataFrame) -> DataFrame:
        """Add `gain`, the expected successes from each state's transitions, directly or via the states in `probs`."""
        joined_df = look_up(
            edges,
            probs.toDF("next_state", "onward"),
            "next_state",
            ["state"],
            use_broadcast,
        )
        indirect_df = joined_df.groupBy("state").agg(
            F.sum(F.col("moves") * F.col("onward")).alias("onward")
        )
        return states.join(indirect_df, "state", "left").withColumn(
            "gain", F.col("successes") + F.zeroifnull("onward")
        )

    sink_probs = states.filter("leaving = ends").select(
        "state", F.col("successes") / F.col("leaving")
    )
    core_edges = edges
    for join_key, salt_col in (("state", "next_state"), ("next_state", "state")):
        core_flags = states.select(F.col("state").alias(join_key), "is_core")
        core_edges = (
            look_up(core_edges, core_flags, join_key, [salt_col], use_broadcast)
            .filter("is_core")
            .drop("is_core")
        )
    core_solution = _solve_core(
        with_expected_successes(sink_probs).filter("is_core"),
        materialize(core_edges),
        core_size,
    )

    lost_successes = F.col("gain") / F.coalesce("stays", F.lit(1.0))
    expected_successes_df = with_expected_successes(
        sink_probs.union(core_solution.select("state", "chance"))
    )
    return expected_successes_df.join(core_solution, "state", "left").select(
        "state",
        "moves",
        F.try_divide(F.lit(successes), F.lit(num_walks)).alias("base_chance"),
        F.try_divide(
            F.greatest(F.lit(successes) - lost_successes, F.lit(0.0)), F.lit(num_walks)
        ).alias("chance_without"),
    )


def _count_transitions(transitions: DataFrame) -> DataFrame:
    return materialize(
        transitions.groupBy("state", "next_state", "success").agg(
            F.count("*").alias("moves")
        )
    )


def _count_moves_where(condition: Column) -> Column:
    return count_sum(F.when(condition, F.col("moves")))


def _solve_core(states: DataFrame, edges: DataFrame, num_states: int) -> DataFrame:
    if estimate_size_bytes(edges) > MAX_CORE_BYTES:
        raise LimitError(
            f"The transitions among states that walks pass through exceed {MAX_CORE_BYTES} bytes."
        )
    ship_package(states.sparkSession)
    num_blocks = max(
        1,
        min(
            get_shuffle_partitions(states.sparkSession),
            math.ceil(num_states / _MIN_STATES_PER_BLOCK),
        ),
    )

    def replicate_per_block(df: DataFrame) -> DataFrame:
        replicated_df = df.select(
            "*", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        ).toDF(*df.columns, "block")
        return replicated_df.repartition(num_blocks, "block")

    is_in_block = F.pmod(F.xxhash64("state"), F.lit(num_blocks)) == F.col("block")
    block_states = replicate_per_block(
        states.select("state", "leaving", "gain")
    ).withColumn("is_own", is_in_block)
    cogrouped = block_states.groupBy("block").cogroup(
        replicate_per_block(edges).groupBy("block")
    )
    return materialize(
        cogrouped.applyInArrow(solve_block, SOLUTION_SCHEMA).hint("rebalance")
    )
