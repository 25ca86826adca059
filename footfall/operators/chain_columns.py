"""Per-task solver for a block of columns of the inverse of a Markov chain's flow matrix.

The flow matrix is a diagonal matrix of outgoing transition counts minus the matrix of transition counts between
states. No state has more incoming than outgoing transitions, so its symmetric part is positive definite and a
minimal-residual iteration always converges (Eisenstat, Elman and Schultz, 1983), even when walks cycle for a
very long time before absorption.
"""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.errors import LimitError

SOLUTION_SCHEMA = "state string, stays double, chance double"

_MAX_CELLS_PER_BATCH = 1 << 19
_HISTORY_SIZE = 6
_TOLERANCE = 1e-13
_MAX_ITERATIONS = 1_000_000


def solve_block(states: pa.Table, steps: pa.Table) -> pa.Table:
    """Compute the expected visits (`stays`) and success probability (`chance`) of each state flagged `is_own`.

    Both are for a walk that starts in that state; consecutive self-loops count as a single visit.

    `states` has `state`, `leaving` (its outgoing transition count) and `gain` (the expected successes from its
    transitions that exit this set of states).
    `steps` has the transition count `moves` from a `state` to a different `next_state`.
    """
    sources, targets = (
        pc.index_in(steps[column], states["state"]).to_numpy()
        for column in ("state", "next_state")
    )
    order = np.argsort(sources)
    scale = states["leaving"].to_numpy() ** -0.5
    weights = (steps["moves"].to_numpy() * scale[sources] * scale[targets])[order]
    (unique_sources, offsets), targets = (
        np.unique(sources[order], return_index=True),
        targets[order],
    )

    def apply_flow_matrix(vectors: np.ndarray) -> np.ndarray:
        result = vectors.copy()
        result[:, unique_sources] -= np.add.reduceat(
            weights * vectors.take(targets, axis=1), offsets, axis=1
        )
        return result

    block_indices = np.flatnonzero(states["is_own"])
    visits = []
    batch_size = max(1, _MAX_CELLS_PER_BATCH // (len(steps) + len(states)))
    for start in range(0, len(block_indices), batch_size):
        unit_vectors = block_indices[start : start + batch_size, None] == np.arange(
            len(states)
        )
        visits.extend(
            _solve_linear_systems(apply_flow_matrix, unit_vectors.astype(float))[
                unit_vectors
            ]
        )
    probs = (
        _solve_linear_systems(
            apply_flow_matrix, (states["gain"].to_numpy() * scale)[None]
        )[0]
        * scale
    )
    return pa.table(
        {
            "state": states["state"].take(block_indices),
            "stays": np.array(visits),
            "chance": probs[block_indices],
        }
    )


def _solve_linear_systems(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = b` for each row `b` of `rhs`, using the truncated generalised conjugate residual method."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    history = deque(maxlen=_HISTORY_SIZE)
    threshold = _TOLERANCE**2 * _rowwise_dot(rhs, rhs)
    for _ in range(_MAX_ITERATIONS):
        is_active = _rowwise_dot(residual, residual) > threshold
        if not is_active.any():
            return solution
        direction = residual * is_active
        product = matvec(direction)
        for prev_direction, prev_product, prev_squared_norm in history:
            projection = _rowwise_dot(product, prev_product) / prev_squared_norm
            direction -= projection * prev_direction
            product -= projection * prev_product
        squared_norm = np.where(is_active, _rowwise_dot(product, product), 1.0)
        step_size = _rowwise_dot(residual, product) / squared_norm
        solution += step_size * direction
        residual -= step_size * product
        history.append((direction, product, squared_norm))
    raise LimitError("Some walks never end.")


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)[:, None]
