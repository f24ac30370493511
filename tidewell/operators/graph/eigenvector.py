"""Weighted eigenvector centrality by power iteration on the memberships.

Iterates are represented as linear combinations of a few basis vectors, stored as columns ``x0``, ``x1``, ... This
lets one job run several steps, and derives hundreds of slowly converging final steps from a dozen graph passes.
"""

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.graph.memberships import MessagePasser
from tidewell.operators.joins import SaltedTable
from tidewell.runtime import drop_materialized, materialize

STEPS_PER_JOB = 8
DIRECT_STEPS = 16
MAX_BASIS = 30
MAX_DRIFT = 1e-10


class Iterates(NamedTuple):
    """Consecutive iterates, starting with ``x0``: each is a row of ``coordinates`` over the columns of ``basis``."""

    basis: DataFrame
    coordinates: np.ndarray


def _linear_combination_expr(coordinates: np.ndarray) -> str:
    return " + ".join(
        f"{float(coefficient)}D * x{index}"
        for index, coefficient in enumerate(coordinates)
    )


def _append_matvec(
    message_passer: MessagePasser, vectors: DataFrame, last_index: int
) -> DataFrame:
    """Append the product of A + I and column ``x<last_index>`` as the next column."""
    return message_passer.step(
        vectors, "sum", f"weight * x{last_index}"
    ).withColumnRenamed("heard", f"x{last_index + 1}")


def _direct_steps(
    message_passer: MessagePasser, start: DataFrame, n_steps: int
) -> Iterates:
    """Run ``n_steps`` power iterations in one job. Scaling commutes with each step, so normalisation is deferred."""
    for step in range(n_steps):
        start = _append_matvec(message_passer, start, step)
    basis = materialize(start)
    squared_norms = basis.selectExpr(
        *(f"sum(x{step} * x{step})" for step in range(1, n_steps + 1))
    ).first()
    return Iterates(basis, np.diag(np.r_[1, 1 / np.sqrt(squared_norms)]))


def _iterate_in_basis(
    hessenberg: np.ndarray, gram: np.ndarray, max_steps: int, settled: float
) -> tuple[np.ndarray, bool]:
    """Run power iteration in the Krylov basis using ``hessenberg``, whose last row is the residual outside the basis.

    Stops before the accumulated residual exceeds ``MAX_DRIFT``. Returns the iterates and whether the iteration
    finished first, by converging or reaching ``max_steps``.
    """
    iterates, drift = [np.eye(len(gram))[0]], 0.0
    while len(iterates) <= max_steps:
        *projection, residual = hessenberg @ iterates[-1]
        norm = np.sqrt(projection @ gram @ projection)
        drift += abs(residual) / norm
        if drift > MAX_DRIFT:
            return np.array(iterates), False
        iterates.append(projection / norm)
        delta = iterates[-1] - iterates[-2]
        if delta @ gram @ delta < settled**2:
            break
    return np.array(iterates), True


def _krylov_steps(
    message_passer: MessagePasser, start: DataFrame, max_steps: int, settled: float
) -> Iterates:
    """Grow a Krylov basis by Arnoldi iteration until it spans all iterates up to an L2 change below ``settled``."""
    hessenberg = np.zeros((MAX_BASIS + 1, MAX_BASIS))
    gram = np.zeros((MAX_BASIS, MAX_BASIS))
    basis = materialized = start
    for size in range(1, MAX_BASIS + 1):
        previous = materialized
        materialized = materialize(_append_matvec(message_passer, basis, size - 1))
        drop_materialized(previous)
        dot_products = [
            f"sum(x{column} * x{index})"
            for column in (size - 1, size)
            for index in range(size)
        ]
        last_vector_dots, matvec_dots = np.reshape(
            materialized.selectExpr(*dot_products).first(), (2, size)
        )
        gram[size - 1, :size] = gram[:size, size - 1] = last_vector_dots

        projection = np.linalg.solve(gram[:size, :size], matvec_dots)
        residual = F.expr(_linear_combination_expr(np.r_[-projection, 1]))
        residual_norm = materialized.select(F.sqrt(F.sum(residual**2))).first()[0]
        hessenberg[: size + 1, size - 1] = *projection, residual_norm
        coordinates, finished = _iterate_in_basis(
            hessenberg[: size + 1, :size], gram[:size, :size], max_steps, settled
        )
        if finished:
            break
        basis = materialized.withColumn(f"x{size}", residual / residual_norm)
    return Iterates(materialized, coordinates)


def _compute_l1_changes(iterates: Iterates) -> list[float]:
    """Return the L1 distance between each pair of consecutive iterates."""
    deltas = np.diff(iterates.coordinates, axis=0)
    steps = F.posexplode(
        F.from_json(F.lit(json.dumps(deltas.tolist())), "array<array<double>>")
    ).alias("step", "move")
    change = " + ".join(f"move[{index}] * x{index}" for index in range(deltas.shape[1]))
    totals = (
        iterates.basis.select("*", steps)
        .groupBy("step")
        .agg(F.expr(f"sum(abs({change}))"))
    )
    return [total for _, total in sorted(totals.collect())]


def eigenvector_centrality(
    members: SaltedTable, max_steps: int = 1000, tolerance: float = 1e-6
) -> DataFrame:
    """Run power iteration on A + I from a uniform start until the unit vector's L1 change is below ``n * tolerance``."""
    message_passer = MessagePasser(members)
    n = message_passer.nodes.count()
    state = message_passer.nodes.withColumn("x0", F.lit(1 / max(n, 1)))
    total_steps = 0
    converged = n == 0
    while not converged and total_steps < max_steps:
        if total_steps < DIRECT_STEPS:
            iterates = _direct_steps(
                message_passer, state, min(STEPS_PER_JOB, max_steps - total_steps)
            )
        else:
            iterates = _krylov_steps(
                message_passer,
                state,
                max_steps - total_steps,
                settled=np.sqrt(n) * tolerance,
            )
        within_tolerance = [
            change < n * tolerance for change in _compute_l1_changes(iterates)
        ]
        converged = any(within_tolerance)
        n_steps = (
            within_tolerance.index(True) + 1
            if any(within_tolerance)
            else len(within_tolerance)
        )
        state = iterates.basis.selectExpr(
            "id", f"{_linear_combination_expr(iterates.coordinates[n_steps])} as x0"
        )
        total_steps += n_steps
    convergence_columns = {
        "n_rounds": F.lit(total_steps),
        "converged": F.lit(converged),
    }
    return state.selectExpr("id", "greatest(x0, 0D) as centrality").withColumns(
        convergence_columns
    )
