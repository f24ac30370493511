"""Train multiple linear support vector machines on the same sparse rows, sharing each pass over the table.

The hinge loss is smoothed (Chapelle, 2007), which shifts a margin by a small fraction of ``HINGE_SMOOTHING_WIDTH``
and lets L-BFGS converge in tens of passes. MLlib's solver takes hundreds of passes per model.
"""

from collections import deque
from collections.abc import Generator, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidewell.functions.arrow import list_lengths
from tidewell.operators.convergence import warn_not_converged
from tidewell.operators.learning.examples import (
    PARTIAL_SCHEMA,
    sum_partials,
    partial_batch,
)

HINGE_SMOOTHING_WIDTH = 0.1
LBFGS_HISTORY_SIZE = 10
# Armijo condition: accept a step if it achieves this fraction of the decrease predicted by the gradient.
SUFFICIENT_DECREASE = 1e-4
COEFFICIENTS_PER_PASS = 1 << 20

# Rows with the same label packed into binary arrays, which Spark passes to Python without per-element conversion.
PACK_SCHEMA = "label int, lengths binary, indices binary, values binary"
PACKED_TYPES = {"lengths": np.int32, "indices": np.int32, "values": np.float64}

Minimiser = Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion (Nocedal, 1980)."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _minimise(point: np.ndarray, tolerance: float) -> Minimiser:
    """Run L-BFGS as a generator that yields points to evaluate, so the caller can batch evaluations across models."""
    loss, gradient = yield point
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    recent_losses = deque([np.inf], LBFGS_HISTORY_SIZE)
    while min(gradient @ gradient / 2, recent_losses[0] - loss) > tolerance * max(
        loss, 1
    ):
        step = _lbfgs_direction(gradient, history)
        new_loss, new_gradient = yield point + step
        while new_loss > loss + SUFFICIENT_DECREASE * (slope := gradient @ step):
            step *= np.clip(-slope / (2 * (new_loss - loss - slope)), 0.05, 0.5)
            new_loss, new_gradient = yield point + step
        if step @ (new_gradient - gradient) > 1e-10 * (step @ step):
            history.append((step, new_gradient - gradient))
        recent_losses.append(loss)
        point = point + step
        loss = new_loss
        gradient = new_gradient
    return point


def _pack_sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in np.unique(labels := batch["label"].to_numpy()):
            rows = batch.filter(labels == label)
            arrays = {
                name: pc.list_flatten(rows[name]).to_numpy()
                for name in ("indices", "values")
            }
            arrays["lengths"] = list_lengths(rows["indices"])
            packed = {
                name: [arrays[name].astype(dtype).tobytes()]
                for name, dtype in PACKED_TYPES.items()
            }
            yield pa.record_batch({"label": pa.array([label], pa.int32()), **packed})


def _sum_losses(
    planes: np.ndarray, signs: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each hyperplane's gradient and loss over a partition, with the loss in the last column."""
    totals = np.zeros((len(planes), planes.shape[1] + 1))
    for batch in batches:
        for pack_index, label in enumerate(batch["label"].to_pylist()):
            arrays = (
                np.frombuffer(batch[name][pack_index].as_py(), dtype)
                for name, dtype in PACKED_TYPES.items()
            )
            lengths, indices, values = arrays
            row_ids = np.repeat(np.arange(len(lengths)), lengths)
            indices = indices.astype(np.intp)
            for model_id in np.flatnonzero(signs[:, label]):
                plane = planes[model_id]
                sign = signs[model_id, label]
                slack = 1 - sign * (
                    np.bincount(row_ids, values * plane.take(indices), len(lengths))
                    + plane[-1]
                )
                dloss = np.clip(slack / HINGE_SMOOTHING_WIDTH + 0.5, 0, 1)
                totals[model_id, :-2] -= sign * np.bincount(
                    indices, values * dloss.take(row_ids), len(plane) - 1
                )
                totals[model_id, -2:] += -sign * dloss.sum(), dloss @ (
                    slack + HINGE_SMOOTHING_WIDTH * (1 - dloss) / 2
                )
    yield partial_batch(totals)


def fit_linear_svms(
    rows: DataFrame,
    n_partitions: int,
    width: int,
    signs: np.ndarray,
    c: float,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    """Fit one hyperplane (intercept last) per row of ``signs``, which maps each label to 1, -1 or 0 (ignored).

    ``rows`` has ``n_partitions`` partitions and the columns ``label``, ``indices`` and ``values``. Each model minimises
    ``c`` times its summed loss plus half the squared norm of its weights.
    """
    packed_rows = rows.mapInArrow(_pack_sparse_rows, PACK_SCHEMA).persist()
    try:
        return _fit_packed(
            packed_rows, n_partitions, width, signs, c, tolerance, max_passes
        )
    finally:
        packed_rows.unpersist()


def _fit_packed(
    packed_rows: DataFrame,
    n_partitions: int,
    width: int,
    signs: np.ndarray,
    c: float,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    solvers = {
        model_id: _minimise(np.zeros(width + 1), tolerance)
        for model_id in range(len(signs))
    }
    planes = np.reshape([next(solver) for solver in solvers.values()], (-1, width + 1))
    is_weight = np.r_[np.ones(width), 0]
    n_passes = np.zeros(len(signs), int)
    while active_ids := list(solvers)[: max(COEFFICIENTS_PER_PASS // width, 1)]:
        partials = packed_rows.mapInArrow(
            partial(_sum_losses, planes[active_ids], signs[active_ids]), PARTIAL_SCHEMA
        )
        n_passes[active_ids] += 1
        for model_id, total in zip(
            active_ids,
            c * sum_partials(partials, n_partitions, (len(active_ids), width + 2)),
        ):
            weights = is_weight * planes[model_id]
            try:
                trial_point = solvers[model_id].send(
                    (total[-1] + weights @ weights / 2, total[:-1] + weights)
                )
            except StopIteration as stop:
                planes[model_id] = stop.value
                del solvers[model_id]
                continue
            if n_passes[model_id] < max_passes:
                planes[model_id] = trial_point
            else:
                warn_not_converged(
                    "L-BFGS for a support vector machine", max_passes=max_passes
                )
                del solvers[model_id]
    return planes
