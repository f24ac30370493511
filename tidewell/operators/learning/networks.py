"""Feed-forward networks with ReLU or tanh units, dropout and Adam, which MLlib's perceptron lacks.

Training uses federated averaging (McMahan et al., 2017): in each pass, every task trains a local copy on mini-batches
from its partition, and the copies are averaged. Only weights are transferred, once per pass.
"""

import math
from collections import ChainMap, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext

from tidewell.operators.learning.examples import ExampleBlock, Examples
from tidewell.runtime import map_concurrently

# Adam's decay rates, beta1 and beta2 (Kingma and Ba, 2015).
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999
# The weights and moments of a dead unit decay into subnormal floats, which make arithmetic many times slower.
# Flush them to zero every few steps once they are too small to have any effect.
FLUSH_STEPS = 32
LEAST_WEIGHT = 1e-12
LEAST_MEAN = 1e-18
LEAST_SQUARE = 1e-32
# Maximum number of rows whose hidden activations are held in memory at once.
SCORING_BATCH_ROWS = 1_000


class Activation(NamedTuple):
    """An activation function and its derivative in terms of the output, which is zero for inactive or dropped units."""

    apply: Callable[[np.ndarray], np.ndarray]
    slope: Callable[[np.ndarray], np.ndarray]


ACTIVATIONS = {
    "relu": Activation(lambda x: np.maximum(x, 0), lambda y: y > 0),
    "tanh": Activation(np.tanh, lambda y: (1 - y * y) * (y != 0)),
}


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and hyperparameters; training runs for ``passes * epochs_per_pass`` epochs.

    ``weight_decay`` shrinks all weights at each step. ``l2`` times half the squared weights, excluding biases,
    is added to the summed loss of each mini-batch. A tuple of ``l2`` values trains a stack of networks on the same
    mini-batches, with one row of weights per value.
    """

    hidden: tuple[int, ...] = (100,)
    dropout: float = 0.0
    passes: int = 4
    epochs_per_pass: int = 10
    batch_size: int = 64
    learning_rate: float = 0.005
    weight_decay: float = 0.01
    class_weights: tuple[float, ...] | None = None
    seed: int = 0
    activation: str = "relu"
    l2: float | tuple[float, ...] = 0.0


def _unflatten_layers(flat: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """View a flat weight vector, or a stack of them, as one matrix per layer with the bias in the last row."""
    offsets = accumulate(
        ((n_in + 1) * n_out for n_in, n_out in pairwise(sizes)), initial=0
    )
    return [
        flat[..., a:b].reshape(*flat.shape[:-1], -1, n_out)
        for (a, b), n_out in zip(pairwise(offsets), sizes[1:])
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _forward(
    layers: list[np.ndarray],
    activation: str,
    inputs: np.ndarray,
    dropout: float,
    rng: np.random.Generator | None,
) -> list[np.ndarray]:
    activations = [inputs]
    for layer in layers:
        scores = activations[-1] @ layer[..., :-1, :]
        scores += layer[..., -1:, :]
        if len(activations) < len(layers):
            activations.append(ACTIVATIONS[activation].apply(scores))
            if dropout:
                activations[-1] *= (
                    rng.random(scores.shape[-2:], np.float32) >= dropout
                ) / np.float32(1 - dropout)
    return [*activations, _softmax(scores)]


@dataclass(frozen=True)
class FeedForward:
    """A feed-forward network over standardised features; calling it returns class probabilities."""

    sizes: tuple[int, ...]
    weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    activation: str = "relu"

    @property
    def layers(self) -> list[np.ndarray]:
        """One weight matrix per layer with the bias in the last row; standardisation is folded into the first."""
        first, *rest = _unflatten_layers(self.weights, self.sizes)
        scaled = first[:-1] / self.spread[:, None]
        return [np.vstack([scaled, first[-1] - self.centre @ scaled]), *rest]

    def activations(
        self,
        inputs: np.ndarray,
        dropout: float = 0.0,
        rng: np.random.Generator | None = None,
    ) -> list:
        """Return the standardised ``inputs``, the hidden activations and the class probabilities."""
        return _forward(
            _unflatten_layers(self.weights, self.sizes),
            self.activation,
            inputs,
            dropout,
            rng,
        )

    def after_first_layer(self, scores: np.ndarray) -> np.ndarray:
        """Compute class probabilities from the first layer's pre-activation ``scores``."""
        for layer in _unflatten_layers(self.weights, self.sizes)[1:]:
            scores = ACTIVATIONS[self.activation].apply(scores) @ layer[:-1] + layer[-1]
        return _softmax(scores)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        batches = np.array_split(features, len(features) // SCORING_BATCH_ROWS + 1)
        return np.concatenate(
            [
                self.activations((batch - self.centre) / self.spread)[-1]
                for batch in batches
            ]
        )


class _LocalTrainer:
    """Trains a task-local copy of a network with Adam."""

    def __init__(
        self, network: FeedForward, settings: NetworkSettings, rng: np.random.Generator
    ):
        self.network = replace(network, weights=network.weights.copy())
        self.settings = settings
        self.random = rng
        self.gradient, self.mean, self.square, self.spare = (
            np.zeros_like(self.network.weights) for _ in range(4)
        )
        self.layers, self.slopes = (
            _unflatten_layers(flat, network.sizes)
            for flat in (self.network.weights, self.gradient)
        )
        self.l2 = np.asarray(settings.l2)[..., None, None]
        self.is_penalised = bool(np.any(settings.l2))
        self.steps = self.rows = 0

    def train(self, blocks: Iterable[tuple[np.ndarray, np.ndarray]]) -> None:
        """Train on blocks of features and labels, holding only one float32 copy of the features in memory."""
        buffer = bytearray()
        label_arrays = [np.empty(0, int)]
        for features, labels in blocks:
            buffer += (
                ((features - self.network.centre) / self.network.spread)
                .astype(np.float32)
                .tobytes()
            )
            label_arrays.append(labels.copy())
        inputs = np.frombuffer(buffer, np.float32).reshape(-1, self.network.sizes[0])
        labels = np.concatenate(label_arrays)
        self.rows += len(labels)
        for _ in range(self.settings.epochs_per_pass if len(labels) else 0):
            order = self.random.permutation(len(labels))
            for batch_indices in np.array_split(
                order, math.ceil(len(labels) / self.settings.batch_size)
            ):
                self._backpropagate(inputs[batch_indices], labels[batch_indices])
                self._step()

    def _backpropagate(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        *activations, error = _forward(
            self.layers,
            self.network.activation,
            inputs,
            self.settings.dropout,
            self.random,
        )
        error -= labels[:, None] == np.arange(error.shape[-1])
        error /= len(labels)
        if self.settings.class_weights:
            error *= np.float32(self.settings.class_weights)[labels, None]
        activation = ACTIVATIONS[self.network.activation]
        keep_prob = 1 - self.settings.dropout
        l2 = (self.l2 / len(labels)).astype(self.gradient.dtype)
        for depth in reversed(range(len(self.layers))):
            weights = self.layers[depth][..., :-1, :]
            gradients = self.slopes[depth][..., :-1, :]
            np.matmul(activations[depth].mT, error, out=gradients)
            np.add.reduce(error, axis=-2, out=self.slopes[depth][..., -1, :])
            if self.is_penalised:
                gradients += l2 * weights
            if depth and self.settings.dropout:
                error = (
                    error
                    @ weights.mT
                    * activation.slope(activations[depth] * keep_prob)
                    / keep_prob
                )
            elif depth:
                error = error @ weights.mT
                error *= activation.slope(activations[depth])

    def _step(self) -> None:
        """Apply one Adam update in place, overwriting the gradient to avoid weight-sized allocations."""
        self.steps += 1
        weights = self.network.weights
        lr = self.settings.learning_rate
        scratch = self.spare
        self.mean += np.multiply(
            np.subtract(self.gradient, self.mean, scratch), 1 - MEAN_DECAY, scratch
        )
        squared_grad = np.square(self.gradient, self.gradient)
        self.square += np.multiply(
            np.subtract(squared_grad, self.square, scratch), 1 - SQUARE_DECAY, scratch
        )
        bias_correction = math.sqrt(1 - SQUARE_DECAY**self.steps) / (
            1 - MEAN_DECAY**self.steps
        )
        if self.settings.weight_decay:
            weights *= 1 - lr * self.settings.weight_decay
        denominator = np.add(np.sqrt(self.square, squared_grad), 1e-8, squared_grad)
        weights -= np.divide(
            np.multiply(self.mean, lr * bias_correction, scratch), denominator, scratch
        )
        if self.steps % FLUSH_STEPS == 0:
            for values, threshold in [
                (weights, LEAST_WEIGHT),
                (self.mean, LEAST_MEAN),
                (self.square, LEAST_SQUARE),
            ]:
                values *= np.abs(values, scratch) >= threshold


def _train_task(
    blocks: Iterator[ExampleBlock],
    networks: dict[int, FeedForward],
    settings: NetworkSettings,
) -> np.ndarray:
    """Train each run's network on one partition; return, per run, the row count and the weights scaled by it."""
    seed = [settings.seed, TaskContext.get().partitionId()]
    trainers = {
        run: _LocalTrainer(network, settings, np.random.default_rng(seed))
        for run, network in networks.items()
    }
    # An epoch covers the whole partition, which ``task_count`` keeps small enough to fit in memory.
    partition = list(blocks) if len(trainers) > 1 else blocks
    for run, trainer in trainers.items():
        trainer.train(block.training(run) for block in partition)
    return np.array(
        [
            trainer.rows * np.r_[1.0, trainer.network.weights.ravel()]
            for trainer in trainers.values()
        ]
    )


def train_by_passes(
    examples: Examples,
    settings: NetworkSettings,
    n_classes: int = 2,
    feature_scales: np.ndarray | float = 1.0,
) -> Iterator[dict[int, FeedForward]]:
    """Yield each run's network after every pass, decaying the learning rate. Labels are zero-based class indices.

    ``feature_scales`` multiplies the standardised features, so those with a smaller scale influence the network more
    slowly. It may have one row per run.
    """
    sizes = (examples.width, *settings.hidden, n_classes)
    rng = np.random.default_rng(settings.seed)
    init_weights = np.concatenate(
        [rng.normal(0, a**-0.5, (a + 1) * b) for a, b in pairwise(sizes)],
        dtype=np.float32,
    )
    init_weights = np.tile(init_weights, (*np.shape(settings.l2), 1))
    make_network = partial(
        FeedForward, sizes, init_weights, activation=settings.activation
    )
    scales_by_run = np.broadcast_to(
        feature_scales, (len(examples.runs), examples.width)
    )
    networks = {
        run: make_network(
            means, np.sqrt(np.where(variances > 1e-12, variances, 1)) / scales
        )
        for run, scales, means, variances in zip(
            examples.runs, scales_by_run, *examples.feature_moments()
        )
    }
    for pass_index in range(settings.passes if networks else 0):
        lr = settings.learning_rate * (1 - pass_index / settings.passes)
        pass_settings = replace(
            settings, learning_rate=lr, seed=settings.seed + pass_index
        )
        train = partial(_train_task, networks=networks, settings=pass_settings)
        for run, total in zip(
            examples.runs,
            examples.sum_over_tasks((len(networks), 1 + init_weights.size), train),
        ):
            mean_weights = np.float32(total[1:] / max(total[0], 1))
            networks[run] = replace(
                networks[run], weights=mean_weights.reshape(init_weights.shape)
            )
        yield dict(networks)


def fit_network(
    examples: Examples,
    settings: NetworkSettings = NetworkSettings(),
    n_classes: int = 2,
) -> dict[int, FeedForward]:
    """Fit a network for every run."""
    return [{}, *train_by_passes(examples, settings, n_classes)][-1]


def fit_network_grid(
    examples: Examples, grid: Sequence[NetworkSettings]
) -> list[dict[int, FeedForward]]:
    """Fit a binary classifier per grid entry and run; entries that differ only in ``l2`` are trained as one stack."""
    groups = defaultdict(list)
    for settings in grid:
        groups[replace(settings, l2=0.0)].append(settings)

    def fit_stack(
        group: list[NetworkSettings],
    ) -> dict[NetworkSettings, dict[int, FeedForward]]:
        fitted = fit_network(
            examples, replace(group[0], l2=tuple(settings.l2 for settings in group))
        )
        return {
            settings: {
                run: replace(stack, weights=stack.weights[index])
                for run, stack in fitted.items()
            }
            for index, settings in enumerate(group)
        }

    networks = ChainMap(
        *map_concurrently(examples.rows.sparkSession, fit_stack, groups.values())
    )
    return [networks[settings] for settings in grid]


class FitMetrics(NamedTuple):
    """Row count, mean cross-entropy loss and accuracy of a network on one data split."""

    n_rows: int
    loss: float | None
    accuracy: float | None


def evaluate_networks(
    examples: Examples,
    networks: Sequence[FeedForward],
    class_weights: Sequence[float] | None = None,
) -> list[tuple[FitMetrics, FitMetrics]]:
    """Compute training and holdout metrics for the networks of a single run in one pass."""

    def sum_metrics(blocks: Iterator[ExampleBlock]) -> np.ndarray:
        totals = np.zeros((len(networks), 2, 3))
        for features, labels, folds in blocks:
            weights = np.asarray(class_weights)[labels] if class_weights else 1.0
            for total, network in zip(totals, networks):
                p = network(features)
                losses = -weights * np.log(
                    np.maximum(p[np.arange(len(labels)), labels], 1e-15)
                )
                np.add.at(
                    total,
                    (folds == 0).astype(int),
                    np.c_[np.ones(len(p)), losses, p.argmax(axis=1) == labels],
                )
        return totals

    return [
        tuple(
            (
                FitMetrics(round(n), loss / n, correct / n)
                if n
                else FitMetrics(0, None, None)
            )
            for n, loss, correct in splits
        )
        for splits in examples.sum_over_tasks(
            (len(networks), 2, 3), sum_metrics
        ).tolist()
    ]
