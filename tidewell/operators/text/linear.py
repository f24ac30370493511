"""Linear classifiers on TF-IDF weights, returned as stages that score with a table of per-term coefficients."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.arrow import from_matrix
from tidewell.operators.convergence import warn_not_converged
from tidewell.operators.learning.examples import shuffled, task_count
from tidewell.operators.learning.sparse_svm import fit_linear_svms
from tidewell.operators.tables import MAX_LABELS, encode_labels
from tidewell.operators.text.stages import LabelChooser, LinearScorer, PairVoter
from tidewell.operators.text.tfidf import to_sparse_vector
from tidewell.runtime import collect_bounded
from tidewell.sources.models import Stage

TYPICAL_TERMS_PER_TEXT = 100
MAX_COEFFICIENTS = 1 << 24


@dataclass(frozen=True)
class SolverSettings:
    """Settings for minimising ``c * sum(loss) + 0.5 * ||w||^2``; intercepts are not regularised."""

    c: float = 1.0
    tolerance: float = 1e-4
    max_passes: int = 500


@dataclass(frozen=True)
class TfidfTrainingSet:
    """Cached training ``rows`` (label index and ``weights``), with the sorted ``labels`` and the vocabulary."""

    key: str
    rows: DataFrame
    n_rows: int
    labels: list[str]
    vocabulary: DataFrame
    width: int
    tasks: int

    def scorer(self, hyperplanes: np.ndarray) -> LinearScorer:
        """Build a scoring stage from fitted hyperplanes, each a row of coefficients followed by the intercept."""
        by_index = pa.table(
            {
                "index": np.arange(self.width),
                "value": from_matrix(hyperplanes[:, :-1].T),
            }
        )
        coefficients = self.vocabulary.join(
            self.rows.sparkSession.createDataFrame(by_index), "index"
        )
        return LinearScorer(
            self.key, hyperplanes[:, -1].tolist(), coefficients.select("term", "value")
        )

    def machines(self, label_signs: np.ndarray, solver: SolverSettings) -> LinearScorer:
        """Fit one SVM per row of ``label_signs``, which marks each label as +1, -1 or 0 (excluded)."""
        train_df = self.rows.select("label", "weights.index", "weights.weight").toDF(
            "label", "indices", "values"
        )
        return self.scorer(
            fit_linear_svms(
                train_df, self.tasks, self.width, label_signs, *astuple(solver)
            )
        )


@contextmanager
def term_examples(
    weighted: DataFrame, key: str, vocabulary: DataFrame
) -> Iterator[TfidfTrainingSet]:
    """Yield a training set built from ``label`` and ``weights``, cached until the context exits."""
    label_counts = dict(
        collect_bounded(weighted.groupBy("label").count(), MAX_LABELS, "labels")
    )
    labels = sorted(label_counts)
    n_rows = sum(label_counts.values())
    n_features = max(vocabulary.count(), 1)
    sparse_weights = F.expr("struct(weights.index as index, weights.weight as weight)")
    encoded_df = encode_labels(weighted, labels).select(
        key, "label_index", sparse_weights
    )
    n_tasks = task_count(n_rows, TYPICAL_TERMS_PER_TEXT)
    with shuffled(encoded_df.toDF("id", "label", "weights"), n_tasks) as cached_df:
        yield TfidfTrainingSet(
            key, cached_df, n_rows, labels, vocabulary, n_features, n_tasks
        )


def fit_multinomial(
    training_set: TfidfTrainingSet, solver: SolverSettings = SolverSettings()
) -> list[Stage]:
    """Fit a multinomial logistic regression."""
    hyperplanes = np.zeros((len(training_set.labels), training_set.width + 1))
    if len(training_set.labels) > 1:
        # MLlib regularises the mean loss rather than the sum, so scale by the row count.
        penalty = {
            "regParam": 1 / (solver.c * training_set.n_rows),
            "standardization": False,
        }
        estimator = LogisticRegression(
            family="multinomial",
            tol=solver.tolerance,
            maxIter=solver.max_passes,
            **penalty,
        )
        model = estimator.fit(
            training_set.rows.withColumn(
                "features", to_sparse_vector(training_set.width)
            )
        )
        if model.summary.totalIterations >= solver.max_passes:
            warn_not_converged("LogisticRegression", max_passes=solver.max_passes)
        hyperplanes = np.c_[
            model.coefficientMatrix.toArray(), model.interceptVector.toArray()
        ]
    return [
        training_set.scorer(hyperplanes),
        LabelChooser(training_set.labels, "margins"),
    ]


def fit_one_vs_rest(
    training_set: TfidfTrainingSet, solver: SolverSettings = SolverSettings()
) -> list[Stage]:
    """Fit one SVM per label on all rows; the stages predict the label with the largest margin."""
    return [
        training_set.machines(2 * np.eye(len(training_set.labels)) - 1, solver),
        LabelChooser(training_set.labels, "margins"),
    ]


def fit_one_vs_one(
    training_set: TfidfTrainingSet, solver: SolverSettings = SolverSettings()
) -> list[Stage]:
    """Fit one SVM per label pair on that pair's rows; the stages predict the label with the most ``votes``."""
    (first, second), one_hot = np.triu_indices(len(training_set.labels), 1), np.eye(
        len(training_set.labels), dtype=np.int8
    )
    if len(first) * training_set.width > MAX_COEFFICIENTS:
        raise ValueError(
            f"{len(first)} pairs of labels need over {MAX_COEFFICIENTS} coefficients."
        )
    scorer = training_set.machines(one_hot[first] - one_hot[second], solver)
    return [
        scorer,
        PairVoter(len(training_set.labels)),
        LabelChooser(training_set.labels, "votes"),
    ]
