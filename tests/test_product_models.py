"""Tests for saved classifiers, one-vs-one voting, hash-based nearest neighbours and trained word vectors."""

import shutil

import numpy as np
import pytest

from tests import plain_text
from tests.support import assert_rows, read_rows, runs
from tidewell.functions.strings import words
from tidewell.operators.learning.networks import NetworkSettings
from tidewell.operators.text.classifiers import classify_embeddings
from tidewell.operators.text.word_vectors import SkipGramSettings, train_word_vectors
from tidewell.runtime import create_local_dataframe

POINT_SCHEMA = "id bigint, label string, features array<double>"


@pytest.fixture(scope="module")
def catalog(data_dir, lists):
    """Map the ID of each product with non-null text to its label and cleaned tokens."""
    rows = [
        row
        for row in read_rows(f"{data_dir}/product_texts.parquet")
        if row["text"] is not None
    ]
    return {
        row["product_id"]: (row["label"], lists.product_words(row["text"]))
        for row in rows
    }


def fit_exact_svm(x, y):
    """Solve the SVM dual for C = 1 by sequential minimal optimisation; return the weights and the intercept."""
    kernel = x @ x.T
    dual_coef = np.zeros(len(y))
    residuals = y.astype(float)
    lower, upper = np.minimum(y, 0), np.maximum(y, 0)
    while True:
        i = np.where(dual_coef < upper - 1e-12, residuals, -np.inf).argmax()
        j = np.where(dual_coef > lower + 1e-12, residuals, np.inf).argmin()
        if residuals[i] - residuals[j] < 1e-5:
            return dual_coef @ x, (residuals[i] + residuals[j]) / 2
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        step = min(
            upper[i] - dual_coef[i],
            dual_coef[j] - lower[j],
            (residuals[i] - residuals[j]) / curvature,
        )
        dual_coef[[i, j]] += step, -step
        residuals -= step * (kernel[i] - kernel[j])


def check_neighbours_and_get_recall(rows, points, k=5):
    """Check neighbour lists and majority votes against brute force, and return recall@k, counting ties as hits."""
    labels = {key: label for key, label, *_ in rows}
    candidate_ids = sorted(key for key in labels if labels[key] is not None)
    matrix = np.array([points[key] for key in candidate_ids])
    hits = []
    assert len(rows) == len(labels) == len(points)
    for key, _, neighbours, prediction in rows:
        distances = dict(
            zip(candidate_ids, ((matrix - points[key]) ** 2).sum(axis=1).round(9))
        )
        distances.pop(key, None)
        assert len(set(neighbours)) == len(neighbours) == min(k, len(distances))
        assert neighbours == sorted(
            neighbours, key=lambda neighbour: (distances[neighbour], neighbour)
        )
        votes = sorted(labels[neighbour] for neighbour in neighbours)
        assert prediction == max(votes, key=votes.count, default=None)
        kth_distance = max(sorted(distances.values())[:k], default=0)
        hits += [distances[neighbour] <= kth_distance for neighbour in neighbours]
    return np.mean(hits)


def nearest_neighbour_accuracy(vectors, topics):
    """Return the fraction of words in ``topics`` whose nearest neighbour by cosine similarity has the same topic."""
    matrix = np.array([vectors[word] for word in topics])
    labels = np.array(list(topics.values()))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.mean(
        labels[(matrix @ matrix.T - 3 * np.eye(len(labels))).argmax(axis=1)] == labels
    )


def test_words_beyond_model_size_limit_use_mean_context_vector(spark):
    texts = ["a b a b c", "a a b b b b b b b b c", "d"] * 5 + ["rare a"]
    df = create_local_dataframe(spark, enumerate(texts), "id int, text string")
    vectors = train_word_vectors(
        df, "id", words("text"), SkipGramSettings(width=4, max_model_bytes=64)
    ).collect()
    a, b, c, d = (np.array(row.vector) for row in sorted(vectors))
    assert [(row.token, row.is_trained) for row in sorted(vectors)] == list(
        zip("abcd", [True, True, False, False])
    )
    assert c == pytest.approx((2 * a + 7 * b) / 9, abs=1e-6) and d == pytest.approx(
        (a + b) / 2, abs=1e-6
    )


def test_network_does_not_depend_on_arrow_batch_size(spark):
    points = np.random.default_rng(0).normal(size=(900, 4))
    rows = [
        (key, "train", "ab"[point[0] * point[1] > 0], point)
        for key, point in enumerate(points.tolist())
    ]
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    schema = "id bigint, split string, label string, embedding array<double>"
    baseline_df, small_batch_df = (
        classify_embeddings(
            create_local_dataframe(session, rows, schema),
            "id",
            NetworkSettings(passes=2),
        )
        for session in (spark, small_batch_session)
    )
    assert_rows(small_batch_df, baseline_df.collect(), tolerance=1e-12)
