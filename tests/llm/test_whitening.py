import math

import numpy as np
import pytest

from tests.llm.samples import table
from tests.support import assert_columns, assert_rows, get_physical_plan, read_rows
from tidewell.llm import jobs, whitening
from tidewell.llm.eigen import leading_eigenpairs, tridiagonalise
from tidewell.llm.whitening import Whitening

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
    [0.0] * 5_000,
]


def make_matrix_with_spectrum(eigenvalues, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def make_wilkinson_matrix(n):
    return (
        np.diag(np.abs(np.arange(n) - n // 2) + 2.0) + np.eye(n, k=1) + np.eye(n, k=-1)
    )


MATRICES = {
    "one entry": np.array([[3.0]]),
    "two rows": np.array([[2.0, 1.0], [1.0, 2.0]]),
    "identity": np.eye(40),
    "diagonal with repeats": np.diag([1.0, 5, 5, 2, 5, 1]),
    "equal blocks": np.kron(np.eye(6), make_matrix_with_spectrum([1, 2, 3, 4])),
    "close pairs": make_wilkinson_matrix(41),
    "equal values": make_matrix_with_spectrum([7.0] * 30 + [2.0] * 30),
    "tight cluster": make_matrix_with_spectrum(1 + 1e-13 * np.arange(50)),
    "loose cluster": make_matrix_with_spectrum(1 + 1e-7 * np.arange(50)),
    "graded": make_matrix_with_spectrum(10.0 ** -np.arange(10)),
    "huge": 1e200 * make_matrix_with_spectrum(np.arange(1, 9)),
    "wide": np.cov(np.random.default_rng(1).normal(size=(200, 900))),
}


@pytest.mark.parametrize("matrix", MATRICES.values(), ids=MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(matrix):
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 45)
    expected = np.linalg.eigvalsh(matrix)[::-1][:45]
    assert np.abs(eigenvalues - expected).max() <= 1e-13 * expected[0]
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        <= 1e-12 * expected[0]
    )
    assert (
        np.abs(eigenvectors @ eigenvectors.T - np.eye(len(eigenvalues))).max() <= 1e-12
    )


def test_sturm_count_handles_zero_pivot():
    tridiagonal, _ = tridiagonalise(make_matrix_with_spectrum([1, 2, 2, 6, 9]))
    assert tridiagonal.count_below(np.array([0, 1.5, 3, 7, 10])).tolist() == [
        0,
        1,
        3,
        4,
        5,
    ]
    assert tridiagonalise(MATRICES["two rows"])[0].count_below(
        np.array([2.0])
    ).tolist() == [1]


def test_moments_are_numerically_stable_with_large_offset_and_deep_merge_tree(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "MAX_FAN_IN", 2)
    points = np.random.default_rng(0).integers(-20, 20, (300, 5)) @ np.triu(
        np.ones((5, 5))
    )
    points[:100] = points[0]
    df = table(spark, enumerate((points + 1e9).tolist()), VECTOR_SCHEMA).repartition(9)
    moments = whitening.compute_moments(df, "embedding", 5)
    assert moments.n == 300 and np.allclose(
        moments.covariance, np.cov(points.T, bias=True), rtol=1e-7
    )


def test_invalid_vectors_map_to_null_and_zero_variance_components_are_dropped(spark):
    coplanar_vectors = [[a, b, a + b] for a in (0.0, 1.0, 3.0) for b in (0.0, 2.0, 2.0)]
    df = table(
        spark,
        [(None, vector) for vector in coplanar_vectors + INVALID_VECTORS],
        VECTOR_SCHEMA,
        ["whitened", "n", "task", "width"],
    )
    model = Whitening.fit(df, "embedding", 3)
    result = model.transform(df, "embedding")
    whitened = np.array(
        [row.whitened for row in result.collect() if row.whitened is not None]
    )
    assert result.columns == df.columns and result.count() == len(
        coplanar_vectors + INVALID_VECTORS
    )
    assert (model.n, whitened.shape) == (9, (9, 2)) and sum(
        model.explained
    ) == pytest.approx(1)
    assert (
        np.allclose(whitened.T @ whitened / 9, np.eye(2))
        and model.identity_error(df, "embedding") < 1e-12
    )
    assert model.identity_error(df.where("get(embedding, 0) < 2"), "embedding") > 0.1


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.1, 0.7]], [[0.1, 0.7]] * 7])
def test_tables_without_variance_have_no_components(spark, tmp_path, vectors):
    df = table(spark, enumerate(vectors), "vec_id bigint, embedding array<float>")
    model = Whitening.fit(df, "embedding", 2)
    assert model.explained == [] and not any(
        row.whitened for row in model.transform(df, "embedding").collect()
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_fit_rejects_vectors_too_wide_to_broadcast(spark):
    with pytest.raises(ValueError, match="at most 4096"):
        Whitening.fit(table(spark, [(1, [0.0] * 5_000)], VECTOR_SCHEMA), "embedding", 2)


@pytest.mark.parametrize("spoilt", [False, True])
def test_whitened_embeddings_job_matches_numpy(spark, given_dir, tmp_path, spoilt):
    rows = sorted(
        (row["vec_id"], row["embedding"])
        for row in read_rows(f"{given_dir}/embeddings.parquet")
    )
    if spoilt:
        rows = [
            (-3, None),
            (-2, [None, *rows[0][1][1:]]),
            (-1, [math.inf, *rows[0][1][1:]]),
            *rows,
        ]
        table(spark, rows, "vec_id bigint, embedding array<float>").write.parquet(
            f"{tmp_path}/embeddings.parquet"
        )
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in rows
        if vector and np.isfinite(np.array(vector, float)).all()
    }
    x = (
        np.floor(64 * np.array(list(valid_vectors.values()))).astype(np.int64)
        + 1_000_000
    )
    n, centred = len(x), x - x.mean(axis=0)
    eigenvalues, eigenvectors = (
        array[..., ::-1][..., :32] for array in np.linalg.eigh(centred.T @ centred / n)
    )

    result = jobs.whitened_embeddings(spark, str(tmp_path) if spoilt else given_dir)
    metrics_schema = "whitened double, explained double, identity_error double"
    assert_columns(
        result, f"vec_id long, component int, n long, deviation long, {metrics_schema}"
    )
    assert "Exchange" not in get_physical_plan(result)
    actual = result.toPandas().sort_values(["vec_id", "component"])
    actual = {name: column.to_numpy().reshape(n, 32) for name, column in actual.items()}
    expected = centred @ eigenvectors / np.sqrt(eigenvalues)
    assert (
        actual["vec_id"][:, 0].tolist() == list(valid_vectors)
        and (actual["component"] == np.arange(1, 33)).all()
    )
    assert (actual["n"] == n).all() and (
        actual["deviation"].T == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert np.allclose(
        actual["whitened"] * np.sign((actual["whitened"] * expected).sum(axis=0)),
        expected,
        atol=1e-8,
    )
    assert np.allclose(
        actual["explained"], eigenvalues / centred.var(axis=0).sum(), rtol=1e-10
    )
    assert 0 < actual["identity_error"].max() < 1e-10


@pytest.mark.parametrize("n_rows", [0, 1, 50])
def test_save_load_round_trip_preserves_projection(spark, tmp_path, n_rows):
    vectors = np.random.default_rng(0).normal(size=(60, 3)).tolist()
    fitted = Whitening.fit(
        table(spark, enumerate(vectors[:n_rows]), VECTOR_SCHEMA), "embedding", 2
    )
    fitted.save(spark, str(tmp_path / "model"))
    loaded = Whitening.load(spark.newSession(), str(tmp_path / "model"))
    holdout_df = table(spark, enumerate(vectors[50:] + INVALID_VECTORS), VECTOR_SCHEMA)
    assert (loaded.n, loaded.explained) == (n_rows, fitted.explained)
    projected = [
        model.transform(holdout_df, "embedding").drop("embedding")
        for model in (loaded, fitted)
    ]
    assert_rows(projected[0], projected[1].collect(), tolerance=0)
