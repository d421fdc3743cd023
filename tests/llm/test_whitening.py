from __future__ import annotations

import numpy as np
import pytest

from gridframe.llm.bidiagonal import truncated_svd
from gridframe.llm.whitening import fit_whitener, whiten
from tests.llm.corpus import collect_by_id, make_df, with_conflicting_columns
from tests.tables import INF, NAN


def make_matrix_with_spectrum(singular_values, n_rows, n_cols):
    rng = np.random.default_rng(len(singular_values))
    u, v = (
        np.linalg.qr(rng.standard_normal((size, len(singular_values))))[0]
        for size in (n_rows, n_cols)
    )
    return u * singular_values @ v.T


def compute_leading_directions(matrix, n_components):
    passes = []

    def compute_products(weights):
        passes.append(projection := matrix @ weights)
        return projection @ matrix, projection @ projection

    return *truncated_svd(
        compute_products, matrix.shape[1], np.square(matrix).sum(), n_components
    ), len(passes)


@pytest.mark.parametrize(
    ("values", "width"),
    [
        (np.linspace(1.1, 1, 64), 64),
        (np.linspace(1.1, 1, 60), 64),
        (0.5 ** np.arange(12), 40),
        (np.ones(30), 30),
        (np.repeat([3.0, 2, 1], 7), 50),
        (np.append([9.0, 9, 9], 0.8 ** np.arange(297)), 300),
        (np.array([2.0, 1]), 64),
        (np.array([1e-9]), 1),
    ],
    ids=[
        "flat",
        "dependent",
        "steep",
        "all-tied",
        "ties",
        "hidden-ties",
        "low-rank",
        "one-column",
    ],
)
def test_bidiagonalisation_recovers_singular_values_and_vectors(values, width):
    matrix = make_matrix_with_spectrum(values, 400, width)
    squared_values, vectors, _ = compute_leading_directions(matrix, 16)
    tolerance = 1e-12 * values[0] ** 2
    assert squared_values == pytest.approx(values[:16] ** 2, rel=0, abs=tolerance)
    assert np.abs(vectors @ vectors.T - np.eye(len(squared_values))).max() < 1e-13
    assert (
        np.abs(vectors @ matrix.T @ matrix - squared_values[:, None] * vectors).max()
        < tolerance
    )


def test_decaying_spectrum_converges_in_far_fewer_passes_than_dimensions():
    assert (
        compute_leading_directions(
            make_matrix_with_spectrum(1 / np.arange(1, 769), 900, 768), 16
        )[2]
        < 90
    )


def embeddings(spark, vectors, element_type="double"):
    return make_df(
        spark, f"vec_id bigint, embedding array<{element_type}>", enumerate(vectors)
    )


@pytest.mark.parametrize(("kind", "offset"), [("float", 0), ("bigint", 10**9)])
def test_whitening_matches_eigendecomposition_of_distinct_vectors(spark, kind, offset):
    rng = np.random.default_rng(1)
    distinct = (
        np.unique(
            np.rint(rng.standard_normal((300, 6)) @ rng.uniform(-9, 9, (6, 6))), axis=0
        )
        + offset
    )
    vectors = np.vstack([distinct, [distinct[0]] * 500])
    df = embeddings(spark, vectors.astype(int).tolist(), kind)
    model = fit_whitener(df, 4)

    eigenvalues, eigenvectors = (
        part[..., :-5:-1]
        for part in np.linalg.eigh(np.cov((distinct - offset).T, bias=True))
    )
    signs = np.sign(np.diag(model.components @ eigenvectors))
    expected = (
        (vectors - offset - (distinct - offset).mean(axis=0))
        @ eigenvectors
        * signs
        / np.sqrt(eigenvalues)
    )
    actual = collect_by_id(whiten(df, model), "vec_id")
    assert np.array(
        [actual[n]["whitened"] for n in range(len(vectors))]
    ) == pytest.approx(expected, abs=1e-7)
    assert (
        model.count == len(distinct)
        and model.sums.tolist() == distinct.sum(axis=0).tolist()
    )
    assert model.explained == pytest.approx(
        eigenvalues / (distinct - offset).var(axis=0).sum(), rel=1e-12
    )
    assert (
        model.identity_error < 1e-12
        and (model.components.max(axis=1) > -model.components.min(axis=1)).all()
    )


def test_skips_invalid_vectors_and_preserves_extra_columns(spark):
    valid = [[1, 0, 7], [-1, 0, 7], [0, 1, 7], [0, -1, 7], [-0.0, -1, 7]]
    invalid = [
        None,
        [],
        [1, None, 7],
        [NAN, 0, 7],
        [0, INF, 7],
        [1e300, 0, 7],
        [1, 2],
        [0.5] * 20_000,
    ]
    df = with_conflicting_columns(
        embeddings(spark, valid + invalid), "whitened vector _fields meta.source"
    )
    model = fit_whitener(df)
    assert model.count == 4 and model.explained == pytest.approx([0.5, 0.5])
    actual = collect_by_id(whiten(df, model), "vec_id")
    assert [
        np.square(actual[n]["whitened"]).sum() for n in range(len(valid))
    ] == pytest.approx([2] * len(valid))
    assert [actual[n]["whitened"] for n in range(len(valid), len(actual))] == [
        None
    ] * len(invalid)
    assert {
        row[name]
        for row in actual.values()
        for name in ("vector", "_fields", "meta.source")
    } == {"extra"}


@pytest.mark.parametrize(
    ("vectors", "expected"), [([], []), ([None], [None]), ([[1, 2]] * 2, [[], []])]
)
def test_zero_variance_yields_no_components(spark, vectors, expected):
    df = embeddings(spark, vectors)
    model = fit_whitener(df)
    assert len(model.deviations) == len(model.explained) == model.identity_error == 0
    assert [row.whitened for row in whiten(df, model).collect()] == expected
