from fractions import Fraction

import numpy as np
import pytest

from postlens.llm import queries
from postlens.llm.covariance import Centre, covariance
from postlens.llm.whitening import Whitening
from postlens.sources.tables import literal_table
from tests.llm.support import embeddings, read_table_rows, with_extra_columns

INTEGER_SCHEMA = "vec_id long, embedding array<long>"


def reference_whitening(
    vectors: np.ndarray, components: int
) -> tuple[np.ndarray, np.ndarray]:
    centred = vectors - vectors.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(vectors))
    top_indices = np.argsort(-variances)[:components]
    return (
        centred @ axes[:, top_indices] / np.sqrt(variances[top_indices]),
        variances[top_indices] / variances.sum(),
    )


def assert_equal_up_to_signs(
    actual: np.ndarray, expected: np.ndarray, tolerance: float
) -> None:
    assert (
        np.abs(actual * np.sign((actual * expected).sum(axis=0)) - expected).max()
        < tolerance
    )


@pytest.mark.parametrize(
    "offset, spread", [(0, 9), (2**62, 3), (-(2**40), 2**35), (0, 2**63 - 1)]
)
def test_covariance_matches_exact_arithmetic_at_any_magnitude(spark, offset, spread):
    data = (
        np.random.default_rng(0).integers(-spread, spread, (1100, 3)).astype(object)
        + offset
    ).tolist()
    vectors = literal_table(
        spark, "vector array<long>", [(vector,) for vector in data]
    ).repartition(3)

    centre = Centre.of(vectors)

    means = [Fraction(sum(values), len(data)) for values in zip(*data)]
    expected = [
        [
            float(sum((x[i] - means[i]) * (x[j] - means[j]) for x in data) / len(data))
            for j in range(3)
        ]
        for i in range(3)
    ]
    assert (centre.count, centre.sums.tolist()) == (
        len(data),
        [sum(values) for values in zip(*data)],
    )
    assert (
        covariance(vectors, centre).tolist()
        == covariance(vectors.coalesce(1), centre).tolist()
        == expected
    )


def test_whitens_correlated_float_vectors(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 50
    vectors = embeddings(spark, enumerate(data.tolist()))

    whitening = Whitening.fit(vectors, components=4)

    expected, explained = reference_whitening(data, 4)
    whitened = np.array(
        [row.whitened for row in whitening.apply(vectors).orderBy("vec_id").collect()]
    )
    assert_equal_up_to_signs(whitened, expected, 1e-6)
    assert whitening.explained == pytest.approx(explained)
    assert whitening.identity_error(vectors) < 1e-7
    assert whitening.identity_error(
        embeddings(spark, enumerate((2 * data).tolist()))
    ) == pytest.approx(3)


def test_handles_edge_case_rows_and_preserves_other_columns(spark):
    valid = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1.0]),
        (None, [-1.0, 0.0]),
        (3, [0.0, 1.0]),
        (4, [0.0, -1.0]),
    ]
    invalid = [
        (5, None),
        (6, [None, 1.0]),
        (7, [float("nan"), 0.0]),
        (8, [float("inf"), 0.0]),
        (9, [1e300, 0.0]),
    ]
    vectors = with_extra_columns(
        embeddings(spark, [*valid, (10, []), *invalid]), "vector", "fields", "whitened"
    )

    whitening = Whitening.fit(vectors, steps=1)
    result = whitening.apply(vectors).collect()

    x_scale, y_scale = 3.5**0.5 / 2**0.5, 3.5**0.5
    expected = [
        [x_scale, 0],
        [x_scale, 0],
        [-x_scale, 0],
        [-x_scale, 0],
        [0, y_scale],
        [0, -y_scale],
        [0, 0],
    ]
    assert np.array([row.whitened for row in result[:7]]) == pytest.approx(
        np.array(expected)
    )
    assert [row.deviation for row in result] == [49] * 6 + [0] + [None] * 5
    assert {row.whitened for row in result[7:]} == {None}
    assert {(row.vector, row.fields) for row in result} == {("vector", "fields")}


def test_whitens_tied_variances_and_drops_zero_variance_components(spark):
    corners = [(a, b, a + b, a - b, 7) for a in (-1, 1) for b in (-1, 1)]
    vectors = literal_table(spark, INTEGER_SCHEMA, enumerate(corners))

    whitening = Whitening.fit(vectors)

    assert whitening.explained == pytest.approx([0.5, 0.5])
    assert whitening.identity_error(vectors) < 1e-6


@pytest.mark.parametrize(
    "given", [[], [(1, None)], [(1, [])], [(1, [3, 4]), (2, [3, 4])]]
)
def test_zero_variance_input_yields_no_components(spark, given):
    vectors = literal_table(spark, INTEGER_SCHEMA, given)

    whitening = Whitening.fit(vectors)

    assert (whitening.explained.tolist(), whitening.identity_error(vectors)) == ([], 0)
    assert [row.whitened for row in whitening.apply(vectors).collect()] == [
        vector and [] for _, vector in given
    ]


@pytest.mark.parametrize(
    "given",
    [[], [[3, 4]], [[2**62 + a, b, a * b] for a in range(5) for b in range(-3, 1)]],
)
def test_reloaded_model_transforms_new_vectors_identically(spark, tmp_path, given):
    fitted = Whitening.fit(
        literal_table(spark, INTEGER_SCHEMA, enumerate(given)), components=2
    )
    new_vectors = literal_table(
        spark, INTEGER_SCHEMA, enumerate([[2**62 + 9, 1, 2], [5], None])
    )

    fitted.save(spark, str(tmp_path))
    loaded = Whitening.load(spark, str(tmp_path))

    assert loaded.apply(new_vectors).collect() == fitted.apply(new_vectors).collect()
    assert loaded.explained.tolist() == fitted.explained.tolist()


def test_deviation_is_exact_or_null_on_overflow(spark):
    vectors = literal_table(
        spark, INTEGER_SCHEMA, [(1, [0]), (2, [0]), (3, [2**31 + 1])]
    )

    result = Whitening.fit(vectors).apply(vectors).collect()

    assert [row.deviation for row in result] == [
        (2**31 + 1) ** 2,
        (2**31 + 1) ** 2,
        None,
    ]


def test_query_matches_reference_whitening(spark, tables):
    input_rows = sorted(
        read_table_rows(tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    quantized = (
        np.floor(64 * np.array([row["embedding"] for row in input_rows])).astype(
            np.int64
        )
        + 1_000_000
    )

    result = (
        queries.whitened_embeddings(spark, tables)
        .orderBy("vec_id", "component")
        .toArrow()
    )

    expected, explained = reference_whitening(quantized - 1_000_000, 32)
    actual = {
        name: result[name].to_numpy().reshape(len(quantized), 32)
        for name in result.column_names
    }
    assert_equal_up_to_signs(actual["whitened"], expected, 1e-9)
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(quantized)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(quantized) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert actual["explained"][-1] == pytest.approx(explained, rel=1e-10)
    assert actual["identity_error"].max() < 1e-7
