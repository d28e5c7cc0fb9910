import tempfile

import numpy as np
import pytest

from feedlens.operators import neighbours


def _check(spark, x, n, **options):
    df = spark.createDataFrame([(i + 100, v.tolist()) for i, v in enumerate(x)], "user_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, n, tempfile.mkdtemp(prefix="near-"), **options).toPandas()
    far = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    np.fill_diagonal(far, np.inf)
    each = max(0, min(n, len(x) - 1))
    assert len(got) == len(x) * each and not got.duplicated(["user_id", "neighbour_id"]).any()
    assert (got.user_id != got.neighbour_id).all()
    a, b = got.user_id.to_numpy() - 100, got.neighbour_id.to_numpy() - 100
    assert np.allclose(got.distance, far[a, b])
    for _, rows in got.sort_values("rank").groupby("user_id"):
        assert rows["rank"].tolist() == list(range(1, each + 1)) and rows.distance.is_monotonic_increasing
    return not each or (got.distance <= np.sort(far, axis=1)[a, each - 1] + 1e-9).mean()


def test_neighbours_equal_a_comparison_of_all_pairs(spark):
    assert _check(spark, np.random.default_rng(1).normal(size=(60, 4)), 5) == 1


def test_many_small_cells_find_nearly_all(spark, monkeypatch):
    # Clustered points in cells of about 20, with blocks smaller than the cells.
    monkeypatch.setattr(neighbours, "BLOCK", 16)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(12, 8))[rng.integers(0, 12, 800)] * 2 + rng.normal(size=(800, 8)) * 0.5
    assert _check(spark, x, 10, cell_size=20) >= 0.95


def test_copies_are_neighbours_at_no_distance(spark):
    x = np.vstack([np.ones((30, 3)), np.random.default_rng(3).normal(size=(20, 3))])
    assert _check(spark, x, 4) == 1


@pytest.mark.parametrize("rows", [0, 1, 3])
def test_few_rows_have_few_neighbours(spark, rows):
    assert _check(spark, np.eye(3)[:rows], 10) == 1
