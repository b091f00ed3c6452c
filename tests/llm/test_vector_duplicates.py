import numpy as np
import pytest

from contactflow.llm import vector_duplicates as module
from contactflow.llm.vector_duplicates import tables_for, vector_duplicates


def _direct(vectors, threshold=0.95):
    """Links and components by comparing every two vectors."""
    units = np.array(vectors, np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= threshold
    np.fill_diagonal(linked, False)
    component = np.arange(len(units))
    for _ in units:
        component = np.minimum(component, np.where(linked, component, len(units)).min(axis=1))
    return linked.sum(axis=1), component


def _family(rng, size, noise, copies=1):
    centre = rng.standard_normal(16)
    return [v.tolist() for v in centre + noise * rng.standard_normal((size, 16)) for _ in range(copies)]


@pytest.mark.parametrize("bucket, tile", [(256, 1000), (8, 40)])
def test_links_equal_brute_force(spark, monkeypatch, bucket, tile):
    monkeypatch.setattr(module, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(module, "TILE_ROWS", tile)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((400, 16)).tolist() + _family(rng, 150, 0.1) + _family(rng, 40, 0.25) + _family(rng, 5, 0.05, copies=30)
    rng.shuffle(vectors)
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>")
    got = np.array(sorted(map(tuple, vector_duplicates(rows).collect())))
    links, component = _direct(vectors)
    assert (got[:, 1] <= links).all()
    assert got[:, 1].sum() >= 0.99 * links.sum()
    assert (got[:, 2] == component).mean() >= 0.99
    assert (got[:, 3] == (got[:, 0] == got[:, 2])).all()


def test_odd_vectors(spark):
    one, nan, huge = [1.0, 2.0], float("nan"), [1e300, 2e300]
    rows = [(5, one), (4, one), (4, [2.0, 4.0]), (6, None), (7, [0.0, 0.0]), (8, [1.0, None]), (9, [1.0, nan]), (3, []), (10, [1.0, 2.0, 0.0]), (None, one), (11, huge), (12, [1.0, float("inf")])]
    df = spark.createDataFrame([(*row, "x") for row in rows], "vec_id bigint, embedding array<double>, node string")
    got = sorted((tuple(r) for r in vector_duplicates(df).collect()), key=str)
    linked = [(5, 3, 4, False), (4, 3, 4, True), (4, 3, 4, True), (11, 3, 4, False)]
    alone = [(i, 0, i, True) for i in (6, 7, 8, 9, 3, 10, None, 12)]
    assert got == sorted(linked + alone, key=str)
    assert vector_duplicates(df.limit(0)).count() == 0


def test_more_rows_need_more_planes_and_tables():
    assert tables_for(0, 0.95)[0] == tables_for(500, 0.95)[0] == 1
    planes, tables = tables_for(10**9, 0.95)
    assert 10**9 / 2**planes <= module.BUCKET_ROWS
    assert 1 - (1 - 0.8989**planes) ** tables >= 0.99
