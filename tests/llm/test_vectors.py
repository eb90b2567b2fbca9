import numpy as np
import pytest

from orderlake.llm import vector_duplicates as V


@pytest.mark.parametrize("tile", [8192, 60])
def test_vector_links_match_brute_force(spark, monkeypatch, tile):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 48))
    vectors = [c + rng.normal(scale=s, size=48) for c in centres for s in (0.0, 0.1, 0.2, 0.25, 0.3)]
    vectors += [centres[0]] * 70  # a group of equal vectors larger than a small tile
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 48), (902, [float("nan")] * 48), (903, [None] + [1.0] * 47), (904, [float("inf")] * 48), (905, [])]
    monkeypatch.setattr(V, "TILE", tile)
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, key int")
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = units @ units.T >= V.MIN_COSINE
    np.fill_diagonal(links, False)
    low = np.arange(len(rows))
    for _ in rows:
        low = np.minimum(low, np.where(links, low, len(rows)).min(axis=1))
    expected = {k: (int(links[k].sum()), int(low[k])) for k in range(len(rows))} | {k: (0, k) for k, _ in odd}
    got = V.vector_duplicates(df).collect()
    assert {r.id: (r.n_links, r.component_id) for r in got} == expected
    assert all(r.kept == (r.id == r.component_id) for r in got)
    assert V.vector_duplicates(df.limit(0)).count() == 0
