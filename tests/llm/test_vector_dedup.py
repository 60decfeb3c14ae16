"""Near-duplicate vectors against all pairs, and links of chains and stars."""

import random

import numpy as np

from storelens.llm import vector_dedup
from storelens.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int, n string"


def brute_force(rows):
    """Links and smallest reachable id of each row, by the place of the row."""
    sound = [e is not None and len(e) > 0 and None not in e and bool(np.isfinite(e).all()) and any(e) and label is not None for _, e, label, _ in rows]
    units = [np.array(e, dtype="f4").astype("f8") / np.linalg.norm(np.array(e, dtype="f4").astype("f8")) if ok else None for (_, e, _, _), ok in zip(rows, sound)]
    near = [[j for j in range(len(rows)) if i != j and sound[i] and sound[j] and rows[i][2] == rows[j][2] and len(units[i]) == len(units[j])
             and units[i] @ units[j] >= 0.98] for i in range(len(rows))]
    found = []
    for i in range(len(rows)):
        seen, open_ = {i}, [i]
        while open_:
            new = [j for j in near[open_.pop()] if j not in seen]
            seen.update(new)
            open_ += new
        found.append((len(near[i]), min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)))
    return found


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "LOT", 8)  # so that groups are dealt in several lots
    monkeypatch.setattr(vector_dedup, "PAIRS", 50)
    rng, vectors = np.random.default_rng(3), []
    for size in (1, 2, 3, 40):  # groups of near copies, close to the bound among them
        centre = rng.normal(size=64)
        vectors += [(centre + rng.normal(size=64) * 0.14).tolist() for _ in range(size)]
    vectors += [vectors[9]] * 5 + [[2 * x for x in vectors[9]]] + rng.normal(size=(60, 64)).tolist()
    rows = [(k, v, k % 7 == 0, "clash") for k, v in enumerate(vectors)]
    rows = [(k, v, int(label), n) for k, v, label, n in rows]
    odd = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [1.0, 2.0], [1.0, 2.0], [1.0]]
    rows += [(200 + k, v, 0, None) for k, v in enumerate(odd)] + [(300, vectors[9], None, None), (301, vectors[9], None, None), (None, vectors[9], 0, None)]
    found = vector_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    got = {r.vec_id: (r.n_links, r.component_id) for r in found}
    assert len(found) == len(rows)
    for row, expected in zip(rows, brute_force(rows)):
        assert got[row[0]] == expected, row[0]
    assert all(r.kept == (r.vec_id == r.component_id) for r in found if r.vec_id is not None)


def test_empty_table(spark):
    assert vector_dedup.near_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_vectors_at_the_bound_share_a_direction():
    rng = np.random.default_rng(1)
    a, b = (vector_dedup.unit(rng.normal(size=(3000, 64))) for _ in range(2))
    b = 0.98 * a + np.sqrt(1 - 0.98**2) * vector_dedup.unit(b - (a * b).sum(axis=1, keepdims=True) * a)
    met = np.zeros(len(a), dtype=bool)
    for number in range(vector_dedup.CODES):
        code = vector_dedup.product_code(64, number, vector_dedup.WORDS)
        found = [set(zip(*(x.tolist() for x in vector_dedup.decode(v, code, vector_dedup.CAP)))) for v in (a, b)]
        met[[row for row, _ in found[0] & found[1]]] = True
    assert met.mean() >= 0.999


def test_components_of_chains_and_stars(spark):
    names = random.Random(2).sample(range(10_000), 400)
    links = [(k, k + 1) for k in range(20_000, 20_300)] + [(names[0], x) for x in names[1:]]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 20_000 for k in range(20_000, 20_301)} | {k: min(names) for k in names}
