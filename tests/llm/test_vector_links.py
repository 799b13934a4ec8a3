"""Near-duplicate vectors against all cosines."""

from __future__ import annotations

import numpy as np

from walletflow.llm.vector_links import _spanning, linked_vectors

SCHEMA = "vec_id long, embedding array<double>, part string"


def brute_force(rows, similarity=0.9) -> dict[int, tuple[int, int]]:
    usable = [(i, np.array(v, dtype=float)) for i, v in rows]
    unit = np.array([v / np.linalg.norm(v) for _, v in usable])
    linked = unit @ unit.T >= similarity
    ids = np.array([i for i, _ in usable])
    group = ids.copy()
    while True:
        lower = np.array([group[row].min() for row in linked])
        if (lower == group).all():
            return {int(i): (int(row.sum()) - 1, int(g)) for i, row, g in zip(ids, linked, group)}
        group = lower


def found_links(vectors) -> dict[int, tuple[int, int]]:
    rows = linked_vectors(vectors).collect()
    assert len({r.vec_id for r in rows}) == len(rows)
    return {r.vec_id: (r.n_links, r.component_id) for r in rows}


def test_links_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    alone = draw.normal(size=(500, 24))
    tight = draw.normal(size=24) + 0.1 * draw.normal(size=(600, 24))
    wide = draw.normal(size=24) + 0.3 * draw.normal(size=(200, 24))
    copies = np.repeat(draw.normal(size=(1, 24)), 50, axis=0)
    pairs = alone[:300] * 3 + 0.4 * draw.normal(size=(300, 24))
    rows = list(enumerate(draw.permutation(np.vstack([alone, tight, wide, copies, pairs])).tolist()))
    expected = brute_force(rows)
    found = found_links(spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(6))
    assert set(found) == set(expected)
    assert all(found[i][0] <= expected[i][0] for i in found)
    assert sum(n for n, _ in found.values()) >= 0.99 * sum(n for n, _ in expected.values())
    assert np.mean([found[i][1] == expected[i][1] for i in found]) >= 0.99


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1e200, 1e198]), (3, None), (4, []), (5, [None, 1.0]), (6, [0.0, 0.0]), (7, [float("nan"), 1.0]),
            (8, [float("inf"), 0.0]), (9, [1.0]), (10, [-2.0]), (11, [3.0]), (None, [1.0, 0.0]), (1, [1.0, 0.0]), (12, [0.0, 1.0])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    expected = {i: (0, i) for i in range(3, 13)} | {1: (1, 1), 2: (1, 1), 9: (1, 9), 11: (1, 9)}
    assert found_links(vectors) == expected
    assert found_links(spark.createDataFrame([], SCHEMA)) == {}


def test_spanning_links():
    nodes, roots = _spanning(np.array([5, 9, 3, 20]), np.array([9, 3, 7, 21]))
    assert dict(zip(nodes.tolist(), roots.tolist())) == {3: 3, 5: 3, 7: 3, 9: 3, 20: 20, 21: 20}
