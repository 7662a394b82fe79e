"""Vectors made up for these tests, odd ones included, against comparing all pairs."""

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, query_id int"


def search(spark, rows, k=20):
    return nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 7 == 0, k)


def plain(rows, k):
    usable = [
        (i, np.array(v, np.float32).astype(float)) for i, v, _ in rows
        if i is not None and v and None not in v and np.isfinite(v).all() and any(v)
    ]
    out = {}
    for i, v in sorted(usable, key=lambda row: (row[0], len(row[1]), tuple(row[1])), reverse=True):
        if i % 7 == 0:
            near = sorted((-float((v * w).sum()), j) for j, w in usable if j != i and len(w) == len(v))
            out[i] = [(j, -score) for score, j in near[:k]]
    return out


def found(df):
    out = {}
    for row in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(out[row.query_id])
    return out


def test_equals_comparing_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist(), i) for i, v in enumerate(rng.normal(size=(3000, 12)).astype(np.float32))]
    rows += [(3000 + i, rows[5][1], 0) for i in range(60)]  # more ties than there are places
    rows += [(4000, None, 0), (4001, [], 0), (4002, [0.0] * 12, 0), (4003, [None] + [1.0] * 11, 0), (None, [9.0] * 12, 0)]
    rows += [(4004, [float("nan")] * 12, 0), (4005, [float("inf")] * 12, 0), (4006, [3e38] * 12, 0), (4007, [1e-44] * 12, 0)]
    rows += [(4200, [1.0, 2.0], 0), (4201, [2.0, -1.0], 0), (7, [0.5] * 12, 0), rows[14]]
    expected, got = plain(rows, 9), found(search(spark, rows, 9))
    assert got.keys() == {query for query, near in expected.items() if near}
    for query, near in got.items():
        assert [i for i, _ in near] == [i for i, _ in expected[query]]
        assert np.allclose([s for _, s in near], [s for _, s in expected[query]], rtol=1e-12, atol=0)


def test_few_rows(spark):
    rows = [(7, [1.0, 0.0], 0), (8, [-1.0, 0.0], 0), (9, [0.5, 3.0], 0)]
    assert found(search(spark, rows)) == {7: [(9, 0.5), (8, -1.0)]}
    assert search(spark, rows[:1]).collect() == []
    assert search(spark, []).collect() == []
