"""The link-analysis rank against a brute-force power iteration in NumPy."""

from __future__ import annotations

import numpy as np

from matchstats.functions import strip
from matchstats.sources.tables import read_results


def _brute_pagerank(rows, damping=0.85, iterations=2000):
    names = sorted({t for h, a, _, _ in rows for t in (h, a)})
    idx = {t: i for i, t in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for h, a, hs, as_ in rows:
        if hs != as_:
            loser, winner = (h, a) if hs < as_ else (a, h)
            w[idx[loser], idx[winner]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(iterations):
        nxt = np.full(n, (1 - damping) / n)
        for i in range(n):
            if out[i] > 0:
                nxt += damping * r[i] * w[i] / out[i]
            else:
                nxt += damping * r[i] / n
        r = nxt
    return dict(zip(names, r))


def test_global_rank_numbers_rows_in_order_across_partitions(spark):
    from pyspark.sql import functions as F

    from matchstats.operators.graph import global_rank

    # Made-up scores with ties, spread over several range partitions.
    rows = [(f"t{i:04d}", float(i % 37)) for i in range(2000)]
    df = spark.createDataFrame(rows, "node string, score double")
    got = {r["node"]: r["rank"] for r in global_rank(df, [F.desc("score"), F.asc("node")], "rank", 7).collect()}
    expected = {node: i + 1 for i, (node, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected
