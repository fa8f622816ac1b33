"""Top-k selection against a plain sort of all scores."""

import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import histogram_topk
from quarry.llm.histogram_topk import nearest

SCHEMA = "vec_id long, embedding array<float>, query_id string, score int"


def plain(rows, k, scale):
    def whole(vector):
        if vector is None or any(x is None or not math.isfinite(x) for x in vector):
            return None
        return [math.floor(scale * x) for x in vector]

    taking_part = [(i, v) for i, v in ((i, whole(v)) for i, v, *_ in rows) if i is not None and v is not None]
    out = []
    for i, q in taking_part:
        if i % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in taking_part if j != i)[:k]
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores, 1)]
    return sorted(out)


@pytest.mark.parametrize("tile", [1 << 21, 40])
def test_results_equal_a_plain_sort(spark, monkeypatch, tile):
    monkeypatch.setattr(histogram_topk, "TILE_SCORES", tile)
    monkeypatch.setattr(histogram_topk, "QUERY_BLOCK", 9)
    rng = random.Random(3)
    half = lambda: rng.randrange(-6, 7) / 4
    rows = [(i, [half() for _ in range(3)], "x", 1) for i in range(90)]
    rows += [(i, [1.0, 1.0, 1.0], "x", 1) for i in range(200, 260)]
    rows += [(300, None, "x", 1), (305, [1.0, None, 0.0], "x", 1), (310, [float("nan"), 1.0, 1.0], "x", 1), (315, [float("inf"), 1.0, 1.0], "x", 1),
             (None, [9.0, 9.0, 9.0], "x", 1), (320, [], "x", 1), (325, [2.0], "x", 1), (7, [1.5, 1.5, 1.5], "x", 1), (5, [1.5, 1.5, 1.5], "x", 1), (-10, [-50.3, 80.1, 0.7], "x", 1)]
    got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, k=20, scale=64)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 20, 64)


def test_large_components_and_few_rows(spark):
    rows = [(0, [3e5, -2.0], "x", 1), (5, [4e5, 1.0], "x", 1), (6, [1e30, 1.0], "x", 1), (7, [-3e5, 0.5], "x", 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, nearest(frame, F.col("vec_id") % 5 == 0).collect())) == plain([r for r in rows if r[0] != 6], 20, 64)
    assert nearest(frame.where("vec_id = 5"), F.lit(True)).count() == 0
    assert nearest(frame.limit(0), F.lit(True)).count() == 0
    assert nearest(frame, F.lit(False)).count() == 0
