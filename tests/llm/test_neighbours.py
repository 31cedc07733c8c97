"""The exact search against scores of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from peerlink.llm.neighbours import greatest_products, whole_numbers
from peerlink.storage import Outputs


def all_pairs(rows, asks, k):
    """What the search returns, from every product; ``rows`` has ids and vectors."""
    usable = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    asked = {}
    for i, v in usable:
        if asks(i):
            asked[i] = max(v, asked.get(i, v))
    found = []
    for own, query in asked.items():
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in usable if i != own)
        found += [(own, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(found)


def search(spark, rows, k=3, **options):
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, vector array<long>, id int, far int").repartition(3)
    return sorted(map(tuple, greatest_products(table, F.col("vec_id") % 5 == 0, k, Outputs(spark, None, "test"), **options).collect()))


@pytest.mark.parametrize("pivots", [0, 1, 8])
def test_search_equals_a_comparison_of_all_pairs(spark, pivots):
    pick = random.Random(pivots)
    rows = [(i, [pick.randint(-9, 9) for _ in range(6)]) for i in range(150)]
    rows += [(i, rows[7][1]) for i in range(200, 260)]  # many ties
    rows += [(300, [40] * 6), (305, [0] * 6), (310, [3, 4]), (315, [])]  # far away, zero, shorter and empty vectors
    rows += [(None, [1] * 6), (320, None), (325, [1, None, 1, 1, 1, 1]), (20, [5] * 6), (21, rows[21][1])]
    assert search(spark, rows, pivots=pivots) == all_pairs(rows, lambda i: i % 5 == 0, 3)


def test_large_products_stay_exact(spark):
    rows = [(i, [2**30 + i % 7, -(2**29), i]) for i in range(40)]
    assert search(spark, rows) == all_pairs(rows, lambda i: i % 5 == 0, 3)


def test_few_or_no_candidates(spark):
    assert search(spark, [(5, [1, 2])]) == []
    assert search(spark, [(5, [1, 2]), (6, [3, 1])]) == [(5, 1, 6, 5)]


def test_no_rows(spark):
    assert search(spark, []) == []


def test_components_become_whole_numbers(spark):
    rows = [([0.5, -0.001, None],), ([float("nan")],), ([float("inf"), 1.0],), (None,), ([0.5, -0.001],), ([],)]
    table = spark.createDataFrame(rows, "embedding array<float>")
    assert [r[0] for r in table.select(whole_numbers("embedding")).collect()] == [None, None, None, None, [128, -1], []]
