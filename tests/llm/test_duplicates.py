"""Near duplicates of documents, lines and passages against comparisons of all pairs."""

from __future__ import annotations

import random

import numpy as np

from peerlink.llm.components import connected_components
from peerlink.llm.simhash import near_fingerprint_links, simhash_classes

from .conftest import ODD, invented_text


def classes(size: int, links) -> list[int]:
    parent = list(range(size))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return [top(x) for x in range(size)]


def test_components_follow_long_chains_and_stars(spark, out):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 201), (201, 200), (None, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), out).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}, 200: 200, 201: 200}


def test_fingerprints_link_as_in_a_comparison_of_all_pairs(spark, out):
    pick = random.Random(5)
    bits = [pick.getrandbits(64) for _ in range(60)]
    for _ in range(500):  # a crowded neighbourhood of one fingerprint, and loose ones
        bits.append(pick.choice(bits[:3] + bits[60:]) ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)))
    bits = np.array(sorted(set(bits)), np.uint64)
    links = [(i, int(j)) for i in range(len(bits)) for j in np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 3)]
    points = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bits.view(np.int64))], "node long, fingerprint long")
    found = connected_components(near_fingerprint_links(points, 3, out), out)
    got = {r["node"]: r["component"] for r in found.collect()}
    assert [got.get(i, i) for i in range(len(bits))] == classes(len(bits), links)


def test_documents_without_words_and_copies_share_a_class(make_docs, out):
    rows = [*ODD, (20, invented_text(3, 200)), (21, invented_text(3, 200)), (22, invented_text(4, 200))]
    found = sorted((r["id"] or 0, r["fingerprint"], r["component"]) for r in simhash_classes(make_docs(rows), out).collect())
    assert len(found) == len(rows)
    component = {i: c for i, _, c in found}
    assert component[1] == component[2] == component[3] == 1
    assert component[21] == 20 and component[22] == 22 and component[5] == 5
