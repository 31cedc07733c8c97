"""Reviews of reviews, followed down to the works they ultimately discuss.

Nodes are normalised DOIs and every review edge is a link from its review to
its target.  A breadth-first search runs one join per level: the frontier holds
(review, node, depth) pairs, a pair whose node is a work yields a result, and a
pair whose node is itself a peer review moves on along that node's links.
Pairs already visited are dropped with an anti-join, so cycles end the search.
Each level is stored before the next is built, which keeps the plans short;
only frontier pairs through review nodes, a small part of the edges, are
carried from level to level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlink.functions.dois import normalize_doi
from peerlink.operators.extract import REVIEW_TYPE
from peerlink.plans.build import INDEX_CTES, IndexBuild
from peerlink.storage import Outputs


def chain_roots(
    links: DataFrame, review_nodes: DataFrame, work_nodes: DataFrame, out: Outputs, max_depth: int | None = None
) -> DataFrame:
    """(review, work, depth) with the fewest links from each review to each work it reaches.

    ``links`` is ``(src, dst)``; ``review_nodes`` and ``work_nodes`` are ``(node)``.
    Every node strictly between review and work must be a review node.
    """
    links = links.distinct()
    reviews = review_nodes.distinct()
    works = work_nodes.distinct()
    frontier = out.save(links.select(F.col("src").alias("review"), F.col("dst").alias("node"), F.lit(1).alias("depth")),
                        "frontier_1")
    found = [frontier.join(works, "node", "left_semi")]
    visited = frontier.select("review", "node")
    depth = 1
    while max_depth is None or depth < max_depth:
        onward = frontier.join(reviews, "node", "left_semi")
        step = (
            onward.join(links.withColumnRenamed("src", "node"), "node")
            .select("review", F.col("dst").alias("node"), (F.col("depth") + 1).alias("depth"))
            .distinct()
            .join(visited, ["review", "node"], "left_anti")
        )
        depth += 1
        frontier = out.save(step, f"frontier_{depth}")
        if frontier.isEmpty():
            break
        found.append(frontier.join(works, "node", "left_semi"))
        visited = out.save(visited.unionByName(frontier.select("review", "node")), f"visited_{depth}")
    hits = found[0]
    for df in found[1:]:
        hits = hits.unionByName(df)
    return hits.groupBy("review", F.col("node").alias("work")).agg(F.min("depth").cast("bigint").alias("depth"))


def review_chain_roots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_depth: int | None = None
) -> DataFrame:
    """Each review with every work its chain of reviewed reviews reaches, and the fewest links."""
    build = IndexBuild.from_tables(spark, data_dir)
    links = build.edges.select(normalize_doi("citing_doi").alias("src"), normalize_doi("cited_doi").alias("dst"))
    reviews = build.records.filter(F.col("type") == REVIEW_TYPE).select(normalize_doi("doi").alias("node"))
    works = build.works.select(normalize_doi("cited_doi").alias("node"))
    out = Outputs(spark, out_dir, "review_chain_roots")
    return out.save(chain_roots(links, reviews, works, out, max_depth), "chain_roots")


# SQL (DuckDB) stating the same result, for tests: a recursive walk bounded at 32 links, far
# beyond the longest chain in practice.
REVIEW_CHAIN_ROOTS_SQL = INDEX_CTES + """
, links AS (SELECT DISTINCT lower(trim(citing_doi, chr(10) || '.')) AS src, lower(trim(cited_doi, chr(10) || '.')) AS dst
            FROM edges),
rnodes AS (SELECT DISTINCT lower(trim(doi, chr(10) || '.')) AS node FROM dump_records WHERE type = 'peer-review'),
wnodes AS (SELECT DISTINCT lower(trim(cited_doi, chr(10) || '.')) AS node FROM works),
walk AS (SELECT * FROM (WITH RECURSIVE w(review, node, depth) AS (
    SELECT src, dst, 1 FROM links
    UNION
    SELECT w.review, l.dst, w.depth + 1 FROM w JOIN links l ON l.src = w.node
    WHERE w.node IN (SELECT node FROM rnodes) AND w.depth < 32)
  SELECT * FROM w))
SELECT review, node AS work, CAST(min(depth) AS BIGINT) AS depth FROM walk
WHERE node IN (SELECT node FROM wnodes) GROUP BY review, node"""
