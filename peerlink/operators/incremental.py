"""Merging batches of records into stored edges, works and index tables.

Edges keep one row per OCI, the smallest; a minimum is unchanged by repeats and
by the order of arrival, so merging batch by batch gives the same table as one
pass over all records.  Works only accumulate.  The index is refreshed only in
the hash buckets of the reviewed works that a batch touches: these are rebuilt
from the merged edges and works.

Two codebook policies are offered.  ``stable`` codes never change: characters
new in a batch are numbered after those already added.  ``whole`` codes are
those that one pass over all records so far would give (new characters in
code-point order after the codebook rows); when a batch brings a character that
sorts before one added earlier, the stored OCIs are re-encoded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlink.config import DEFAULT_PROV_AGENT, DEFAULT_PROV_DATE, DEFAULT_SOURCE, OCI_SUPPLIER_PREFIX
from peerlink.functions.dois import non_empty, normalize_doi
from peerlink.functions.oci import code_map_literal, oci
from peerlink.operators.codebook import dois_chars, effective_codebook, extend_codebook, row_code
from peerlink.operators.extract import EDGE_COLUMNS, RECORD_FIELDS, dedupe_by_oci, review_edge_rows, work_rows
from peerlink.operators.index import INDEX_COLUMNS, build_index
from peerlink.storage import SnapshotLog, bucket_paths

CODEBOOK_SCHEMA = "c STRING, code STRING, added BOOLEAN"
# Hash buckets of the stored edges and index; a batch rewrites only the buckets it touches.
DEFAULT_BUCKETS = 16


@dataclass
class IndexParams:
    prov_agent: str = DEFAULT_PROV_AGENT
    source: str = DEFAULT_SOURCE
    prov_date: str = DEFAULT_PROV_DATE
    prefix: str = OCI_SUPPLIER_PREFIX


def _collected(spark: SparkSession, codebook: DataFrame) -> tuple[DataFrame, Column, dict[str, str]]:
    """A codebook collected once (it is bounded by the alphabet), as a table, a map literal and a dict."""
    rows = codebook.select("c", "code", "added").collect()
    table = spark.createDataFrame([tuple(r) for r in rows], CODEBOOK_SCHEMA)
    return table, code_map_literal((r["c"], r["code"]) for r in rows), {r["c"]: r["code"] for r in rows}


def stable_extension(stored: DataFrame, base_rows: int, chars: DataFrame) -> DataFrame:
    """``stored`` plus the characters of ``chars`` it lacks, numbered after every code handed out so far."""
    added = stored.filter(F.col("added")).count()
    new = chars.select("c").filter(non_empty("c")).distinct().join(stored.select("c"), "c", "left_anti")
    numbered = new.withColumn("_n", F.row_number().over(Window.orderBy("c")) - 1 + F.lit(base_rows + added))
    return stored.select("c", "code", "added").unionByName(
        numbered.select("c", row_code("_n").alias("code"), F.lit(True).alias("added"))
    )


def encode_edges(edges: DataFrame, code_map: Column, prefix: str) -> DataFrame:
    """Edges with their OCI recomputed from the two DOIs."""
    return edges.select(oci("citing_doi", "cited_doi", code_map, prefix).alias("oci"), *EDGE_COLUMNS[1:])


def bucket_of(column: str | Column, buckets: int) -> Column:
    """The hash bucket (0 to ``buckets - 1``) of a column's value."""
    column = F.col(column) if isinstance(column, str) else column
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")


def _buckets(rows: DataFrame, column: str, buckets: int) -> set[int]:
    """The hash buckets that the values of a column fall in."""
    return {r[0] for r in rows.select(bucket_of(column, buckets)).distinct().collect()}


def apply_batch(
    log: SnapshotLog,
    batch_records: DataFrame,
    base_codebook: DataFrame,
    batch: str,
    policy: str = "whole",
    with_index: bool = False,
    params: IndexParams | None = None,
    derived: dict | None = None,
    buckets: int = DEFAULT_BUCKETS,
    covers: DataFrame | None = None,
) -> bool:
    """Merge one batch of records into the stored tables and commit it; False if it was already committed.

    Stored tables: ``codebook``; ``edges`` in hash buckets of the OCI; with
    ``with_index``, one ``works:<version>`` part per batch and ``index`` in hash
    buckets of the reviewed DOI.  A batch rewrites only the edge buckets holding
    its OCIs and the index buckets holding the reviewed works its changes
    touch; every other bucket keeps its folder.  When new codes shift old ones,
    the edges are re-encoded and both tables are rewritten whole.  ``derived``
    maps further table names to functions of the new index, stored in the same
    commit; ``covers`` is a table of what the batch covers, stored as ``covered:<version>``.
    """
    if policy not in ("whole", "stable"):
        raise ValueError("policy must be 'whole' or 'stable'")
    if log.find(batch) is not None:
        return False
    spark = log.spark
    params = params or IndexParams()
    prev = log.latest()
    version = prev["version"] + 1 if prev is not None else 1
    tables = dict(prev["tables"]) if prev is not None else {}
    records = batch_records.select(*RECORD_FIELDS)
    rows = review_edge_rows(records)
    prev_edges = log.read("edges", prev)
    prev_codes = log.read("codebook", prev)

    chars = dois_chars(rows, "citing_doi", "cited_doi")
    if policy == "stable":
        stored = prev_codes if prev_codes is not None else effective_codebook(base_codebook).withColumn(
            "added", F.lit(False)
        )
        extended = stable_extension(stored, base_codebook.count(), chars)
    else:
        # Only characters missing from the codebook get codes, and those seen so
        # far are exactly the stored extension's added ones: no scan of the edges.
        if prev_codes is not None:
            chars = chars.unionByName(prev_codes.filter(F.col("added")).select("c"))
        extended = extend_codebook(base_codebook, chars.distinct())
    codes, code_map, code_dict = _collected(spark, extended)
    tables["codebook"] = log.write(codes, "codebook", version)

    reencode = False
    if prev_codes is not None and policy == "whole":
        before = {r["c"]: r["code"] for r in prev_codes.filter(F.col("added")).collect()}
        reencode = any(code_dict.get(c) != code for c, code in before.items())

    # The batch's edges are encoded once and stored, since several steps below read them.
    batch_edges = dedupe_by_oci(encode_edges(rows, code_map, params.prefix)).select(*EDGE_COLUMNS)
    batch_edges = spark.read.schema(batch_edges.schema).parquet(log.write(batch_edges, "batch_edges", version))
    old_edge_parts = bucket_paths(prev, "edges")
    prev_touched = None
    if prev_edges is None or reencode:
        merged = batch_edges if prev_edges is None else dedupe_by_oci(
            encode_edges(prev_edges, code_map, params.prefix).unionByName(batch_edges)
        )
        touched_edges = set(old_edge_parts)
    else:
        touched_edges = _buckets(batch_edges, "oci", buckets)
        paths = [old_edge_parts[b] for b in sorted(touched_edges) if b in old_edge_parts]
        prev_touched = spark.read.option("recursiveFileLookup", "true").parquet(*paths) if paths else None
        merged = batch_edges if prev_touched is None else dedupe_by_oci(prev_touched.unionByName(batch_edges))
    # Every touched edge bucket receives the batch's rows, so only a full rewrite needs listing.
    new_edge_parts = log.write_buckets(
        merged.select(*EDGE_COLUMNS).withColumn("_bucket", bucket_of("oci", buckets)), "edges", version,
        known=None if prev_edges is None or reencode else touched_edges,
    )
    edge_parts = {b: p for b, p in old_edge_parts.items() if b not in touched_edges} | new_edge_parts
    tables = {k: v for k, v in tables.items() if not (k.startswith("edges/") and k[6:].isdigit())}
    tables.update({f"edges/{b}": p for b, p in edge_parts.items()})
    if "edges/empty" not in tables:
        tables["edges/empty"] = log.write(batch_edges.limit(0), "edges_empty", version)
    edges = log.read("edges", {"tables": tables})

    if with_index:
        tables[f"works:{version}"] = log.write(work_rows(records), "works", version)
        works = spark.read.parquet(*[v for k, v in tables.items() if k.startswith("works:")])
        old_index_parts = bucket_paths(prev, "index")
        named = lambda df: df.withColumn("cited_doi", normalize_doi("cited_doi"))
        if prev is None or "index/empty" not in prev["tables"] or reencode:
            touched_index = set(range(buckets))
        else:
            touched_index = _buckets(named(batch_edges), "cited_doi", buckets)
            touched_index |= _buckets(named(spark.read.parquet(tables[f"works:{version}"])), "cited_doi", buckets)
            if prev_touched is not None and len(touched_index) < buckets:
                # An edge that the batch replaces may have named its work differently.
                replaced = prev_touched.join(batch_edges.select("oci"), "oci", "left_semi")
                touched_index |= _buckets(named(replaced), "cited_doi", buckets)
        if len(touched_index) < buckets:
            in_touched = bucket_of(normalize_doi("cited_doi"), buckets).isin(sorted(touched_index))
            edges, works = edges.filter(in_touched), works.filter(in_touched)
        rebuilt = build_index(edges, works, params.prov_agent, params.source, params.prov_date).select(*INDEX_COLUMNS)
        new_index_parts = log.write_buckets(
            rebuilt.withColumn("_bucket", bucket_of("cited_doi", buckets)), "index", version
        )
        index_parts = {b: p for b, p in old_index_parts.items() if b not in touched_index} | new_index_parts
        tables = {k: v for k, v in tables.items() if not (k.startswith("index/") and k[6:].isdigit())}
        tables.update({f"index/{b}": p for b, p in index_parts.items()})
        if "index/empty" not in tables:
            tables["index/empty"] = log.write(spark.createDataFrame([], rebuilt.schema), "index_empty", version)
        for name, fn in (derived or {}).items():
            tables[name] = log.write(fn(log.read("index", {"tables": tables})), name, version)
    if covers is not None:
        tables[f"covered:{version}"] = log.write(covers, "covered", version)
    log.commit(version, batch, tables)
    return True
