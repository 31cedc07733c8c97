"""Jobs that keep the edges and the index current batch by batch, and resumable archive extraction.

State lives in a :class:`~peerlink.storage.SnapshotLog` under ``out_dir``: a
rerun with the same folder continues where the last committed batch left off
and skips batches already applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlink.config import DEFAULT_PROV_AGENT, DEFAULT_PROV_DATE, DEFAULT_SOURCE, OCI_SUPPLIER_PREFIX
from peerlink.operators.codebook import dois_chars, extend_codebook
from peerlink.operators.extract import EDGE_COLUMNS, dedupe_by_oci, review_edge_rows
from peerlink.operators.incremental import IndexParams, _collected, apply_batch, encode_edges
from peerlink.sources.archive import is_shard, parse_records
from peerlink.sources.tables import read_archive_members, read_codebook, read_dump_records
from peerlink.storage import Outputs, SnapshotLog

# Deposit cutoffs of the default monthly batches.
DEFAULT_CUTOFFS = ["2023-02-01", "2023-03-01", "2023-04-01"]
DEFAULT_CUTOFF = "2023-03-15"

# Batches that the archive members left to extract are taken in, at most, and the fewest members of a batch.
EXTRACTION_BATCHES = 8
LEAST_MEMBERS = 4


def deposit_batches(cutoffs: list[str]) -> list[tuple[str, Column]]:
    """(batch key, condition on ``deposited``) for the intervals the cutoffs make, the last one open."""
    ts = [F.lit(t).cast("timestamp_ntz") for t in cutoffs]
    dep = F.col("deposited")
    if not cutoffs:
        return [("all", F.lit(True))]
    batches = [(f"before {cutoffs[0]}", dep < ts[0])]
    for i in range(1, len(cutoffs)):
        batches.append((f"{cutoffs[i - 1]} to {cutoffs[i]}", (dep >= ts[i - 1]) & (dep < ts[i])))
    batches.append((f"from {cutoffs[-1]}", dep >= ts[-1]))
    return batches


def apply_new(log: SnapshotLog, records: DataFrame, base: DataFrame, key: str, **options) -> bool:
    """Apply those of ``records`` that no earlier batch covered; False when there are none.

    What the batches covered is stored as the hash of each record with how often
    it was applied.  Late deposits, changed cutoffs and reruns with the same folder
    therefore neither lose nor repeat a record.
    """
    prev = log.latest()
    covered = [v for k, v in prev["tables"].items() if k.startswith("covered:")] if prev is not None else []
    names = records.columns
    marked = records.withColumn("_mark", F.xxhash64(*names))
    if covered:
        earlier = log.spark.read.parquet(*covered).groupBy("_mark").agg(F.sum("times").alias("_times"))
        copy = F.row_number().over(Window.partitionBy("_mark").orderBy("_mark"))
        marked = marked.withColumn("_copy", copy).join(earlier, "_mark", "left").filter("_copy > coalesce(_times, 0)")
    if marked.isEmpty():
        return False
    version = prev["version"] + 1 if prev is not None else 1
    times = marked.groupBy("_mark").agg(F.count("*").alias("times"))
    return apply_batch(log, marked.select(*names), base, f"{key}, version {version}", covers=times, **options)


def incremental_edges_merge(
    spark: SparkSession, data_dir: str, cutoffs: list[str] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Edges built from the first deposit interval, then merged interval by interval.

    Codes of new characters are stable: each batch numbers its new characters
    after those of earlier batches, and the codebook is stored with the edges.
    """
    log = SnapshotLog(spark, Outputs(spark, out_dir, "incremental_edges_merge").root)
    records = read_dump_records(spark, data_dir)
    base = read_codebook(spark, data_dir)
    for key, cond in deposit_batches(DEFAULT_CUTOFFS if cutoffs is None else cutoffs):
        apply_new(log, records.filter(cond), base, key, policy="stable")
    return log.read("edges")


def incremental_index_update(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    out_dir: str | None = None,
    prov_agent: str = DEFAULT_PROV_AGENT,
    source: str = DEFAULT_SOURCE,
    prov_date: str = DEFAULT_PROV_DATE,
) -> DataFrame:
    """The index built from records deposited before ``cutoff``, then updated with the rest.

    Unmatched edges are kept in the stored edges, so works that arrive later
    pick them up; the result equals the index built from all records at once.
    """
    log = SnapshotLog(spark, Outputs(spark, out_dir, "incremental_index_update").root)
    records = read_dump_records(spark, data_dir)
    base = read_codebook(spark, data_dir)
    params = IndexParams(prov_agent, source, prov_date)
    for key, cond in deposit_batches([cutoff]):
        apply_new(log, records.filter(cond), base, key, policy="whole", with_index=True, params=params)
    return log.read("index")


def resume_archive_extraction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    members_per_batch: int | None = None,
    stop_after_batches: int | None = None,
    prefix: str = OCI_SUPPLIER_PREFIX,
) -> DataFrame | None:
    """Review edges of the archive members, extracted a batch of members at a time.

    Shard members that no stored batch names are taken in archive, then position
    order, ``members_per_batch`` at a time; by default as many as it takes to have
    all in ``EXTRACTION_BATCHES`` batches, since every batch has to look for its
    members in the whole table.  Each batch stores its raw edge rows and
    the names of its members, then commits; a run started again with the same
    ``out_dir`` goes on with the members still missing, those of archives added
    since included, so none is counted twice or lost.
    When all batches are committed the codebook is extended over all staged rows
    and the edges are encoded and deduplicated once.  ``stop_after_batches``
    stops a run early (returning None), as an interrupted run would.
    """
    log = SnapshotLog(spark, Outputs(spark, out_dir, "resume_archive_extraction").root)
    members = read_archive_members(spark, data_dir)
    shards = members.filter(is_shard(F.col("member"))).select("member", "archive", "position")
    done = 0
    while True:
        prev = log.latest()
        tables = dict(prev["tables"]) if prev is not None else {}
        stored = [v for k, v in tables.items() if k.startswith("members:")]
        left = shards.join(spark.read.parquet(*stored), "member", "left_anti") if stored else shards
        if members_per_batch is None:
            members_per_batch = max(LEAST_MEMBERS, -(-left.count() // EXTRACTION_BATCHES))
        if left.isEmpty():
            break
        if stop_after_batches is not None and done >= stop_after_batches:
            return None
        version = prev["version"] + 1 if prev is not None else 1
        order = ["archive", "position", "member"]
        tables[f"members:{version}"] = log.write(left.orderBy(*order).limit(members_per_batch), "members", version)
        chunk = spark.read.parquet(tables[f"members:{version}"])
        # The archives of the batch let the scan skip the payloads of most others.
        first, last = chunk.agg(F.min("archive"), F.max("archive")).first()
        near = F.col("archive").isNull() | F.coalesce(F.col("archive").between(first, last), F.lit(False))
        rows = review_edge_rows(parse_records(members.filter(near).join(chunk.select("member"), "member", "left_semi")))
        tables[f"rows:{version}"] = log.write(rows, "rows", version)
        log.commit(version, f"members up to version {version}", {k: v for k, v in tables.items() if k != "edges"})
        done += 1
    if prev is not None and "edges" in prev["tables"]:
        return log.read("edges", prev)
    prev = log.latest()
    row_paths = [v for k, v in prev["tables"].items() if k.startswith("rows:")] if prev is not None else []
    if row_paths:
        staged = spark.read.parquet(*row_paths)
    else:
        staged = review_edge_rows(parse_records(members.limit(0)))
    extended = extend_codebook(read_codebook(spark, data_dir), dois_chars(staged, "citing_doi", "cited_doi"))
    codes, code_map, _ = _collected(spark, extended)
    edges = dedupe_by_oci(encode_edges(staged, code_map, prefix)).select(*EDGE_COLUMNS)
    version = prev["version"] + 1 if prev is not None else 1
    tables = dict(prev["tables"]) if prev is not None else {}
    tables["codebook"] = log.write(codes, "codebook", version)
    tables["edges"] = log.write(edges, "edges", version)
    log.commit(version, f"edges of version {version}", tables)
    return spark.read.parquet(tables["edges"])
