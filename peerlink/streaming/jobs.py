"""Streaming jobs: dump records arrive as a file stream and each micro-batch is merged into stored tables.

The stream is read with ``readStream`` in file order.  Every micro-batch goes
through ``foreachBatch`` into :func:`~peerlink.operators.incremental.apply_batch`,
keyed by its batch id: Spark replays an unfinished batch with the same id after
a restart from the checkpoint, and a batch already committed is skipped, so no
record is lost or counted twice.  Late rows are merged like any other: the
edges keep the smallest row per OCI and the index is refreshed for the works a
batch touches, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlink.config import DEFAULT_PROV_AGENT, DEFAULT_PROV_DATE, DEFAULT_SOURCE
from peerlink.operators.incremental import IndexParams, apply_batch
from peerlink.operators.venues import venue_counts
from peerlink.sources.tables import DUMP_SCHEMA, read_codebook, table_path
from peerlink.storage import Outputs, SnapshotLog


# Micro-batches that a backlog of files is taken in, at most.
BACKLOG_BATCHES = 4


def dump_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The ``dump_records`` table read as a stream of files, oldest first.

    A micro-batch has ``files_per_trigger`` files.  By default it has one, or as many
    as it takes to read the table in ``BACKLOG_BATCHES`` batches: every batch may
    rewrite the stored tables, so with a fixed number of files the work would grow
    with the square of the table.
    A table stored as a single file is streamed from its folder with a file-name
    filter, since a file stream watches folders.
    """
    path = table_path(data_dir, "dump_records")
    files = spark.read.schema(DUMP_SCHEMA).parquet(path).inputFiles()
    if files_per_trigger is None:
        files_per_trigger = max(1, -(-len(files) // BACKLOG_BATCHES))
    reader = spark.readStream.schema(DUMP_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1]):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_stream(
    spark: SparkSession,
    data_dir: str,
    root: str,
    with_index: bool,
    params: IndexParams,
    derived: dict | None = None,
    files_per_trigger: int | None = None,
    stop_after_batches: int | None = None,
) -> SnapshotLog:
    """Run the merge stream over everything available now; the state and checkpoint live under ``root``."""
    log = SnapshotLog(spark, root)
    base = read_codebook(spark, data_dir)
    applied = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and len(applied) >= stop_after_batches:
            raise StopStream(batch_id)
        apply_batch(log, batch, base, f"batch {batch_id}", "whole", with_index, params, derived)
        applied.append(batch_id)

    query = (
        dump_stream(spark, data_dir, files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception as exc:
        if stop_after_batches is None or "StopStream" not in str(exc):
            raise
    return log


class StopStream(RuntimeError):
    """Raised inside a micro-batch to stop a stream early, as a failure would."""


def stream_review_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """The review edges table, kept current while dump records stream in."""
    root = Outputs(spark, out_dir, "stream_review_edges").root
    return run_stream(spark, data_dir, root, False, IndexParams(), None, files_per_trigger).read("edges")


def stream_review_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prov_agent: str = DEFAULT_PROV_AGENT,
    source: str = DEFAULT_SOURCE,
    prov_date: str = DEFAULT_PROV_DATE,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """The citation index, kept current while review and work records stream in in any order."""
    root = Outputs(spark, out_dir, "stream_review_index").root
    params = IndexParams(prov_agent, source, prov_date)
    return run_stream(spark, data_dir, root, True, params, None, files_per_trigger).read("index")


def stream_venue_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Index rows per venue and ISSN pair, recounted from the merged index after every batch.

    Index rows are only added as records arrive (a replaced edge keeps its
    reviewed work), so the counts never decrease.
    """
    root = Outputs(spark, out_dir, "stream_venue_counts").root
    log = run_stream(spark, data_dir, root, True, IndexParams(), {"venue_counts": venue_counts}, files_per_trigger)
    return log.read("venue_counts")
