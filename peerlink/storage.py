"""Where jobs write their tables.

Every job that materialises a stage writes it under one folder of its own.  The
folder is either given by the caller or made under the shared checkpoint folder
that the cluster names in ``spark.checkpoint.dir``, which all executors can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The session's shared output folder, ``spark.checkpoint.dir``; an error when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No output folder: pass one, or set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


class Outputs:
    """The output folder of one job run; tables are written as Parquet and read back."""

    def __init__(self, spark: SparkSession, out_dir: str | None, job: str):
        self.spark = spark
        self.root = (out_dir or f"{shared_root(spark)}/peerlink/{job}-{uuid.uuid4().hex[:12]}").rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` (refusing an existing one) and return the stored table.

        Reading the stored table back cuts the lineage of later steps.
        """
        path = self.path(name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)


COMMIT_SCHEMA = "version INT, batch STRING, tables MAP<STRING, STRING>"


class SnapshotLog:
    """Numbered snapshots of a set of tables, kept current by an append-only commit log.

    Each batch writes its tables as new snapshot folders and then appends one row
    (version, batch key, table paths) to the ``commits`` table; appending a file
    is atomic, so a batch is either committed or not.  The current state is the
    highest committed version.  A batch key found in the log is not applied again,
    which makes replaying a batch (after a restart, or on purpose) a no-op.
    The log is a handful of rows, read once per log object; one writer per
    folder is assumed.  A table may be stored in hash buckets, one folder per
    bucket, so that a batch rewrites only the buckets it touches and the next
    snapshot reuses the folders of all others.
    Nothing is overwritten or removed: a snapshot left by a stopped batch is
    simply never committed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._rows: list | None = None

    def _commit_rows(self) -> list:
        """All commit rows, read once per log object; one writer per folder is assumed."""
        if self._rows is None:
            try:
                self._rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits").collect()
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                self._rows = []
        return self._rows

    def latest(self):
        """The newest commit row, or None before the first commit."""
        rows = self._commit_rows()
        return max(rows, key=lambda r: r["version"]) if rows else None

    def find(self, batch: str):
        return next((r for r in self._commit_rows() if r["batch"] == batch), None)

    def new_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, name: str, version: int) -> str:
        path = self.new_path(name, version)
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, version: int, batch: str, tables: dict[str, str]) -> None:
        row = self.spark.createDataFrame([(version, batch, tables)], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        self._commit_rows().append(row.first())

    def read(self, name: str, commit=None) -> DataFrame | None:
        """Table ``name`` as of ``commit`` (default the latest), or None when there is none yet.

        A bucketed table is the union of its bucket folders (``<name>/<bucket>``
        entries); with no bucket it is its empty schema folder (``<name>/empty``).
        """
        commit = commit if commit is not None else self.latest()
        if commit is None:
            return None
        tables = commit["tables"]
        if name in tables:
            return self.spark.read.parquet(tables[name])
        parts = list(bucket_paths(commit, name).values())
        if parts:
            return self.spark.read.option("recursiveFileLookup", "true").parquet(*parts)
        if f"{name}/empty" in tables:
            return self.spark.read.parquet(tables[f"{name}/empty"])
        return None

    def write_buckets(
        self, df: DataFrame, name: str, version: int, bucket: str = "_bucket", known: set[int] | None = None
    ) -> dict[int, str]:
        """Write ``df`` split by its ``bucket`` column into one new folder; returns bucket -> folder.

        Rows are first gathered by bucket, so each bucket folder gets one file
        per writing task of that bucket rather than one per input partition; a
        large bucket is written by several tasks.
        ``known`` names the buckets that are sure to hold rows, which saves
        listing them.
        """
        path = self.new_path(name, version)
        df.hint("rebalance", bucket).write.mode("errorifexists").partitionBy(bucket).parquet(path)
        if known is None:
            known = {int(r[0]) for r in self.spark.read.schema(df.schema).parquet(path).select(bucket).distinct().collect()}
        return {b: f"{path}/{bucket}={b}" for b in sorted(known)}


def bucket_paths(commit, name: str) -> dict[int, str]:
    """Bucket -> folder of bucketed table ``name`` in a commit row."""
    if commit is None:
        return {}
    out = {}
    for key, path in commit["tables"].items():
        head, _, tail = key.partition("/")
        if head == name and tail.isdigit():
            out[int(tail)] = path
    return out


class Publication:
    """A set of files that readers of a folder find there, replaced as a whole or not at all.

    Every run writes its files to new paths (:meth:`path`).  They become the
    published ones together, in :meth:`finish`; until then, and if a run stops
    before it, readers keep the files of the run before.  A folder that has
    published files is refused at once unless ``overwrite`` is set.  Files of
    replaced runs are no longer listed, but stay until the folder's owner removes them.
    """

    def __init__(self, spark: SparkSession, root: str, overwrite: bool = False):
        self._log = SnapshotLog(spark, root)
        last = self._log.latest()
        if last is not None and not overwrite:
            raise FileExistsError(f"{root} has published files; set overwrite to replace them")
        self._version = 1 if last is None else last["version"] + 1
        self._paths: dict[str, str] = {}

    def path(self, name: str) -> str:
        """A new path for the files that will be published as ``name``."""
        self._paths[name] = self._log.new_path(name, self._version)
        return self._paths[name]

    def finish(self) -> None:
        self._log.commit(self._version, uuid.uuid4().hex, self._paths)


def published(spark: SparkSession, root: str) -> dict[str, str]:
    """The paths of the files that folder ``root`` publishes, by name; empty when it has none."""
    last = SnapshotLog(spark, root).latest()
    return {} if last is None else dict(last["tables"])
