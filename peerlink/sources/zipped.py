"""ZIP archives as tables: one row per member, read by the tasks themselves.

Spark has no ZIP reader and ``binaryFile`` cannot hold a file over 2 GB, so a
Python data source lists the members on the driver (names and sizes only, from
each archive's central directory) and cuts them into partitions of about
``target_bytes`` of members in archive order.  Each task opens its archive and
reads only its own members, so the archives must lie on storage that every
executor can reach under the same path or URI.

``zip_members`` yields ``member, archive, position, payload`` (the member bytes
as stored, the same shape as the ``archive_members`` table).  ``zip_csv``
yields the ``id`` column of every CSV member (the first one if none has that
name), read row by row with a real CSV parser since quoted fields may hold
newlines; a field can have any length.
"""

from __future__ import annotations

import csv
import io
import os
import sys
import zipfile
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from peerlink.operators.catalog import catalog_dois
from peerlink.sources import files
from peerlink.sources.tables import ARCHIVE_SCHEMA

# Executors get the readers with the tasks that use them and need no copy of the package.
for module in (files, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(module)

DEFAULT_TARGET_BYTES = 256 * 1024 * 1024


@dataclass
class MemberGroup(InputPartition):
    archive: str
    members: list[tuple[str, int]]


def list_members(paths: list[str], suffix: str | None, max_members: int | None) -> list[tuple[str, str, int, int]]:
    """(archive, member, position, stored size) of the wanted members, in archive order."""
    out = []
    for path in paths:
        with files.open_file(path) as file, zipfile.ZipFile(file) as archive:
            for position, info in enumerate(archive.infolist()):
                if info.is_dir() or (suffix and not info.filename.endswith(suffix)):
                    continue
                out.append((path, info.filename, position, info.compress_size))
    if max_members:
        out = out[:max_members]
    return out


def group_members(listing, target_bytes: int) -> list[MemberGroup]:
    """Consecutive members of one archive, about ``target_bytes`` per group."""
    groups: list[MemberGroup] = []
    size = 0
    for archive, name, position, stored in listing:
        if not groups or groups[-1].archive != archive or size + stored > target_bytes:
            groups.append(MemberGroup(archive, []))
            size = 0
        groups[-1].members.append((name, position))
        size += stored
    return groups


class _ZipReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.paths = [p for p in options.get("paths", "").split(",") if p]
        self.suffix = options.get("suffix") or None
        self.max_members = int(options.get("max_members") or 0) or None
        self.target_bytes = int(options.get("target_bytes") or DEFAULT_TARGET_BYTES)

    def partitions(self):
        return group_members(list_members(self.paths, self.suffix, self.max_members), self.target_bytes)


class ZipMembersReader(_ZipReader):
    def read(self, partition: MemberGroup):
        name_of_archive = os.path.basename(partition.archive)
        with files.open_file(partition.archive) as file, zipfile.ZipFile(file) as archive:
            for name, position in partition.members:
                yield (name, name_of_archive, position, archive.read(name))


class ZipCsvReader(_ZipReader):
    def read(self, partition: MemberGroup):
        csv.field_size_limit(2**31 - 1)
        with files.open_file(partition.archive) as file, zipfile.ZipFile(file) as archive:
            for name, _ in partition.members:
                with archive.open(name) as raw:
                    rows = csv.reader(io.TextIOWrapper(raw, encoding="utf-8-sig", newline=""))
                    header = next(rows, [])
                    at = header.index("id") if "id" in header else 0
                    for row in rows:
                        yield (row[at] if at < len(row) else None,)


class ZipMembersSource(DataSource):
    """``spark.read.format("zip_members").option("paths", "a.zip,b.zip")``; options suffix, max_members."""

    @classmethod
    def name(cls) -> str:
        return "zip_members"

    def schema(self) -> str:
        return ARCHIVE_SCHEMA

    def reader(self, schema):
        return ZipMembersReader(self.options)


class ZipCsvSource(DataSource):
    """``spark.read.format("zip_csv")``: the ``id`` column of the CSV members of ZIP archives."""

    @classmethod
    def name(cls) -> str:
        return "zip_csv"

    def schema(self) -> str:
        return "id STRING"

    def reader(self, schema):
        return ZipCsvReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(ZipMembersSource)
    spark.dataSource.register(ZipCsvSource)


def read_archive(
    spark: SparkSession,
    paths: list[str],
    suffix: str | None = ".json.gz",
    max_members: int | None = None,
    target_bytes: int = DEFAULT_TARGET_BYTES,
) -> DataFrame:
    """Members of ZIP archives with the given name suffix (None for all), optionally only the first N."""
    register(spark)
    return (
        spark.read.format("zip_members")
        .option("paths", ",".join(paths))
        .option("suffix", suffix or "")
        .option("max_members", str(max_members or 0))
        .option("target_bytes", str(target_bytes))
        .load()
    )


def read_catalog(spark: SparkSession, paths: list[str], target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Catalogue DOIs from zipped CSV exports: the first ``doi:`` of each ``id``; repeats kept."""
    register(spark)
    ids = spark.read.format("zip_csv").option("paths", ",".join(paths)).option("suffix", ".csv").option(
        "target_bytes", str(target_bytes)
    ).load()
    return catalog_dois(ids.filter(ids["id"].isNotNull()))
