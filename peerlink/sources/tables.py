"""Typed readers for the input tables.

Every schema is declared, never inferred.  ``dump_records`` carries the dump's
field names in lower case with ``_`` for ``-``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_SCHEMA = (
    "doi STRING, url STRING, type STRING, created STRUCT<date_time: STRING>, "
    "relation STRUCT<is_review_of: ARRAY<STRUCT<id: STRING>>>, "
    "author ARRAY<STRUCT<family: STRING, given: STRING, orcid: STRING>>, "
    "issn ARRAY<STRING>, container_title ARRAY<STRING>"
)
RECORD_COLUMNS = ["doi", "url", "type", "created", "relation", "author", "issn", "container_title"]

DUMP_SCHEMA = (
    RECORD_SCHEMA + ", title ARRAY<STRING>, abstract STRING, publisher STRING, deposited TIMESTAMP_NTZ"
)
ARCHIVE_SCHEMA = "member STRING, archive STRING, position INT, payload BINARY"
CATALOG_SCHEMA = "id STRING, title STRING, pub_date STRING, venue STRING, type STRING"
CODEBOOK_SCHEMA = "c STRING, code STRING"

SCHEMAS = {
    "dump_records": DUMP_SCHEMA,
    "archive_members": ARCHIVE_SCHEMA,
    "catalog_rows": CATALOG_SCHEMA,
    "catalog_additions": CATALOG_SCHEMA,
    "codebook": CODEBOOK_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema; fail when it has no files."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if not df.inputFiles():
        raise FileNotFoundError(f"table {name} has no files under {data_dir}")
    return df


def read_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_records")


def read_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_members")


def read_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_rows")


def read_catalog_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries added to the catalogue after the export that ``catalog_rows`` holds."""
    return read_table(spark, data_dir, "catalog_additions")


def read_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "codebook")
