"""CSV stage tables: read with a declared schema, written so that text survives the round trip.

Titles hold commas, quotes, newlines and leading spaces, so reading uses
``multiLine`` with ``"`` as the escape, and writing keeps white space and quotes
every field that needs it.  An empty string is written as ``""`` and a null as
nothing, so both come back as they were.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

# An unquoted empty field is null and a quoted one ("") is ''.  Spark turns a
# field equal to the null marker into null, so the marker for reading is a
# text that tables never hold, and '' stays ''.  The line separator is fixed, as
# Spark would otherwise guess it from the first line break, which may lie in a field.
READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "mode": "FAILFAST",
    "nullValue": "\u0000null\u0000",
    "emptyValue": "",
}
WRITE_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
}

FILE_ROWS = 500_000


def string_schema(columns: list[str]) -> str:
    return ", ".join(f"`{c}` STRING" for c in columns)


def read_csv_dir(spark: SparkSession, directory: str, schema: str) -> DataFrame:
    """Every ``*.csv`` file of ``directory`` as one table; raises when there is none."""
    df = spark.read.schema(schema).options(**READ_OPTIONS).option("pathGlobFilter", "*.csv").csv(directory)
    if not df.inputFiles():
        raise FileNotFoundError(f"no .csv files in {directory}")
    return df


def read_stage_table(spark: SparkSession, path: str, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """A stage table whose columns are all strings, optionally only the ``keep`` columns."""
    df = spark.read.schema(string_schema(columns)).options(**READ_OPTIONS).csv(path)
    return df.select(*(keep or columns))


def read_codebook_csv(spark: SparkSession, path: str) -> DataFrame:
    """A ``c, code`` codebook CSV; keys may be a quote, a backslash or a newline."""
    return spark.read.schema("c STRING, code STRING").options(**READ_OPTIONS).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header under ``path``.

    A file with line breaks in its fields is read by one task, so none gets more
    than ``FILE_ROWS`` rows.
    ``mode`` is ``errorifexists`` (refuse an existing output), ``append`` or
    ``ignore``; an existing output is never removed.
    """
    if mode not in ("errorifexists", "error", "append", "ignore"):
        raise ValueError("mode must be errorifexists, append or ignore")
    df.write.mode(mode).options(**WRITE_OPTIONS).option("maxRecordsPerFile", FILE_ROWS).csv(path)


def union_chunks(frames: list[DataFrame]) -> DataFrame:
    """Concatenate chunk tables by column name, keeping duplicates; missing columns become null."""
    if not frames:
        raise ValueError("no tables to concatenate")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
