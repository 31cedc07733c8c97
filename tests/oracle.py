"""Compare a Spark job with the SQL that states its result, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("dump_records", "archive_members", "catalog_rows", "catalog_additions", "codebook")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same(spark_df, data_dir: str, sql: str) -> int:
    """Raise unless the job and the SQL give the same column names and the same multiset of rows."""
    columns, expected = duck_rows(data_dir, sql)
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    got = multiset(tuple(r) for r in spark_df.collect())
    want = multiset(expected)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {sum((want - got).values())} missing, e.g. {missing}; "
                             f"{sum((got - want).values())} extra, e.g. {extra}")
    return sum(want.values())
