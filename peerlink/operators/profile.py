"""What the columns of tables hold: rows, filled values and distinct values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: ``table_name, column_name, rows, filled, distinct_values``.

    Null and empty text do not count as filled.  Values are compared as text, exactly.
    All columns are counted together: equal values of a column are first added
    up in each task, so a constant column of a large table costs nothing, and a
    column with many values is spread over all tasks.  Empty tables have rows of zeros.
    """
    spark = next(iter(tables.values())).sparkSession
    names = spark.createDataFrame(
        [(name, column) for name, df in tables.items() for column in df.columns], "table_name STRING, column_name STRING"
    )

    def values(name: str, df: DataFrame) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
        return df.select(F.lit(name).alias("table_name"), F.inline(pairs))

    cells = reduce(DataFrame.unionByName, [values(name, df) for name, df in tables.items()])
    keys = ["table_name", "column_name"]
    found = cells.groupBy(*keys, F.coalesce("value", F.lit("")).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    filled = F.col("value") != ""
    counts = found.groupBy(*keys).agg(
        F.sum("n").alias("rows"), F.sum(F.when(filled, F.col("n"))).alias("filled"), F.count_if(filled).alias("distinct_values")
    )
    return names.join(counts, keys, "left").na.fill(0).select(*keys, "rows", "filled", "distinct_values")
