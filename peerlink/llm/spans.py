"""Positions of pattern matches in texts, as plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Characters kept from before a match.
CONTEXT = 24


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost non-overlapping matches as structs (kind, n, gap, value, context).

    ``gap`` is the number of characters between the end of the previous match and
    this one, which ``located`` adds up; ``context`` holds the last ``CONTEXT`` of
    them.  The pattern must not match empty text.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.transform(
        F.arrays_zip(found.alias("value"), F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("before")),
        lambda m, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("n"),
            F.length(m["before"]).alias("gap"),
            m["value"].alias("value"),
            F.right(m["before"], F.lit(CONTEXT)).alias("context"),
        ),
    )


def located(docs: DataFrame, found: Column, keep: list[str]) -> DataFrame:
    """One row per match of the array ``found``: columns ``keep``, ``row``, ``kind``, ``value``, ``context``, ``start``, ``end``.

    Positions count characters from 0, the end is exclusive.  ``row`` tells the rows of ``docs``
    apart; a row without matches gives one row with nulls, so that none is lost.
    """
    rows = docs.select(*keep, found.alias("found"), F.monotonically_increasing_id().alias("row"))
    so_far = Window.partitionBy("row", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.select(*keep, "row", F.explode_outer("found").alias("m"))
        .select(*keep, "row", "m.*")
        .repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far))
        .withColumn("start", F.col("end") - F.length("value"))
        .drop("gap", "n")
    )


def listed(spans: Column) -> Column:
    """``kind:start:end`` of structs (start, order, end, kind), sorted and comma-joined."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summarise(found: DataFrame, base: list[str], kinds: list[str], certain: Column | None = None) -> DataFrame:
    """One row per document: the number of findings of each base kind, their digest, and all findings.

    ``certain`` may restrict what counts as a base finding.
    """
    certain = F.lit(True) if certain is None else certain
    order = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    span = F.struct("start", order.alias("order"), "end", "kind")
    own = F.col("kind").isin(base) & certain
    return found.groupBy("row", F.col("id").alias("doc_id")).agg(
        *[F.count_if((F.col("kind") == k) & certain).alias(f"n_{k}") for k in base],
        F.sha2(listed(F.collect_list(F.when(own, span))).cast("binary"), 256).alias("base_sha256"),
        listed(F.collect_list(F.when(F.col("kind").isNotNull(), span))).alias("spans"),
    ).drop("row")
