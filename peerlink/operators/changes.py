"""What distinguishes two releases of the index that are built from growing records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlink.functions.dois import normalize_doi
from peerlink.operators.extract import EDGE_COLUMNS, WORK_COLUMNS
from peerlink.operators.index import INDEX_COLUMNS, add_provenance, with_time_span


def release_changes(edges: DataFrame, works: DataFrame, earlier: str, **provenance: str) -> DataFrame:
    """Distinct index rows that only one of two releases has, with ``change`` = ``added`` or ``removed``.

    ``edges`` (with OCIs, before deduplication) and ``works`` hold the rows of the
    later release; the boolean column ``earlier`` marks those that the earlier one had
    too.  Both releases are never built.  Every OCI keeps the row that each release chose,
    every work row tells whether the earlier release had it, and one join brings
    them together; a pair that both releases have is dropped where it is made.
    """
    rest = EDGE_COLUMNS[1:]
    row = F.struct(*rest)
    chosen = edges.groupBy("oci").agg(F.min(row).alias("now"), F.min(F.when(F.col(earlier), row)).alias("then"))
    for name in ("now", "then"):
        chosen = chosen.withColumn(name, F.when(F.col(name).isNotNull(), F.col(name).withField("cited_doi", normalize_doi(f"{name}.cited_doi"))))
    same = F.col("now").eqNullSafe(F.col("then"))
    version = lambda name, later, before: F.struct(F.col(name).alias("row"), later.alias("in_later"), before.alias("in_earlier"))
    replaced = F.when(~same & F.col("then").isNotNull(), version("then", F.lit(False), F.lit(True)))
    versions = F.array_compact(F.array(version("now", F.lit(True), same), replaced))
    sides = chosen.select("oci", F.inline(versions)).select("oci", "row.*", "in_later", "in_earlier")

    known = works.withColumn("cited_doi", normalize_doi("cited_doi")).groupBy(*WORK_COLUMNS).agg(F.max(earlier).alias("known_earlier"))
    joined = sides.join(known, "cited_doi").withColumn("in_earlier", F.col("in_earlier") & F.col("known_earlier"))
    changed = joined.filter(F.col("in_later") != F.col("in_earlier"))
    change = F.when(F.col("in_later"), "added").otherwise("removed")
    return with_time_span(add_provenance(changed, **provenance)).select(change.alias("change"), *INDEX_COLUMNS)
