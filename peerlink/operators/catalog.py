"""Coverage of the index in a bibliographic catalogue.

Catalogue DOIs are matched exactly (case and every character count).  The
catalogue is the large side: its DOIs are deduplicated with a partial
aggregate before any join, and membership is tested with semi-joins or with
one left join that flags the index keys found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlink.functions.dois import extract_doi

REVIEW_ROLE = "peer-review"
WORK_ROLE = "article"


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def catalog_dois(catalog_rows: DataFrame) -> DataFrame:
    """The DOI of each catalogue row: the text after its first ``doi:`` up to a space.

    Rows without one are dropped; repeated rows and DOIs stay.
    """
    return catalog_rows.select(extract_doi("id").alias("doi")).filter(F.col("doi") != "")


def distinct_dois(dois: DataFrame) -> DataFrame:
    return dois.select("doi").distinct()


def role_keys(index: DataFrame, review_role: str, work_role: str) -> DataFrame:
    """Distinct ``(doi, role)``: each review DOI and each reviewed DOI of the index, from one pass over it."""
    pairs = F.array(
        F.struct(F.col("citing_doi").alias("doi"), F.lit(review_role).alias("role")),
        F.struct(F.col("cited_doi").alias("doi"), F.lit(work_role).alias("role")),
    )
    return index.select(F.inline(pairs)).filter(F.col("doi").isNotNull()).distinct()


def dois_by_role(index: DataFrame, dois: DataFrame) -> DataFrame:
    """Distinct catalogue DOIs that are a review (``peer-review``) or a reviewed work (``article``) of the index."""
    keys = role_keys(index, REVIEW_ROLE, WORK_ROLE)
    return keys.join(distinct_dois(dois), "doi", "left_semi").select("doi", "role")


def rows_in_catalog(index: DataFrame, dois: DataFrame, column: str) -> DataFrame:
    """Index rows whose ``column`` is a catalogue DOI; each kept row once."""
    keys = distinct_dois(dois).withColumnRenamed("doi", column)
    return index.join(keys, column, "left_semi").select(*index.columns)


def rows_fully_in_catalog(index: DataFrame, dois: DataFrame) -> DataFrame:
    """Index rows whose review and reviewed work are both catalogue DOIs."""
    return rows_in_catalog(rows_in_catalog(index, dois, "cited_doi"), dois, "citing_doi")


def catalog_gaps(index: DataFrame, dois: DataFrame) -> DataFrame:
    """Review and work DOIs of the index that no catalogue row has: ``role, doi, citations, url``.

    ``citations`` counts distinct OCIs and ``url`` is the smallest non-empty one of
    the DOI in that role.  Index rows are summed up per DOI before they meet the
    catalogue, so a heavily reviewed work is one row there.
    """
    ends = F.array(
        F.struct(F.lit("reviews").alias("role"), F.col("citing_doi").alias("doi"), "oci", F.col("citing_url").alias("url")),
        F.struct(F.lit("works").alias("role"), F.col("cited_doi").alias("doi"), "oci", F.col("cited_url").alias("url")),
    )
    known = index.select(F.inline(ends)).groupBy("role", "doi").agg(
        F.count_distinct("oci").alias("citations"), F.min(F.nullif("url", F.lit(""))).alias("url")
    )
    return known.join(distinct_dois(dois), "doi", "left_anti").select("role", "doi", "citations", "url")


def type_disagreements(catalog_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Distinct catalogue entries whose type contradicts the role of their DOI: ``id, type, doi, role``.

    A DOI that only reviews in the index should have the type ``peer review``, and
    one that is only reviewed any other.  DOIs with neither role or both are left out.
    """
    roles = role_keys(index, REVIEW_ROLE, WORK_ROLE).groupBy("doi").agg(F.min("role").alias("role"), F.max("role").alias("_other"))
    entries = catalog_rows.select("id", "type", extract_doi("id").alias("doi")).filter(F.col("doi") != "").distinct()
    is_review = F.col("type").eqNullSafe(F.lit("peer review"))
    found = entries.join(roles.filter(F.col("role") == F.col("_other")), "doi")
    return found.filter(is_review != (F.col("role") == REVIEW_ROLE)).select("id", "type", "doi", "role")


def catalog_size(dois: DataFrame) -> DataFrame:
    """One row: the number of catalogue DOI rows, repeats included."""
    return dois.agg(F.count(F.lit(1)).alias("rows"))


def _flag(index: DataFrame, dois: DataFrame, column: str, flag: str) -> DataFrame:
    found = distinct_dois(dois).select(F.col("doi").alias(column), F.lit(True).alias(flag))
    return index.join(found, column, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def with_catalog_flags(index: DataFrame, dois: DataFrame) -> DataFrame:
    """Index rows with ``work_found`` and ``review_found``: whether each end is a catalogue DOI."""
    return _flag(_flag(index, dois, "cited_doi", "work_found"), dois, "citing_doi", "review_found")


def catalog_coverage(index: DataFrame, dois: DataFrame) -> DataFrame:
    """For reviews and works: distinct DOIs (total), those in the catalogue and those not."""
    keys = role_keys(index, "reviews", "works")
    found = distinct_dois(dois).withColumn("found", F.lit(True))
    flagged = keys.join(found, "doi", "left")
    is_found = F.col("found").isNotNull()
    agg = flagged.agg(
        *[
            F.count_if((F.col("role") == role) & cond).cast("bigint").alias(f"{role}_{name}")
            for role in ("reviews", "works")
            for name, cond in (("total", F.lit(True)), ("found", is_found))
        ]
    )
    rows = []
    for role in ("reviews", "works"):
        total, hit = F.col(f"{role}_total"), F.col(f"{role}_found")
        for measure, count in (("total", total), ("found", hit), ("missing", F.greatest(total - hit, F.lit(0)))):
            rows.append(
                F.struct(
                    F.lit(role).alias("role"),
                    F.lit(measure).alias("measure"),
                    count.cast("bigint").alias("count"),
                    _share(count, total).alias("percent"),
                )
            )
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def coverage_funnel(index: DataFrame, dois: DataFrame) -> DataFrame:
    """Rows, works and reviews left when the work, and then both ends, must be in the catalogue."""
    flagged = with_catalog_flags(index, dois)
    work, both = F.col("work_found"), F.col("work_found") & F.col("review_found")
    agg = flagged.agg(
        F.count_if(work).cast("bigint").alias("work_rows"),
        F.count_distinct(F.when(work, F.col("cited_doi"))).alias("work_works"),
        F.count_distinct("oci").alias("_ocis"),
        F.count_if(both).cast("bigint").alias("both_rows"),
        F.count_distinct(F.when(both, F.col("cited_doi"))).alias("both_works"),
        F.count_distinct(F.when(both, F.col("citing_doi"))).alias("both_reviews"),
    )
    return agg.select(
        "work_rows",
        "work_works",
        _share(F.col("work_rows"), F.col("_ocis")).alias("work_pct"),
        "both_rows",
        "both_works",
        "both_reviews",
        F.try_divide(F.col("both_rows").cast("double"), F.col("both_works").cast("double")).alias(
            "both_rows_per_work"
        ),
    )


def catalog_coverage_by_venue(index: DataFrame, dois: DataFrame) -> DataFrame:
    """Per venue ('' when missing): distinct works and reviews, and those in the catalogue.

    Distinct counts per venue are computed by Spark's two-level distinct
    aggregation, which first groups by (venue, DOI), so a venue holding a large
    share of the index is spread over many tasks.
    """
    flagged = with_catalog_flags(index, dois).withColumn(
        "cited_venue", F.coalesce(F.col("cited_venue"), F.lit(""))
    )
    agg = flagged.groupBy("cited_venue").agg(
        F.count_distinct("cited_doi").alias("works"),
        F.count_distinct(F.when(F.col("work_found"), F.col("cited_doi"))).alias("works_found"),
        F.count_distinct("citing_doi").alias("reviews"),
        F.count_distinct(F.when(F.col("review_found"), F.col("citing_doi"))).alias("reviews_found"),
    )
    return agg.select(
        "cited_venue",
        "works",
        "works_found",
        _share(F.col("works_found"), F.col("works")).alias("works_pct"),
        "reviews",
        "reviews_found",
        _share(F.col("reviews_found"), F.col("reviews")).alias("reviews_pct"),
    )



def catalog_counts(index: DataFrame, dois: DataFrame, mode: str = "all") -> DataFrame:
    """One row: distinct reviews (``Peer Reviews``) and works (``Articles``) of the index found in the catalogue.

    ``mode`` is ``peer``, ``article`` or ``all``; a count not asked for is null.
    Both roles come from one pass over the catalogue's distinct DOIs.
    """
    if mode not in ("peer", "article", "all"):
        raise ValueError("mode must be 'peer', 'article' or 'all'")
    found = dois_by_role(index, dois)
    agg = found.agg(
        F.count_if(F.col("role") == REVIEW_ROLE).cast("bigint").alias("Peer Reviews"),
        F.count_if(F.col("role") == WORK_ROLE).cast("bigint").alias("Articles"),
    )
    peer = F.col("Peer Reviews") if mode in ("peer", "all") else F.lit(None).cast("bigint")
    article = F.col("Articles") if mode in ("article", "all") else F.lit(None).cast("bigint")
    return agg.select(peer.alias("Peer Reviews"), article.alias("Articles"))
