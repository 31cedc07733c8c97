"""Author analyses over one row per review: counts, anonymity, distributions and bins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlink.functions.authors import author_count, author_missing, orcid_count
from peerlink.operators.ranking import global_rank, top_n


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def attach_authors(index: DataFrame, authors: DataFrame, key: str = "oci") -> DataFrame:
    """Left-join an author table that is unique by ``key``; nulls afterwards become 'n/a'.

    The index side wins on shared names, so only the author table's other columns
    are joined.  When it has none the join can neither add, drop nor change a row,
    and is left out.
    """
    extra = [c for c in authors.columns if c not in index.columns]
    joined = index.join(authors.select(key, *extra), key, "left").select(*index.columns, *extra) if extra else index
    strings = [f.name for f in joined.schema.fields if f.dataType.simpleString() == "string"]
    return joined.fillna("n/a", subset=strings)


def review_author_counts(reviews: DataFrame) -> DataFrame:
    """Per review: named authors (semicolons plus one, 0 when missing) and ORCID mentions."""
    return reviews.select(
        "citing_doi",
        author_count("author_info").alias("authors"),
        orcid_count("author_info").alias("orcids"),
    )


def anonymity_split(reviews: DataFrame) -> DataFrame:
    """Reviews with a known author string and without one, with shares of all reviews."""
    agg = reviews.agg(
        F.count_if(~author_missing("author_info")).cast("bigint").alias("known"),
        F.count(F.lit(1)).alias("all"),
    )
    rows = agg.select(
        F.explode(
            F.array(
                F.struct(F.lit("known").alias("status"), F.col("known").alias("count")),
                F.struct(F.lit("anonymous").alias("status"), (F.col("all") - F.col("known")).alias("count")),
            )
        ).alias("r"),
        "all",
    )
    return rows.select("r.status", "r.count", _share(F.col("r.count"), F.col("all")).alias("percent"))


def anonymity_by_venue(reviews: DataFrame) -> DataFrame:
    """Per venue ('n/a' when missing): anonymous, known, total and shares, plus a 'Total' row.

    The venue groups are aggregated once; the total row sums those groups, so it
    exists (with zeros) even when there are no reviews, and a venue titled
    'Total' stays its own row, told apart by ``is_total``.
    """
    venue = F.when(F.col("cited_venue").isNull() | (F.col("cited_venue") == ""), F.lit("n/a")).otherwise(
        F.col("cited_venue")
    )
    known = ~author_missing("author_info")
    groups = reviews.groupBy(venue.alias("cited_venue")).agg(
        F.count_if(~known).cast("bigint").alias("anonymous"),
        F.count_if(known).cast("bigint").alias("known"),
    )
    total = groups.agg(
        F.coalesce(F.sum("anonymous"), F.lit(0)).cast("bigint").alias("anonymous"),
        F.coalesce(F.sum("known"), F.lit(0)).cast("bigint").alias("known"),
    ).select(F.lit("Total").alias("cited_venue"), "anonymous", "known")
    rows = groups.withColumn("is_total", F.lit(False)).unionByName(total.withColumn("is_total", F.lit(True)))
    whole = F.col("anonymous") + F.col("known")
    return rows.select(
        "cited_venue",
        "is_total",
        "anonymous",
        "known",
        whole.alias("total"),
        _share(F.col("anonymous"), whole).alias("anonymous_pct"),
        _share(F.col("known"), whole).alias("known_pct"),
    )


def top_known_author_venues(by_venue: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` venues with most signed reviews, without the total row; ties by title."""
    venues = by_venue.filter(~F.col("is_total"))
    return top_n(venues, n, [F.desc("known"), F.asc("cited_venue")], ["cited_venue", "known", "known_pct"])


def author_count_stats(counts: DataFrame) -> DataFrame:
    """Mean, sample standard deviation and exact median of authors per review.

    The exact median keeps a value-to-count map, bounded by the number of distinct
    author counts, not by the number of reviews.
    """
    return counts.agg(
        F.avg("authors").cast("double").alias("mean"),
        F.stddev_samp("authors").cast("double").alias("stddev"),
        F.median("authors").cast("double").alias("median"),
    )


def count_distribution(counts: DataFrame, column: str, minimum: int | None = None) -> DataFrame:
    """Reviews per distinct value of ``column``, optionally from ``minimum`` up."""
    df = counts if minimum is None else counts.filter(F.col(column) >= minimum)
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("reviews"))


def _bin_label(edges: list[int]) -> tuple[Column, Column, Column]:
    """(lo, hi, label) of the ``[lo, hi)`` bin that ``authors`` falls in; null outside every bin."""
    lo = hi = label = None
    for a, b in zip(edges[:-1], edges[1:]):
        cond = (F.col("authors") >= a) & (F.col("authors") < b)
        lo = (F.when(cond, F.lit(a)) if lo is None else lo.when(cond, F.lit(a)))
        hi = (F.when(cond, F.lit(b)) if hi is None else hi.when(cond, F.lit(b)))
        text = f"[{a}, {b})"
        label = (F.when(cond, F.lit(text)) if label is None else label.when(cond, F.lit(text)))
    if lo is None:
        return F.lit(None).cast("bigint"), F.lit(None).cast("bigint"), F.lit(None).cast("string")
    return lo.cast("bigint"), hi.cast("bigint"), label


def author_count_bins(distribution: DataFrame, edges: list[int], basis: str = "all") -> DataFrame:
    """Reviews per ``[lo, hi)`` bin of author counts, empty bins kept, with a share.

    ``distribution`` is ``(authors, reviews)``.  The share's base is all reviews for
    ``basis='all'`` and the binned reviews for ``basis='binned'``.  Reviews are
    summed per bin in one aggregate (one group per bin plus one for the rest);
    the bins come from the ``edges`` parameter, so the final window runs over a
    handful of rows.
    """
    if basis not in ("all", "binned"):
        raise ValueError("basis must be 'all' or 'binned'")
    edges = [int(e) for e in edges]
    pairs = [(a, b) for a, b in zip(edges[:-1], edges[1:]) if a < b]
    bins = distribution.sparkSession.createDataFrame(
        [(f"[{a}, {b})", a, b) for a, b in pairs], "label STRING, lo BIGINT, hi BIGINT"
    )
    lo, _, _ = _bin_label(edges)
    groups = distribution.groupBy(lo.alias("lo")).agg(F.sum("reviews").cast("bigint").alias("reviews"))
    rows = bins.join(groups.filter(F.col("lo").isNotNull()), "lo", "left").select(
        "label", "lo", "hi", F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews")
    )
    outside = groups.filter(F.col("lo").isNull()).select(
        F.lit(None).cast("string").alias("label"), "lo", F.lit(None).cast("bigint").alias("hi"), "reviews"
    )
    whole = Window.partitionBy()
    counted = F.col("reviews") if basis == "all" else F.when(F.col("lo").isNotNull(), F.col("reviews"))
    based = rows.unionByName(outside).withColumn("_base", F.coalesce(F.sum(counted).over(whole), F.lit(0)))
    return based.filter(F.col("lo").isNotNull()).select(
        "label", "lo", "hi", "reviews", _share(F.col("reviews"), F.col("_base")).alias("percent")
    )


def share_within_bin(distribution: DataFrame, edges: list[int]) -> DataFrame:
    """Each author count's share of the reviews in its ``[lo, hi)`` bin; null outside the bins.

    The window runs over the distribution, one row per distinct author count, so
    each bin's partition is small.
    """
    _, _, label = _bin_label([int(e) for e in edges])
    df = distribution.withColumn("label", label)
    bin_total = F.sum("reviews").over(Window.partitionBy("label"))
    return df.select(
        "authors",
        "reviews",
        "label",
        F.when(F.col("label").isNotNull(), _share(F.col("reviews"), bin_total)).alias("share"),
    )


def reviews_by_author_count(counts: DataFrame, min_authors: int = 100, by: str = "authors") -> DataFrame:
    """Reviews with at least ``min_authors`` authors, ranked by ``by`` (``authors`` or ``orcids``), ties by DOI.

    ``min_authors=0`` ranks every review.
    """
    if by not in ("authors", "orcids"):
        raise ValueError("by must be 'authors' or 'orcids'")
    kept = counts.filter(F.col("authors") >= min_authors)
    return global_rank(kept, [F.desc(by), F.asc("citing_doi")], ["citing_doi", "authors", "orcids"])


def anonymity_by_year(reviews: DataFrame) -> DataFrame:
    """Per year of review creation: reviews, signed reviews and the signed share."""
    head = F.substring("citing_date", 1, 4)
    year = F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))
    agg = reviews.groupBy(year.alias("year")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(~author_missing("author_info")).cast("bigint").alias("known"),
    )
    return agg.select("year", "reviews", "known", _share(F.col("known"), F.col("reviews")).alias("known_pct"))


def orcid_share_by_venue(reviews: DataFrame) -> DataFrame:
    """Per venue ('n/a' when missing): reviews, reviews naming at least one ORCID, and their share."""
    venue = F.when(F.col("cited_venue").isNull() | (F.col("cited_venue") == ""), F.lit("n/a")).otherwise(
        F.col("cited_venue")
    )
    agg = reviews.groupBy(venue.alias("cited_venue")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(orcid_count("author_info") > 0).cast("bigint").alias("with_orcid"),
    )
    return agg.select(
        "cited_venue", "reviews", "with_orcid", _share(F.col("with_orcid"), F.col("reviews")).alias("orcid_pct")
    )
