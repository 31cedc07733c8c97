"""The character codebook behind OCIs.

Row ``n`` of a codebook (from 0) has the code ``'9' * (n div 90)`` followed by
``n mod 90`` in two digits, so no code is a prefix of another.  Characters the
codebook lacks get the codes of the rows that would follow its last row, in
code-point order, which keeps the encoding prefix-free and deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlink.functions.dois import non_empty
from peerlink.functions.oci import code_map_literal, doi_chars


def row_code(n) -> Column:
    """Code of codebook row ``n``: ``'9' * (n div 90)`` then ``n mod 90`` in two digits."""
    n = F.col(n) if isinstance(n, str) else n
    return F.concat(F.repeat(F.lit("9"), F.floor(n / 90).cast("int")), F.lpad((n % 90).cast("string"), 2, "0"))


def effective_codebook(codebook: DataFrame) -> DataFrame:
    """One code per non-empty character: that of its first row.

    Codes ascend in file order, and a longer code is always a later row, so the
    first row is the one with the smallest (length, code).
    """
    return (
        codebook.filter(non_empty("c"))
        .groupBy("c")
        .agg(F.min_by("code", F.struct(F.length("code"), F.col("code"))).alias("code"))
    )


def dois_chars(dois: DataFrame, *columns: str) -> DataFrame:
    """Distinct characters after the first three of the given DOI columns, as column ``c``.

    The characters of a row are only appended together; the distinct, a partial
    aggregate, removes repeats map-side.
    """
    empty = F.array().cast("array<string>")
    merged = F.concat(*[F.coalesce(doi_chars(c), empty) for c in columns])
    return dois.select(F.explode(merged).alias("c")).distinct()


def extend_codebook(codebook: DataFrame, chars: DataFrame) -> DataFrame:
    """The effective codebook plus new codes for the characters of ``chars`` it lacks.

    Returns ``(c, code, added)``.  New characters are taken in code-point order and
    numbered from the row count of ``codebook`` (empty and repeated rows included).
    The count and the numbering come from windows over the codebook rows and the
    new characters together; both are bounded by the alphabet, so the single
    window partition stays small.
    """
    known = effective_codebook(codebook)
    new = chars.select("c").filter(non_empty("c")).distinct().join(known.select("c"), "c", "left_anti")
    # A codebook row stands in the union as a null character, so counting nulls counts the codebook.
    rows = codebook.select(F.lit(None).cast("string").alias("c")).unionByName(new.select("c"))
    counted = rows.withColumn("_base", F.count_if(F.col("c").isNull()).over(Window.partitionBy()))
    numbered = counted.filter(F.col("c").isNotNull()).withColumn(
        "_n", F.row_number().over(Window.orderBy("c")) - 1 + F.col("_base")
    )
    added = numbered.select("c", row_code("_n").alias("code"), F.lit(True).alias("added"))
    return known.select("c", "code", F.lit(False).alias("added")).unionByName(added)


def codebook_map(codebook: DataFrame) -> Column:
    """The codebook as a lookup table for :func:`~peerlink.functions.oci.encode_doi`.

    It is collected and becomes a constant of the plan, whatever its size: a
    codebook has one row per character, so the alphabet bounds it, and not the number of DOIs.
    """
    return code_map_literal((r["c"], r["code"]) for r in codebook.select("c", "code").collect())
