"""N-Triples documents: written by every task in parallel, read back line by line.

N-Triples is line-oriented and a subset of Turtle, so the part files of the
output folder, concatenated in any order, form one valid Turtle document; no
single task has to gather all triples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlink.functions.rdf import ntriples_line

_LINE = r'^<([^>]*)> <([^>]*)> (?:<([^>]*)>|"((?:[^"\\]|\\.)*)"\^\^<([^>]*)>) \.$'


def write_ntriples(triples: DataFrame, path: str) -> None:
    """Write one N-Triples statement per row under ``path``; an existing document is refused."""
    lines = triples.select(ntriples_line("subject", "predicate", "object", "datatype").alias("value"))
    lines.write.mode("errorifexists").text(path)


def _unescape(c):
    """Undo string escapes in one pass: a backslash and what follows it are read together."""
    parts = F.regexp_extract_all(c, F.lit(r"(?s)\\.|[^\\]+"), F.lit(0))
    one = lambda p: F.when(p == "\\n", "\n").when(p == "\\r", "\r").when(p.startswith("\\"), F.substring(p, 2, 1)).otherwise(p)
    return F.array_join(F.transform(parts, one), "")


def read_ntriples(spark: SparkSession, path: str) -> DataFrame:
    """Parse an N-Triples document written by :func:`write_ntriples` into triple rows.

    Lines that are not statements of that form raise, so a damaged document
    cannot pass silently.
    """
    lines = spark.read.text(path).filter(F.trim("value") != "")
    parsed = lines.select(
        F.when(F.col("value").rlike(_LINE), F.col("value")).otherwise(
            F.raise_error(F.concat(F.lit("not an N-Triples statement: "), F.col("value")))
        ).alias("value")
    )
    iri_obj = F.regexp_extract("value", _LINE, 3)
    literal = F.regexp_extract("value", _LINE, 4)
    datatype = F.regexp_extract("value", _LINE, 5)
    is_literal = datatype != ""
    return parsed.select(
        F.regexp_extract("value", _LINE, 1).alias("subject"),
        F.regexp_extract("value", _LINE, 2).alias("predicate"),
        F.when(is_literal, _unescape(literal)).otherwise(iri_obj).alias("object"),
        F.when(is_literal, datatype).alias("datatype"),
    )


def write_turtle(triples: DataFrame, path: str) -> None:
    """Write the triples as a Turtle document: N-Triples statements, which are valid Turtle."""
    write_ntriples(triples, path)
