"""RDF terms: IRI escaping and N-Triples serialisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlink.functions._util import as_col

# Characters that may not appear in an N-Triples IRI: controls and space,
# and the marks < > " { } | ^ ` and backslash.
_IRI_ILLEGAL = r'[\x00-\x20<>"{}|^`\\]'


def escape_iri(c) -> Column:
    """Percent-encode, as UTF-8, every character that is illegal in an IRI."""
    c = as_col(c)
    encoded = F.array_join(
        F.transform(
            F.split(c, ""),
            lambda ch: F.when(ch.rlike(_IRI_ILLEGAL), F.concat(F.lit("%"), F.hex(ch))).otherwise(ch),
        ),
        "",
    )
    return F.when(c.rlike(_IRI_ILLEGAL), encoded).otherwise(c)


def escape_literal(c) -> Column:
    """Escape literal text for N-Triples: backslash, double quote, newline, carriage return."""
    c = as_col(c)
    for search, repl in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r")):
        c = F.replace(c, F.lit(search), F.lit(repl))
    return c


def ntriples_line(subject, predicate, obj, datatype) -> Column:
    """One N-Triples statement; the object is an IRI when ``datatype`` is null, else a typed literal."""
    subject, predicate, obj, datatype = map(as_col, (subject, predicate, obj, datatype))
    term = F.when(datatype.isNull(), F.concat(F.lit("<"), obj, F.lit(">"))).otherwise(
        F.concat(F.lit('"'), escape_literal(obj), F.lit('"^^<'), datatype, F.lit(">"))
    )
    return F.concat(F.lit("<"), subject, F.lit("> <"), predicate, F.lit("> "), term, F.lit(" ."))
