"""Column expressions.  Each takes and returns a ``Column`` and compiles to JVM built-ins."""

from peerlink.functions.authors import author_count, author_missing, format_authors, orcid_count
from peerlink.functions.dates import created_date, date_precision, parse_partial_date, with_time_span
from peerlink.functions.dois import doi_tail, extract_doi, non_empty, normalize_doi
from peerlink.functions.oci import encode_doi, oci
from peerlink.functions.rdf import escape_iri, ntriples_line
from peerlink.functions.venues import issn_part, split_issn, venue_label

__all__ = [
    "author_count",
    "author_missing",
    "format_authors",
    "orcid_count",
    "created_date",
    "date_precision",
    "parse_partial_date",
    "with_time_span",
    "doi_tail",
    "extract_doi",
    "non_empty",
    "normalize_doi",
    "encode_doi",
    "oci",
    "escape_iri",
    "ntriples_line",
    "issn_part",
    "split_issn",
    "venue_label",
]
