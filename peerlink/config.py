"""Constants shared by the jobs.  Every one of them is also a parameter where it is used."""

# Supplier prefix written in front of every encoded DOI of an open citation identifier.
OCI_SUPPLIER_PREFIX = "020"

# Default provenance of the index rows: the agent that made the dump available
# (the torrent page of the Crossref April 2023 public data file) and the primary
# source (the DOI of that data file).
DEFAULT_PROV_AGENT = "https://academictorrents.com/details/d9e554f4f0c3047d9f49e448a7004f7aa1701b69"
DEFAULT_SOURCE = "https://doi.org/10.13003/8wx5k"

# A fixed generation time keeps the index reproducible; pass ``utc_now_iso()`` for the run time.
DEFAULT_PROV_DATE = "2024-01-01T00:00:00Z"

# Base of the citation IRIs in the RDF output.
DEFAULT_BASE_URL = "https://example.org/index/"

# RDF vocabularies used by the triples.
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
CITO = "http://purl.org/spar/cito/"
PROV = "http://www.w3.org/ns/prov#"
XSD = "http://www.w3.org/2001/XMLSchema#"

# Text written for a time span that cannot be computed.
INVALID_DATES = "Invalid dates"


def utc_now_iso() -> str:
    """The current UTC time as ISO text ending in ``Z``, for a run-time ``prov_date``."""
    from datetime import datetime, timezone

    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat() + "Z"
