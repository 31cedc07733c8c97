"""Readers and writers: project tables, dump archive members, CSV stage tables, N-Triples."""
