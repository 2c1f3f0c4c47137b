"""Readers and writers for RDF text, graph tables, metrics, indexes and partitioned stores."""
