"""Schema-aware profiling and partitioning of large RDF graphs on PySpark."""
