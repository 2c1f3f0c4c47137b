"""End-to-end jobs composed from the operators: profiling, partition design, partitioning, store reads and maintenance."""
