"""DataFrame transformations for graphs, statistics, fragments, routing and reads."""
