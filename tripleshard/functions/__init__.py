"""Column expressions for RDF terms, text lines and scores."""
