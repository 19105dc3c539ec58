"""Column expressions: quality predicates, enrichments and hashes."""
