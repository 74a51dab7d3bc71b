"""Column-level building blocks: parsing of raw export text, day arithmetic, shared predicates."""
