"""Continuous and incremental maintenance of per-dealer activity as invoice lines arrive."""
