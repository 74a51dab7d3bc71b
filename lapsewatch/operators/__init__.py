"""Per-dealer features, labels, statistics and screens, each a DataFrame plan."""
