"""End-to-end jobs: feature matrices, model training, scoring, explanation and experiments."""
