"""Reading, typing, cleaning and profiling of the raw source exports."""
