"""DataFrame building blocks: cleaning, profiling, splitting, encoding, models, metrics."""
