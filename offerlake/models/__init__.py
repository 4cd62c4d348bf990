"""Machine learning models, each evaluated on held-out data."""
