"""DataFrame-to-DataFrame operators: ingestion, panel building, profiling, screening, features, splits,
preprocessing, models and metrics."""
