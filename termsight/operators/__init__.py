"""DataFrame operators: de-duplication, ranking, profiling, encoders, neighbours, metrics."""
