"""Model training, persistence and selection on MLlib."""
