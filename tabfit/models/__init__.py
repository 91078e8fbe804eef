"""Model training, tuning, persistence and scoring for tabular data."""
