"""Cross-dataset data quality checks to run before loading files or encoding columns."""
