"""Command-line interface: ``python -m tabfit JOB INPUT OUTPUT [options]``."""
