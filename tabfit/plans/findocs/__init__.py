"""Financial document exports, read as strings to avoid type conversion."""
