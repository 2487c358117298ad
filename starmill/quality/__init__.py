"""Data quality checks on the sources before a load and on the warehouse after it."""
