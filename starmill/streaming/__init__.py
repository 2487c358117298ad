"""Streaming jobs that keep the warehouse, labels and lake up to date, as an alternative to polling."""
