"""Labelling, CSV and lake export, and incremental refresh for the three training datasets (slices)."""
