"""A sales and finance warehouse on Spark, with the training slices and models derived from it."""

__version__ = "0.1.0"
