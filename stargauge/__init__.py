"""Rating analytics on Spark: load ratings, create holdout splits, fit and evaluate bias models."""

__version__ = "0.1.0"
