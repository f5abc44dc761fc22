"""Movie-rating analytics on Spark: load, split, explore, model, evaluate and serve."""

__version__ = "0.1.0"
