"""Ad-click fraud analytics on Spark: validation, features, click graphs, models, serving and drift."""

__version__ = "0.1.0"
