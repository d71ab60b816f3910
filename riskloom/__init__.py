"""Monthly credit-risk feature stores, model governance, scoring and monitoring on Spark."""

__version__ = "0.2.0"
