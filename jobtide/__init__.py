"""Job-market analytics on Spark: builds reports and models from a job board's export and feed."""

__version__ = "0.1.0"
