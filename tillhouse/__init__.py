"""Sales analytics on PySpark: from a log of JSON sale events to tables, reports and models."""

__version__ = "0.1.0"
