"""Turn database change logs into tables, joins and nested documents on Apache Spark."""

__version__ = "0.1.0"
