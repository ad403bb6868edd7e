"""Invoice extraction, loading, audit, classification and lookup as Spark jobs."""

__version__ = "0.1.0"
