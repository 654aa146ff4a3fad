"""Income inequality measures and county-by-year panels on Apache Spark."""

__version__ = "0.1.0"
