"""Sales-tax analytics for vending and retail sales on Apache Spark."""

__version__ = "0.1.0"
