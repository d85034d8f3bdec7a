"""Generate populations, aggregate them into per-country reports and deliver the reports with Apache Spark."""

__version__ = "0.1.0"
