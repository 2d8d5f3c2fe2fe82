"""A change data capture (CDC) lakehouse for an online exam service, built on PySpark."""

__version__ = "0.1.0"
