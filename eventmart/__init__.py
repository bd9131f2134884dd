"""A layered clickstream warehouse on PySpark, with downstream reports and models."""

__version__ = "0.1.0"
