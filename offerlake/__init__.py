"""Voucher targeting and advertising analytics for a mobile operator, on Apache Spark."""

__version__ = "0.1.0"
