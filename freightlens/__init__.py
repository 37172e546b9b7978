"""Booking volume and booking quality analytics for freight forwarders, on Apache Spark."""

__version__ = "0.1.0"
