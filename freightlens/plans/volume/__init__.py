"""Booking volume analysis: lanes, customers, capacity, lead time and seasonality."""
