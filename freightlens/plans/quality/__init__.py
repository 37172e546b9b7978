"""Booking quality analysis: the sources and cost of manual corrections."""
