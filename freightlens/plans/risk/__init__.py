"""Predict at booking time which bookings will need manual correction."""
