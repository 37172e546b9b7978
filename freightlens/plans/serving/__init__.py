"""Keyed serving tables for the operational application."""
