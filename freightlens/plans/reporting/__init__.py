"""Reporting: headline KPIs, dashboards and answers to business questions."""
