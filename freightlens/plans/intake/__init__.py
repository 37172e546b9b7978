"""Source data intake: profiling, audits, duplicate detection, late-arriving records and exports."""
