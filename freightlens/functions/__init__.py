"""Row-level rules and business measures as column expressions.

They use only built-in functions, so they run inside the JVM in both batch and streaming queries.
"""
