"""Operators over log lines, the log table and request tables."""
