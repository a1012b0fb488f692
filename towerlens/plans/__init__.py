"""Compositions of operators: the vacancy list, the report, changes, audits and statistics."""
