"""Reusable relational operators: matching, windows, aggregates and audits."""
