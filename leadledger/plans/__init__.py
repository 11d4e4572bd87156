"""Reconciliation jobs and reports.

Each public job comes in two layers: a DataFrame function (tables in,
DataFrame out, the period as an argument) that holds the logic, and a thin
entry of the same purpose taking (spark, data_dir) that scans the tables and
picks the default period.
"""
