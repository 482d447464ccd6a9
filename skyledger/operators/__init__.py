"""Reusable DataFrame operators: de-duplication, dense keys, date spines, runs,
data-quality checks, size-checked joins, statistics and graph labelling."""
