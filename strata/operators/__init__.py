"""Reusable DataFrame -> DataFrame operators: cleaning, profiling, joins and
aggregates, balanced windows and text features."""
