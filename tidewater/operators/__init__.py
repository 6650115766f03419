"""Relational operators over DataFrames: aggregates, windows, joins, set
operations, change application, log maintenance, table upkeep and models."""
