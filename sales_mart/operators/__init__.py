"""Reusable DataFrame operators: star schema, day slicing, incremental loads, ranking, graph."""
