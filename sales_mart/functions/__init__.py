"""Column expressions: calendar attributes, geography and text."""
