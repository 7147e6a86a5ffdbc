"""The analyses and reports, each a function from DataFrames to a lazy DataFrame."""

from spokewise.reference import reference_sql, reference_sql_names

__all__ = ["reference_sql", "reference_sql_names"]
