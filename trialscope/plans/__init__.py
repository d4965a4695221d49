"""The analyses, as functions from DataFrames to a DataFrame, and runnable jobs over a table folder."""
