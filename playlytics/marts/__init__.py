"""Data marts: daily aggregates of warehouse listens, exposed as DataFrames and SQL views."""
