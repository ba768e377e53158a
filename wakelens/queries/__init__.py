"""Predefined queries. Each takes ``spark`` and ``data_dir`` (a folder of Parquet tables) and returns a DataFrame."""
