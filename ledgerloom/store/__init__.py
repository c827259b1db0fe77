"""Plain Parquet storage that jobs publish to and resume from."""
