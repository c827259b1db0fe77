"""Read source tables from files or a database, and build and archive their extracts."""
