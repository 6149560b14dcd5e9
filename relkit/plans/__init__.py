"""Ready-made jobs: each takes (spark, tables_dir) plus optional parameters,
reads the service's tables from ``tables_dir`` and returns a DataFrame."""
