"""Jobs of (spark, folder): each reads the tables it needs from ``folder``
(``<folder>/<table>.parquet``), runs operators, and returns a DataFrame."""
