"""One callable per query, each ``(spark, root) -> DataFrame``.

``root`` is the folder holding the store's tables as ``<name>.parquet``. The callables set
the session time zone to UTC, read the tables they need and return a lazy DataFrame.
"""
