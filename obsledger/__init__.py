"""obsledger: incremental, versioned maintenance of measurement observations on Spark.

Raw uploads are admitted into an ordered action log; interval algebra over that log tells
each analyzer which time ranges or uploads it must recompute; the loaded inputs are
validated and merged into an observation store that never deletes and keeps every row's
lineage and validity history.

Modules:
    operators   interval algebra, staleness, validation, merge and store views
    sources     table and payload readers, upload selection
    functions   column expressions shared by the operators
    plans       one callable per query: (spark, root) -> DataFrame
    streaming   Structured Streaming versions of admission, marking and staleness
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
