"""countwise: text counting and keyed-record processing on Spark.

Every job is a DataFrame transform: batch jobs read parquet tables, stream jobs
read the same tables with Structured Streaming, and both share the column
expressions in :mod:`countwise.functions` and the operators in
:mod:`countwise.operators`.
"""

__version__ = "0.1.0"
