"""classbook: turn wide, untidy roster files into a checked relational model on Spark.

Modules:
    functions   scalar column rules (null reading, email cleaning, dates)
    operators   DataFrame operators (gap-free ids, reshaping, joins, checks, graphs)
    sources     readers and writers (Parquet, CSV, JDBC, publishable folders)
    plans       the model build, reports, checks, load jobs and analyses
    streaming   incremental ingestion and running summaries
"""

__version__ = "0.1.0"
