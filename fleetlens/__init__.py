"""fleetlens: fleet telemetry analytics on Spark.

Sources read the sample table and landed CSV exports; operators are analyses
that take a canonical sample DataFrame and return a lazy DataFrame; plans wire
sources and operators into jobs; streaming keeps the processed table and
running summaries current as files land.
"""

__version__ = "0.1.0"
