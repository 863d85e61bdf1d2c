"""tollworks: analytics for a toll-tag business as composable Spark DataFrame jobs.

Subpackages:
  sources    declared input schemas, readers and writers (Parquet, CSV, JDBC, text)
  functions  column functions (tax-id keys, slugs, date boundaries, safe ratios)
  operators  general operators (as-of lookups, global numbering, exact quantiles,
             per-group top-N, profiling, classification metrics)
  plans      the workloads: tag replacement, credit features, profiling, scorecard,
             market share, enrichment, lifecycle reports
  model      the late-repayment model: preparation, training, evaluation, explanation
  streaming  the tag score log and the message feed as Structured Streaming jobs
"""

__version__ = "0.1.0"
