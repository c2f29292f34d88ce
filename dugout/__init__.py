"""dugout: career profiles from season-level baseball facts, built as Spark DataFrame plans.

The package turns raw season tables (batting, pitching, fielding, value-provider
tables, honours) into one profile per qualifying player.  Every operator takes and
returns DataFrames or Columns and is written with built-in Spark expressions, so the
same plan runs on a laptop and on a cluster.

Layout:
    sources/    declared schemas, table readers, CSV/JSON sources and sinks
    functions/  scalar Column expressions (names, keys, codes, rounding)
    operators/  reusable DataFrame operators (cohorts, careers, linkage, ...)
    plans/      jobs that compose operators over a folder of input tables
    streaming/  incremental jobs on Structured Streaming
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
