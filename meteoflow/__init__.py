"""meteoflow: weather-station analytics as Spark DataFrame jobs.

Layers:

* ``sources``   – typed readers for tables and delivered ``;`` text, writers for
  tuple-line and CSV outputs, and an append-only versioned result table.
* ``functions`` – column expressions (calendar fields, great-circle distance,
  seasonal and clock gaps, Gaussian kernels, exact sums and rounding).
* ``operators`` – reusable DataFrame -> DataFrame steps (filters, joins,
  aggregates, extremes, ordering, de-duplication).
* ``plans``     – the analyses themselves, composed from operators.
* ``streaming`` – Structured Streaming versions of the incremental analyses.
* ``jobs``      – one function per named job taking ``(spark, root)``: it loads
  the tables under ``root`` and returns the analysis as a DataFrame.
"""

__version__ = "0.1.0"
