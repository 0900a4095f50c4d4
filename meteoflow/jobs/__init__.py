"""Named jobs: each takes ``(spark, root)``, loads the tables under ``root``
and returns its result as a DataFrame. ``save_*`` functions write results in
the delivered formats. SQL constants beside a job state the same result in
plain SQL over the tables (registered as views under their names); the test
suite runs them in DuckDB and compares.
"""
