"""wayfare: an arrivals warehouse on Apache Spark.

Raw traveller-arrival extracts, SAS code-label files, city demographics,
airport listings and city temperature histories are conformed into nine
typed, checked warehouse tables, and analysed with Spark DataFrame jobs.

Sub-packages:

* ``sources``   - readers for the raw inputs with declared schemas.
* ``functions`` - column expressions (date decoding, rounding casts, text
  splitting, great-circle distance).
* ``operators`` - reusable DataFrame operators (code-label extraction,
  latest-delivery selection, bounded broadcast joins, quality checks,
  connected components).
* ``plans``     - the loads, the warehouse writes and the analytical queries.
* ``streaming`` - Structured Streaming ingest and monitors of extract files.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
