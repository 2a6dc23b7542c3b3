"""ordercraft: order analytics for messy, multi-currency shop data on Spark.

The library lands order lines delivered as JSON pages, profiles their quality,
types and de-duplicates them into a clean line table, converts amounts to EUR
with an as-of join against daily exchange rates, and publishes customer-spend
and country-revenue reports with a refresh log and freshness checks.

Layout:

* ``functions``  Column expressions: text patterns, typing rules, money rounding.
* ``sources``    Table storage (atomic replace, append) and JSON page/payload decoding.
* ``operators``  DataFrame -> DataFrame operators: cleaning, as-of conversion,
                 reports, profiling probes, rate handling, monitoring, sketches,
                 identity resolution.
* ``plans``      Jobs over a folder of tables: each takes ``(spark, root)`` and
                 returns a DataFrame, or runs a publish step.
* ``streaming``  Structured Streaming versions of landing, cleaning and reports.
"""

__version__ = "0.1.0"
