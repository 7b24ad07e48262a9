"""marketlens: marketplace analytics on Spark DataFrames.

The package turns the nine raw tables of an online marketplace (orders,
items, customers, sellers, products, payments, reviews, category names and
zip-code points) into data-quality audits, revenue and customer analytics,
payment analysis, a persistent delivery audit and dashboard marts.

Layout:

* ``sources``   - declared schemas, table loading, CSV ingest, the validated
  warehouse load and versioned snapshot storage.
* ``functions`` - column expressions: exact half-up rounding, elapsed days,
  month labels, delivery flags and RFM segment rules.
* ``operators``  - general DataFrame operators: exact distributed tiles,
  ranks and percentiles, null and duplicate profiles, shares of total.
* ``plans``     - the marketplace queries built from those pieces.
* ``streaming`` - Structured Streaming jobs that keep results current as
  rows arrive.

``marketlens.catalog.all_jobs()`` names every query as a function of
(spark, tables folder); ``python -m marketlens QUERY TABLES OUTPUT`` runs one
and stores its result.
"""

__version__ = "0.1.0"
