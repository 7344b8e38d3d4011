"""blotter: Spark-native loading, modelling and checking of public incident records.

The package keeps one raw table of incidents current from a paged daily feed
(full loads, cursor-based incremental upserts, or a chunked stream), derives a
typed staging view, a row-level fact table and a family of aggregate reports,
and evaluates declared data-quality rules on all of them.

Layout:

* ``functions`` - column expressions (parsing, text normalisation, exact rates).
* ``sources`` - feed and table readers, snapshot tables that are published
  atomically.
* ``operators`` - reusable DataFrame operators: grouped counts, ranking,
  period-over-period change, gap filling, the upsert merge, version picking and
  quality checks.
* ``plans`` - the named jobs built from those operators: staging, reports,
  ingest, history, feed audits, refresh.
* ``streaming`` - Structured Streaming variants of the load and of the
  incident counts.
"""

__version__ = "0.1.0"
