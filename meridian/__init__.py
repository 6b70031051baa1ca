"""Spark-native product popularity and outlier-tolerant k-center clustering.

Two families of DataFrame operators:

* retail popularity: distinct buyers per product over a sales log, with the
  filters, rankings, per-country and per-period views a shop needs, plus
  ingestion of raw drop files and streaming upkeep;
* robust metric clustering: distance joins, farthest-first traversal,
  weighted coresets, weighted k-center with z outliers, and scoring.

Every operator takes and returns DataFrames, so Catalyst plans the work and
Spark distributes it. Modules:

``meridian.sources``    typed readers for tables and raw text lines
``meridian.functions``  column expressions (distances, validity, parsing, ranks)
``meridian.operators``  the relational operators
``meridian.plans``      end-to-end jobs that read tables and write results
``meridian.streaming``  Structured Streaming versions of the popularity jobs
"""

__version__ = "0.1.0"
