"""Spark-native analytics for daily trending-video deliveries.

The package turns raw daily trending lists and per-market category documents
into a cleaned and enriched row set, an incrementally loaded fact table,
channel and category dimensions, a versioned channel history, analytic marts
and data-quality checks.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans the work and the
same code runs on a laptop or a large cluster.

Layout:

* ``functions``  - column expressions: keys, labels, calendar helpers.
* ``sources``    - declared-schema readers and table writers (overwrite,
  partition append, keyed upsert).
* ``operators``  - the transformations: staging, fact, dimensions, marts,
  history, quality checks and analyses.
* ``plans``      - runnable jobs that read a data folder, call the operators
  and write tables.
* ``streaming``  - Structured Streaming versions of the fact load and of two
  running profiles.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
