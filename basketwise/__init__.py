"""Repeat-purchase (next-basket) analytics on Spark.

The library turns raw order histories -- orders, the products of each order
and the product catalogue -- into profiling reports, a user-by-product feature
table, labelled training sets, reorder models, and a per-order basket choice
that maximises expected F1.  Every step is a DataFrame-to-DataFrame function,
so Catalyst plans each job as one query.

Subpackages:

* ``sources``   -- declared schemas, typed reads, cleaning, sinks and
  versioned publishing.
* ``functions`` -- column expressions: eval_set normalisation, the stand-in
  scorer, F-scores and the expected-F1 array expressions.
* ``operators`` -- features, profiling, catalogue analysis, candidates,
  scaling, metrics, decisions and models.
* ``plans``     -- whole jobs taking ``(spark, data_dir)``, one per report.
* ``streaming`` -- Structured Streaming versions of ingest and counters.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
