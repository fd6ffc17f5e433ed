"""provena: assess and curate a directory of self-reported facility records on Spark.

The library turns a raw facility directory and its child lists (equipment,
specialties) into a scorecard, serves search pages and detail records, turns
records into cited claims, and applies the curation logs kept by a review
desk (notes, score overrides, shortlists, review decisions).  Every operation
is a DataFrame transformation over whole tables, so the same code runs on a
laptop and on a large cluster.

Layout:

* ``sources``   -- declared table schemas, readers and snapshot writers.
* ``functions`` -- Column expressions (presence tests, score arithmetic, text).
* ``operators`` -- reusable DataFrame operators (dedup, latest-per-key,
  skew-safe ranking, child aggregation, keyed sets, connected components).
* ``plans``     -- the queries and jobs, one function per query taking
  ``(spark, folder)``; DuckDB SQL that states the same result sits beside
  them in ``*_sql.py`` modules.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
