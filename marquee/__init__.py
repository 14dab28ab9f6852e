"""marquee: Spark-native analytics over a film catalogue and its vote log.

The package is organised by layer:

* ``marquee.sources``   - reading the raw tables with their declared schemas,
  validating them, and writing results as delimited text.
* ``marquee.functions`` - reusable column expressions (tokenising packed
  lists, decade labels, white-space normalisation, Bayesian scores).
* ``marquee.operators`` - generic ``DataFrame -> DataFrame`` operators that
  take column names as parameters (grouped top-k, maxima with ties,
  weighted ranking, co-occurrence, result reconciliation, graph walks,
  sketches).
* ``marquee.plans``     - the catalogue jobs: each takes ``(spark, base, ...)``
  where ``base`` is the folder holding the tables, and returns a DataFrame.
* ``marquee.streaming`` - Structured Streaming jobs over the vote log and the
  catalogue, with checkpointed, restart-safe sinks.
"""

__version__ = "0.1.0"
