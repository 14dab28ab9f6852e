"""Generic ``DataFrame -> DataFrame`` operators, parameterised by column names.

* ``grouping``     - distinct values, value counts, bucketed counts and shares
* ``topk``         - maxima with ties, one row per group, top-k overall and per group, lookups
* ``weighted``     - vote-weighted means and Bayesian weighted rankings
* ``cooccurrence`` - anchored queries over a member-item credit graph
* ``pairs``        - member pairs sharing at least t items (prefix-filtered, exact)
* ``graph``        - hop distances and connected components over a bipartite graph
* ``tokens``       - counts and numbered steps over lists packed as delimited text
* ``numbering``    - dense row positions in a total order without a single-task window
* ``reconcile``    - bag and positional differences, previews and verdicts of two results
* ``sketches``     - HyperLogLog distinct counts, quantile summaries, mergeable frequent items
"""
