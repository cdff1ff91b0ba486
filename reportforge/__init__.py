"""reportforge: batch and streaming analytics jobs written as Spark DataFrame plans.

The library covers five families of jobs over raw exports:

* business and review reports (rankings, joins, per-key statistics),
* bike-trip reports over a keyed trip table,
* text profiling (opinion and part-of-speech lexicons, tokens, palindromes),
* link-graph analytics (degrees, PageRank, components, triangles),
* model training and evaluation with ``pyspark.ml`` (ALS, trees, boosting, k-means, PCA).

Every public function takes DataFrames or paths and returns a lazy DataFrame,
so Catalyst sees one plan per report and the caller decides when to act.
"""

__all__ = ["session"]
