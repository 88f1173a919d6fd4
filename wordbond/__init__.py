"""wordbond: collocation extraction on Spark.

Finds the word pairs that occur together more often than chance, per decade, in
bigram shard files, raw documents or scanned book pages.  Every step is a
DataFrame -> DataFrame function built from Spark's own column expressions, so
Catalyst plans the whole job and the work is spread over the cluster.

Packages:
  functions  column expressions (trimming, strict number parsing, tokens, Java number text)
  sources    readers for the input tables and for keyed-text stage files
  operators  the relational steps: parse, clean, count, marginals, score, threshold, order
  plans      whole jobs: a collocation run, request batches, stage restarts, analyses
  streaming  the same counting kept current over a stream of shard lines
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
