"""linkwise: supervised link prediction over tables of papers and paper pairs, on Spark.

From a table of papers (text and a year) and tables of paper pairs, it builds
vocabularies and term counts, computes abstract distance, title distance and
year gap per pair, trains an elastic-net logistic regression, scores candidate
pairs, and evaluates the scores exactly against a known citation network.
"""

__version__ = "0.1.0"
