"""Score, group and rank small areas against ordered user preferences on Spark.

The package turns a table of form submissions into ranked place recommendations:
it reads the area indicator export, the feature catalog, a postal-code crosswalk
and landed survey records, validates and resolves requests, scores every area
with a weighted multi-criteria score, finds economic peer groups with PCA and
k-means, and builds the profile, histogram and map-layer tables that explain
the results.  Every operator takes and returns Spark DataFrames.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
