"""ratingseg: segment the users of a rating service by how they rate.

The library loads ratings, users and movies (from Parquet or from the classic
tab/pipe and '::' text layouts), profiles them, builds 27 behavioural and
demographic features per user, standardises them, clusters users with k-means
and describes each segment.  Every step is a function that takes and returns
Spark DataFrames, so Catalyst plans the whole job and nothing but model-sized
values (scaler statistics, centroids, metrics) ever reaches the driver.
"""

from ratingseg.functions.genres import FEATURE_COLUMNS, GENRES, PREF_COLUMNS

__all__ = ["FEATURE_COLUMNS", "GENRES", "PREF_COLUMNS"]
