"""How far two clusterings of the same users agree."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingseg.operators.clustering import _nearest_kernel
from ratingseg.operators.scaling import Z_COLUMNS


def adjusted_rand_index(sizes: Iterable[tuple[int, int, int]]) -> float | None:
    """Agreement of two clusterings from the number of users in each pair of clusters (first, second, users).

    1.0 when both group the users alike, about 0 when they agree only by
    chance, None without users.  Cluster numbers play no part.
    """
    first, second, together, users = Counter(), Counter(), 0, 0
    for a, b, n in sizes:
        first[a] += n
        second[b] += n
        together += comb(n, 2)
        users += n
    if not users:
        return None
    pairs_a, pairs_b = (sum(comb(n, 2) for n in side.values()) for side in (first, second))
    # exact whole numbers up to the last division
    expected, most = 2 * pairs_a * pairs_b, (pairs_a + pairs_b) * comb(users, 2)
    return 1.0 if most == expected else (2 * together * comb(users, 2) - expected) / (most - expected)


def assign_models(scaled: DataFrame, models: dict[str, list[list[float]]], columns: list[str] = Z_COLUMNS) -> DataFrame:
    """user_id and the nearest centroid of each model, in a column of the model's name; one pass for all models."""
    centers = {name: np.asarray(c, dtype="float64") for name, c in models.items()}
    nearest = _nearest_kernel()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[columns].to_numpy(dtype="float64")
            found = {name: nearest(x, c)[0].astype("int32") for name, c in centers.items()}
            yield pd.DataFrame({"user_id": batch["user_id"], **found})

    schema = ", ".join(["user_id bigint", *[f"`{name}` int" for name in models]])
    return scaled.select("user_id", *columns).mapInPandas(run, schema)


def pair_sizes(assigned: DataFrame, pairs: dict[int, tuple[str, str]]) -> DataFrame:
    """label, first, second, num_users: users per pair of clusters, for several pairs of columns at once."""
    entries = [F.struct(F.lit(label).alias("label"), F.col(a).alias("first"), F.col(b).alias("second")) for label, (a, b) in pairs.items()]
    return assigned.select(F.inline(F.array(*entries))).groupBy("label", "first", "second").agg(F.count("*").alias("num_users"))
