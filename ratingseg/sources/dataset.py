"""Load a whole data set from a folder in either text layout.

The `1m` layout ('::' files ratings.dat, users.dat, movies.dat) is chosen
when the folder's last path segment, lower-cased, is `ml-1m`, `ml_1m` or
`1m`; any other folder is read in the `100k` tab/pipe layout (u1.base,
u.user, u.item).  Paths may use any Hadoop file system URI.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import PureWindowsPath

from pyspark.sql import DataFrame, SparkSession

from ratingseg.sources import text_layouts as tl

# Folders of these names hold '::' files.
FOLDER_LAYOUTS = {"ml-1m": "1m", "ml_1m": "1m", "1m": "1m"}

# File names of each layout: ratings, users, movies.
LAYOUT_FILES = {
    "100k": ("u1.base", "u.user", "u.item"),
    "1m": ("ratings.dat", "users.dat", "movies.dat"),
}


@dataclass
class Dataset:
    layout: str
    ratings: DataFrame
    users: DataFrame
    movies: DataFrame


def detect_layout(path: str) -> str:
    """'1m' or '100k' from the name of the folder."""
    return FOLDER_LAYOUTS.get(PureWindowsPath(path).name.casefold(), "100k")


def join_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def load_dataset(
    spark: SparkSession,
    base: str,
    layout: str | None = None,
    ratings_file: str | None = None,
    mode: str = "PERMISSIVE",
) -> Dataset:
    """Ratings, users and movies of a folder, in the layout its name implies."""
    layout = layout or detect_layout(base)
    if layout not in LAYOUT_FILES:
        raise ValueError(f"unknown layout {layout!r}")
    r_name, u_name, m_name = LAYOUT_FILES[layout]
    r_path = join_path(base, ratings_file or r_name)
    if layout == "1m":
        ratings = tl.read_ratings_dat(spark, r_path, mode=mode)
        users = tl.read_users_dat(spark, join_path(base, u_name), mode=mode)
        movies = tl.read_movies_dat(spark, join_path(base, m_name), mode=mode)
    else:
        ratings = tl.read_ratings_tsv(spark, r_path, mode=mode)
        users = tl.read_users_pipe(spark, join_path(base, u_name), mode=mode)
        movies = tl.read_movies_flags(spark, join_path(base, m_name), mode=mode)
    return Dataset(layout, ratings, users, movies)
