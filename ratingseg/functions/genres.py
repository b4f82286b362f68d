"""Genre vocabulary and the ordered feature list."""

# The 19 genre flag columns, in the order the movie catalogue stores them.
GENRES = [
    "unknown", "action", "adventure", "animation", "childrens", "comedy", "crime",
    "documentary", "drama", "fantasy", "filmnoir", "horror", "musical", "mystery",
    "romance", "scifi", "thriller", "war", "western",
]

# Genre labels of the '::' layout and the flag column each one sets.  The
# layout has no label for `unknown`, which therefore stays 0 there.
COLONCOLON_GENRE_LABELS = {
    "Action": "action",
    "Adventure": "adventure",
    "Animation": "animation",
    "Children's": "childrens",
    "Comedy": "comedy",
    "Crime": "crime",
    "Documentary": "documentary",
    "Drama": "drama",
    "Fantasy": "fantasy",
    "Film-Noir": "filmnoir",
    "Horror": "horror",
    "Musical": "musical",
    "Mystery": "mystery",
    "Romance": "romance",
    "Sci-Fi": "scifi",
    "Thriller": "thriller",
    "War": "war",
    "Western": "western",
}

RATING_STAT_COLUMNS = ["num_ratings", "avg_rating", "std_rating", "min_rating", "max_rating"]
DEMOGRAPHIC_COLUMNS = ["age", "gender_num", "occupation_idx"]
PREF_COLUMNS = [f"pref_{g}" for g in GENRES]

# The 27 clustering features, in vector order.
FEATURE_COLUMNS = RATING_STAT_COLUMNS + DEMOGRAPHIC_COLUMNS + PREF_COLUMNS
