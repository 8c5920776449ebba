"""Feature extraction from movie titles and genre strings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def genre_labels(genres: Column | str) -> Column:
    """Split a ``|``-delimited string into distinct, trimmed, ASCII-lowercase labels; never null."""
    lowercased = F.translate(
        F.coalesce(genres, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    labels = F.transform(F.split(lowercased, r"\|"), lambda label: F.trim(label))
    return F.array_remove(F.array_distinct(labels), "")


def release_year(title: Column | str) -> Column:
    """Extract the trailing year from a title like ``Name (1995)``, or null if there is none."""
    return F.regexp_extract(F.rtrim(title), r"\(([0-9]{4})\)\z", 1).try_cast("int")
