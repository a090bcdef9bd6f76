"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(col: Column | str) -> Column:
    """Remove outer white space (tabs and line breaks too, not only blanks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def name_key(col: Column | str) -> Column:
    """Matching key of a game name: outer white space removed, lower case."""
    return F.lower(strip(col))


def nonblank(col: Column | str) -> Column:
    """The stripped text, or null when it is null or empty after stripping."""
    s = strip(col)
    return F.when(s != "", s)


def image_url(img: Column | str, header_image: Column | str) -> Column:
    """First non-empty of the two stripped image columns, else ''."""
    return F.coalesce(nonblank(img), nonblank(header_image), F.lit(""))
