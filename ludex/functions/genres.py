"""Readings of the genres text.

The export stores genres as a Python list literal such as "['Action', 'RPG']",
but also as '[]', as bare comma-separated text, with mixed quote characters,
padded or lower-case items, or not at all.  Different reports read it in
different ways, and each reading is one expression here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludex.functions.text import strip


_ITEM = r"""(?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")"""
#: A whole list literal of quoted items.
_LITERAL = rf"^\[\s*(?:{_ITEM}\s*(?:,\s*{_ITEM}\s*)*+,?)?\s*\]$"


def _empty() -> Column:
    return F.array().cast("array<string>")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def raw_tokens(col: Column | str) -> Column:
    """Split on every comma with nothing trimmed or removed; null reads as ''.

    "['Action', 'RPG']" gives "['Action'" and " 'RPG']"; '' gives [''].
    """
    return F.split(F.coalesce(_c(col), F.lit("")), ",", -1)


def clean_tokens(col: Column | str) -> Column:
    """Brackets and quote characters removed, split on commas, each part
    stripped, empty parts dropped, case kept; null gives an empty list."""
    bare = F.regexp_replace(_c(col), r"""[\[\]'"]""", "")
    parts = F.transform(F.split(bare, ",", -1), lambda x: strip(x))
    return F.coalesce(F.filter(parts, lambda x: x != ""), _empty())


def genre_list(col: Column | str) -> Column:
    """Cleaned, lower-cased genres of a list literal.

    Text that starts with '[' and ends with ']' is read as a list literal
    (single or double quoted items); a malformed literal gives no genres.
    Other text is one item.  Items are stripped and lower-cased and empty
    items dropped; null gives an empty list.
    """
    c = _c(col)
    literal = F.from_json(c, "array<string>")
    items = F.when(c.startswith("[") & c.endswith("]"), F.coalesce(F.when(c.rlike(_LITERAL), literal), _empty())) \
        .otherwise(F.array(c))
    cleaned = F.transform(items, lambda x: F.lower(strip(x)))
    return F.coalesce(F.filter(cleaned, lambda x: x.isNotNull() & (x != "")), _empty())


def genre_combo(arr: Column) -> Column:
    """Combination key: items sorted in code-point order, joined by ', '."""
    return F.array_join(F.array_sort(arr), ", ")


def form_names(col: Column | str) -> Column:
    """Names typed into a form: split on commas, stripped, empties dropped,
    case kept; null gives an empty list."""
    parts = F.transform(F.split(F.coalesce(_c(col), F.lit("")), ",", -1), lambda x: strip(x))
    return F.filter(parts, lambda x: x != "")


def genre_literal(arr: Column) -> Column:
    """A list of names written as the export writes it: "['a', 'b']", '[]'."""
    return F.when(F.size(arr) == 0, F.lit("[]")) \
        .otherwise(F.concat(F.lit("['"), F.array_join(arr, "', '"), F.lit("']")))
