"""Text expressions: Unicode-aware trimming, blank tests and chat markup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, including tab, CR, no-break space and
# the ideographic space U+3000, which the built-in trim leaves in place.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space from both ends."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    return F.coalesce(utrim(col_(c)), F.lit("")) == ""


def nonblank(c: Column | str) -> Column:
    return ~is_blank(c)


def cell(cells: Column | str, i: int) -> Column:
    """The i-th (1-based) cell of a ragged row as text; '' beyond its end or when NULL."""
    return F.coalesce(F.get(col_(cells), i - 1), F.lit(""))


def strip_link_markup(c: Column | str) -> Column:
    """Replace chat link markup by its visible text.

    ``<target|label>`` becomes ``label`` first; then any remaining ``<x>`` (x free of
    ``<``, ``>`` and ``|``) becomes ``x``.  Applied to whole messages before any
    line or field split, so a ``|`` inside a link never splits a field.
    """
    labelled = F.regexp_replace(col_(c), r"<[^>|]+\|([^>]+)>", "$1")
    return F.regexp_replace(labelled, r"<([^<>|]+)>", "$1")
