"""Whitespace and placeholder handling for text read from spreadsheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: tab to carriage return, the four
# information separators, space, next line, no-break space, Ogham space mark,
# the en quad to hair space range, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
EDGE_WS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
           + "".join(chr(c) for c in range(0x2000, 0x200B))
           + "\u2028\u2029\u202f\u205f\u3000")

# Key placeholders that mean "no value", compared after trimming and lower-casing.
KEY_PLACEHOLDERS = ("", "none", "nan", "#")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode included.

    A character-set trim, not a regular expression: it is cheap enough to
    repeat where Catalyst inlines it into pushed-down filters.
    """
    return F.btrim(c, F.lit(EDGE_WS))


def clean_key(c: Column) -> Column:
    """Trimmed key text, NULL for blanks and the placeholders '', none, nan, #."""
    t = strip_ws(c)
    return F.when(~F.lower(t).isin(*KEY_PLACEHOLDERS), t)


def clean_text(c: Column) -> Column:
    """Trimmed free text, NULL when nothing is left."""
    t = strip_ws(c)
    return F.when(t != "", t)


def is_blank(c: Column) -> Column:
    """True for NULL or white-space-only text."""
    return c.isNull() | (strip_ws(c) == "")
