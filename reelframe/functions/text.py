"""Text expressions: stripping, tag lists and normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null.

    btrim only inspects the ends of the string, unlike a regular
    expression, which scans all of it."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strip_to_null(c) -> Column:
    """strip_ws, with text left empty turned into null."""
    return F.nullif(strip_ws(c), F.lit(""))


def split_tags(c, drop_empty: bool = False) -> Column:
    """Comma-joined text to an array of stripped parts, order and repeats kept."""
    parts = F.transform(F.split(_col(c), ","), lambda x: strip_ws(x))
    if drop_empty:
        parts = F.filter(parts, lambda x: x != F.lit(""))
    return parts


def first_part(c) -> Column:
    """Text before the first comma (all of it if none), stripped."""
    return strip_ws(F.substring_index(_col(c), ",", 1))


def genre_set(c) -> Column:
    """Distinct stripped comma parts of a genre field; '' is a member."""
    return F.array_distinct(split_tags(c))


def normalize_text(c) -> Column:
    """Lower-case; every run of characters outside a-z and 0-9 becomes one
    space; both ends stripped.  Accented letters therefore split words."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]+", " "))


def list_literal(c) -> Column:
    """Write an array of strings as a bracketed list literal.

    Elements are single-quoted, or double-quoted when they contain a single
    quote; backslashes and the chosen quote are escaped.  A null array gives
    null.
    """
    def quote(x):
        escaped = F.regexp_replace(x, r"\\", r"\\\\")
        single = F.concat(F.lit("'"), F.regexp_replace(escaped, "'", r"\\'"), F.lit("'"))
        double = F.concat(F.lit('"'), F.regexp_replace(escaped, '"', r'\\"'), F.lit('"'))
        return F.when(F.instr(x, "'") > 0, double).otherwise(single)

    arr = _col(c)
    return F.when(arr.isNotNull(), F.concat(
        F.lit("["), F.array_join(F.transform(arr, quote), ", "), F.lit("]")))
