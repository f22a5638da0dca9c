"""Text column builders: trimming, blank tests, record types and the rain-rule test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, trimmed from both ends of names, keys and
# values: tab, line feed, vertical tab, form feed, carriage return, space,
# next line, no-break space, ogham space mark, en quad through hair space
# (U+2000 to U+200A), line separator, paragraph separator, narrow no-break
# space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Rain-rule words, matched case-insensitively as whole words: not preceded or
# followed by a letter, digit or underscore.
RAIN_RULE_WORDS = ["D/L", "DLS", "Duckworth", "Lewis", "Stern"]
RAIN_RULE_PATTERN = (
    r"(?iu)(?<![\p{L}\p{N}_])(?:" + "|".join(RAIN_RULE_WORDS) + r")(?![\p{L}\p{N}_])"
)


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove Unicode white space from both ends; null stays null."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def non_blank(c: Column | str) -> Column:
    return ~is_blank(c)


def record_type(fields: Column) -> Column:
    """Record type of a tokenized record: field 0 trimmed and lower-cased."""
    return F.lower(strip(F.get(fields, 0)))


def mentions_rain_rule(c: Column | str) -> Column:
    """True when the text names a rain rule (or a word that looks like one)."""
    return F.coalesce(col_(c).rlike(RAIN_RULE_PATTERN), F.lit(False))


def is_info_key(fields: Column, key: str) -> Column:
    """True for an ``info`` record whose key (field 1 trimmed, lower-cased) is ``key``."""
    return (record_type(fields) == "info") & (F.lower(strip(F.get(fields, 1))) == key)


# ---------------------------------------------------------------- reference SQL
# DuckDB expressions equal to the builders above, used by the reference SQL of
# the file-based queries.


def sql_strip(x: str) -> str:
    return f"trim({x}, '{WHITESPACE}')"


def sql_rain_rule(x: str) -> str:
    words = "|".join(RAIN_RULE_WORDS)
    return rf"regexp_matches(coalesce({x}, ''), '(?i)(^|[^\pL\pN_])({words})([^\pL\pN_]|$)')"
