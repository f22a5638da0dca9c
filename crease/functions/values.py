"""Lenient readers for the numeric and date fields of match files.

Landed files are hand-edited and cut short in transfer, so a field that should
hold a number can hold junk. These builders never raise under ANSI mode: junk
becomes a default (0) or null, exactly as the ingest rules require.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from crease.functions.text import WHITESPACE, col_, strip

# A plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Date layouts accepted for match dates: year first with '/', one or two digit
# month and day; and ISO year-month-day.
DATE_FORMATS = ["yyyy/M/d", "yyyy-MM-dd"]


def lenient_int(c: Column | str, default: int = 0) -> Column:
    """Trim, read as a decimal number and truncate toward zero.

    Null, blank, junk, NaN, infinity and values outside the 64-bit range give
    ``default``.
    """
    s = strip(col_(c))
    # Casts ignore control characters around a number, so the syntax comes first. Without an
    # exponent, the value is the text before the dot; a double would lose its last digits.
    whole = F.regexp_extract(s, r"^([+-]?[0-9]*)", 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit(0).cast("long")).otherwise(whole.try_cast("long"))
    scaled = s.try_cast("decimal(38,18)").try_cast("long")
    value = (
        F.when(s.rlike("^[+-]?[0-9]+$"), s.try_cast("long"))
        .when(~s.rlike(DECIMAL_PATTERN), F.lit(None))
        .when(s.rlike("[eE]"), scaled)
        .otherwise(whole)
    )
    return F.coalesce(value, F.lit(default).cast("long"))


def add(*parts: Column) -> Column:
    """The sum of 64-bit numbers; 0 if it is out of their range, like any unreadable number."""
    return F.coalesce(reduce(F.try_add, parts), F.lit(0).cast("long"))


def split_over_ball(c: Column | str) -> Column:
    """Split ``over.ball`` text at its first dot into a struct ``(over, ball)``.

    Each side is read by :func:`lenient_int`; text without a dot gives (0, 0).
    ``7.10`` is ball 10 of over 7: the text is never read as one decimal.
    """
    s = strip(col_(c))
    parts = F.split(s, r"\.", 2)
    has_dot = F.coalesce(s.contains("."), F.lit(False))
    zero = F.lit(0).cast("long")
    return F.struct(
        F.when(has_dot, lenient_int(F.get(parts, 0))).otherwise(zero).alias("over"),
        F.when(has_dot, lenient_int(F.get(parts, 1))).otherwise(zero).alias("ball"),
    )


def lenient_date(c: Column | str) -> Column:
    """Read a match date; any unreadable or impossible date gives null."""
    s = strip(col_(c))
    return F.coalesce(*[F.try_to_date(s, fmt) for fmt in DATE_FORMATS])


def overs(balls: Column | str) -> Column:
    """Deliveries as a plain fraction of six-ball overs (not cricket notation)."""
    return col_(balls) / F.lit(6.0)


def run_rate(runs: Column | str, overs_col: Column | str) -> Column:
    """Runs per over, computed as ``runs / overs``; 0.0 when there are no overs."""
    o = col_(overs_col)
    return F.coalesce(F.when(o != 0, F.try_divide(col_(runs).cast("double"), o)), F.lit(0.0))


def cricket_overs(legal_balls: Column | str) -> Column:
    """Legal deliveries written as cricket writes overs: ``o.b`` (23 balls is ``3.5``)."""
    b = col_(legal_balls)
    return F.concat_ws(".", F.floor(b / 6).cast("string"), (b % 6).cast("string"))


# ---------------------------------------------------------------- reference SQL
# DuckDB expressions equal to the builders above.


def sql_lenient_int(x: str) -> str:
    t = f"trim({x}, '{WHITESPACE}')"
    return (
        f"coalesce(CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN}') "
        f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT) END, 0)"
    )


def sql_split_over_ball(x: str) -> tuple[str, str]:
    t = f"trim({x}, '{WHITESPACE}')"
    before = sql_lenient_int(f"split_part({t}, '.', 1)")
    after = sql_lenient_int(f"substr({t}, strpos({t}, '.') + 1)")
    has_dot = f"contains({t}, '.')"
    return f"CASE WHEN {has_dot} THEN {before} ELSE 0 END", f"CASE WHEN {has_dot} THEN {after} ELSE 0 END"


def sql_lenient_date(x: str) -> str:
    t = f"trim({x}, '{WHITESPACE}')"
    return (
        f"coalesce(CAST(try_strptime({t}, '%Y/%m/%d') AS DATE), "
        f"CAST(try_strptime({t}, '%Y-%m-%d') AS DATE))"
    )
