"""Column builders over the tokenized fields of one ``ball`` record.

A ball record is ``ball,<innings>,<over.ball>,<batting team>,<striker>,
<non-striker>,<bowler>,<runs off bat>,<extras>,<wides>,<no-balls>,<byes>,
<leg byes>,<penalty>,<dismissal kind>,<player dismissed>``. Records cut short
in transfer lack trailing fields; :func:`pyspark.sql.functions.get` returns
null for those, so every builder here is safe on short records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crease.functions.text import sql_strip, strip

# Field positions (0-based) of a ball record.
INNINGS, OVER_BALL, TEAM, STRIKER, NON_STRIKER, BOWLER = 1, 2, 3, 4, 5, 6
RUNS_OFF_BAT, EXTRAS, WIDES, NOBALLS, BYES, LEGBYES, PENALTY = 7, 8, 9, 10, 11, 12, 13
DISMISSAL_KIND, PLAYER_DISMISSED = 14, 15

# A ball record needs at least this many fields to count as play.
MIN_BALL_FIELDS = 9

# The dismissal kinds credited to the bowler.
BOWLER_WICKET_KINDS = ["caught", "bowled", "lbw", "stumped", "caught and bowled", "hit wicket"]


def field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def name_field(fields: Column, i: int) -> Column:
    """A name field, trimmed; a missing field gives ''."""
    return F.coalesce(strip(F.get(fields, i)), F.lit(""))


def dismissal_kind(fields: Column) -> Column:
    """Dismissal kind by the tail rule of the ingest job.

    Let ``t`` be the last non-empty trimmed value among the final eight of
    fields 9 onward ('' if none). When the record has more than 14 fields,
    ``t`` is empty or equals the trimmed last field, and field 14 is non-empty,
    the result is field 14; otherwise ``t``. The tail includes the extras
    breakdown, so under this rule a wide has kind ``'1'``.
    """
    n = F.size(fields)
    tail = F.transform(F.slice(fields, F.lit(10), F.greatest(n - 9, F.lit(0))), strip)
    last8 = F.slice(tail, F.greatest(F.size(tail) - 7, F.lit(1)), F.lit(8))
    t = F.coalesce(F.try_element_at(F.filter(last8, lambda x: x != ""), F.lit(-1)), F.lit(""))
    kind_field = F.coalesce(strip(F.get(fields, DISMISSAL_KIND)), F.lit(""))
    last_field = strip(F.get(fields, n - 1))
    use_field = (n > 14) & ((t == "") | (t == last_field)) & (kind_field != "")
    return F.when(use_field, kind_field).otherwise(t)


def dismissal_kind_corrected(fields: Column) -> Column:
    """Dismissal kind read from field 14 alone ('' when absent)."""
    return F.coalesce(strip(F.get(fields, DISMISSAL_KIND)), F.lit(""))


def wicket_flag(kind: Column) -> Column:
    """1 when the trimmed dismissal kind is non-empty, else 0."""
    return F.when(F.coalesce(strip(kind), F.lit("")) != "", F.lit(1)).otherwise(F.lit(0)).cast("long")


# ---------------------------------------------------------------- reference SQL
# DuckDB expressions over a 1-based list of fields ``f`` with ``n`` elements.


def sql_dismissal_kind(f: str = "fields", n: str = "n") -> str:
    tail = f"list_transform({f}[10:], lambda x: {sql_strip('x')})"
    last8 = f"list_slice({tail}, greatest(len({tail}) - 7, 1), len({tail}))"
    t = f"coalesce(list_filter({last8}, lambda x: x <> '')[-1], '')"
    kind = f"coalesce({sql_strip(f'{f}[15]')}, '')"
    return (
        f"CASE WHEN {n} > 14 AND ({t} = '' OR {t} = {sql_strip(f'{f}[{n}]')}) AND {kind} <> '' "
        f"THEN {kind} ELSE {t} END"
    )


def sql_dismissal_kind_corrected(f: str = "fields", n: str = "n") -> str:
    return f"CASE WHEN {n} > 14 THEN coalesce({sql_strip(f'{f}[15]')}, '') ELSE '' END"
