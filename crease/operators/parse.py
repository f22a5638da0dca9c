"""Parsing tokenized match files into information, ball and delivery rows.

All per-file logic runs on the file's own row: information records become small
arrays of ``(seq, value)`` events per key, and each ball looks up the latest
event before its ``seq`` with array functions. That gives "metadata as known at
that point of the file" without a window, a sort or a shuffle, and the ball
rows are produced by a single ``explode_outer`` (the outer row is the
placeholder of a file without balls).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions import balls as B
from crease.functions.text import mentions_rain_rule, sql_rain_rule, sql_strip, strip
from crease.functions.values import (
    add,
    lenient_date,
    lenient_int,
    split_over_ball,
    sql_lenient_date,
    sql_lenient_int,
    sql_split_over_ball,
)
from crease.operators.records import each, files_prelude, is_info, is_short_ball, valid_balls, where, with_records
from crease.schemas import DELIVERY_COLUMNS, PARSED_COLUMNS
from crease.sources.files import current_files

# seq used for "after every record of the file", for placeholder rows.
END_OF_FILE = 2**62


# ---------------------------------------------------------------- information


def info_entries(records: Column) -> Column:
    """``array<struct<seq, raw_key, key, value>>`` of a file's info records.

    key is field 1 trimmed and lower-cased ('unknown' if blank); value is
    fields 2 onward joined with ',' and trimmed, so a venue split over two
    fields by an unquoted comma reads the same as a quoted one.
    """

    def entry(r: Column) -> Column:
        fields = r["fields"]
        key = F.lower(strip(F.get(fields, 1)))
        value = strip(F.array_join(F.slice(fields, 3, F.size(fields) - 2), ","))
        return F.struct(
            r["seq"].alias("seq"),
            F.get(fields, 1).alias("raw_key"),
            F.when(key == "", F.lit("unknown")).otherwise(key).alias("key"),
            value.alias("value"),
        )

    return F.transform(F.filter(records, is_info), entry)


def key_events(info: Column, key: str) -> Column:
    """Non-empty values of one key as ``array<struct<seq, value>>`` in file order."""
    return F.transform(
        F.filter(info, lambda i: (i["key"] == key) & (i["value"] != "")),
        lambda i: F.struct(i["seq"].alias("seq"), i["value"].alias("value")),
    )


def date_events(info: Column) -> Column:
    """Non-empty ``date`` values as ``array<struct<seq, value>>`` with each value read
    by :func:`lenient_date` once, so balls look up a parsed date."""
    return F.transform(
        key_events(info, "date"),
        lambda e: F.struct(e["seq"].alias("seq"), lenient_date(e["value"]).alias("value")),
    )


def last_before(events: Column, seq: Column) -> Column:
    """Value of the last event strictly before ``seq``; null if none."""
    return F.try_element_at(F.filter(events, lambda e: e["seq"] < seq), F.lit(-1))["value"]


def rain_rule_seq(info: Column, corrected: bool = False) -> Column:
    """seq of the first info record that marks a rain rule; null if none.

    Default test: the raw key or the value names a rain rule, so a squad
    member called Lewis marks the match. Corrected test: only ``method``
    records count.
    """

    def hit(i: Column) -> Column:
        if corrected:
            return (i["key"] == "method") & mentions_rain_rule(i["value"])
        return mentions_rain_rule(i["raw_key"]) | mentions_rain_rule(i["value"])

    return F.array_min(F.transform(F.filter(info, hit), lambda i: i["seq"]))


def with_info(files_with_records: DataFrame) -> DataFrame:
    return files_with_records.withColumn("info", info_entries(F.col("records")))


def extract_info(files: DataFrame) -> DataFrame:
    """Key and value of every info record of the current files."""
    return (
        each(with_info(with_records(current_files(files))), ["match_id"], F.col("info"), "i")
        .select("match_id", "i.seq", "i.key", "i.value")
    )


def info_multimap(files: DataFrame) -> DataFrame:
    """All values of each info key per match, in file order, blanks and repeats kept."""
    entries = each(with_info(with_records(current_files(files))), ["match_id"], F.col("info"), "i")
    return entries.groupBy("match_id", F.col("i.key").alias("key")).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("i.seq", "i.value"))), lambda e: e["value"]
        ).alias("vals")
    )


def file_metadata(info: Column, corrected: bool = False) -> Column:
    """End-of-file venue, date, method and rain-rule flag of one file's info array."""

    def last(key: str) -> Column:
        return F.try_element_at(key_events(info, key), F.lit(-1))["value"]

    return F.struct(
        last("venue").alias("venue"),
        F.try_element_at(date_events(info), F.lit(-1))["value"].alias("date"),
        last("method").alias("method"),
        rain_rule_seq(info, corrected).isNotNull().alias("is_dls"),
    )


def match_metadata(files: DataFrame) -> DataFrame:
    """Venue, date and method each current file ends up with."""
    meta = file_metadata(F.col("info"))
    return with_info(with_records(current_files(files))).select(
        "match_id",
        meta["venue"].alias("venue"),
        meta["date"].alias("date"),
        meta["method"].alias("method"),
    )


def landed_venues(files: DataFrame) -> DataFrame:
    """The venue each current file ends up with, of those that name one."""
    cur = with_info(with_records(current_files(files)))
    venue = F.try_element_at(key_events(F.col("info"), "venue"), F.lit(-1))["value"]
    return where(cur, venue.isNotNull(), F.col("match_id"), venue.alias("venue"))


def dls_flag(files: DataFrame) -> DataFrame:
    """Per current file: the default rain-rule text search and the corrected method-only test."""
    info = F.col("info")
    return with_info(with_records(current_files(files))).select(
        "match_id",
        rain_rule_seq(info).isNotNull().alias("is_dls"),
        rain_rule_seq(info, corrected=True).isNotNull().alias("is_dls_corrected"),
    )


def info_dates(files: DataFrame) -> DataFrame:
    """Every ``date`` info record of the current files with its value read leniently."""
    return (
        extract_info(files)
        .filter(F.col("key") == "date")
        .select("match_id", "seq", F.col("value").alias("raw"), lenient_date("value").alias("date"))
    )


# ---------------------------------------------------------------- balls


def ball_columns(b: Column, with_non_striker: bool = True) -> list[Column]:
    """Typed columns of one valid ball record struct ``b`` (seq, fields)."""
    fields = b["fields"]
    ob = split_over_ball(F.get(fields, B.OVER_BALL))
    non_striker = [B.name_field(fields, B.NON_STRIKER).alias("non_striker")] if with_non_striker else []
    return [
        lenient_int(F.get(fields, B.INNINGS)).alias("innings"),
        ob["over"].alias("over"),
        ob["ball"].alias("ball"),
        B.name_field(fields, B.STRIKER).alias("batsman"),
        *non_striker,
        B.name_field(fields, B.BOWLER).alias("bowler"),
        lenient_int(F.get(fields, B.RUNS_OFF_BAT)).alias("runs_off_bat"),
        lenient_int(F.get(fields, B.EXTRAS)).alias("extras"),
    ]


def ball_records(files_with_records: DataFrame, *keep: str) -> DataFrame:
    """One row per valid ball record: ``match_id, seq, fields`` plus kept columns."""
    return each(files_with_records, ["match_id", *keep], valid_balls(F.col("records")), "b").select("match_id", *keep, F.col("b.seq").alias("seq"), F.col("b.fields").alias("fields"))


def typed_balls(files_with_records: DataFrame) -> DataFrame:
    """Valid ball records with every typed field the reports use.

    Adds the extras breakdown (wides, no-balls, byes, leg byes, penalty, each
    read leniently), both dismissal rules and the dismissed player.
    """
    b = F.struct("seq", "fields")
    f = F.col("fields")
    return ball_records(files_with_records).select(
        "match_id",
        "seq",
        *ball_columns(b),
        lenient_int(F.get(f, B.WIDES)).alias("wides"),
        lenient_int(F.get(f, B.NOBALLS)).alias("noballs"),
        lenient_int(F.get(f, B.BYES)).alias("byes"),
        lenient_int(F.get(f, B.LEGBYES)).alias("legbyes"),
        lenient_int(F.get(f, B.PENALTY)).alias("penalty"),
        B.dismissal_kind(f).alias("kind"),
        B.dismissal_kind_corrected(f).alias("kind_corrected"),
        B.name_field(f, B.PLAYER_DISMISSED).alias("player_out"),
    )


def current_typed_balls(files: DataFrame) -> DataFrame:
    return typed_balls(with_records(current_files(files)))


def extract_deliveries(files: DataFrame) -> DataFrame:
    """Every valid ball record of the current files as typed delivery columns."""
    return current_typed_balls(files).select(
        "match_id",
        "seq",
        "innings",
        "over",
        "ball",
        "batsman",
        "non_striker",
        "bowler",
        "runs_off_bat",
        "extras",
        F.col("kind").alias("dismissal_kind"),
    )


def lenient_int_fields(files: DataFrame) -> DataFrame:
    """The innings, runs-off-bat and extras fields of every valid ball, raw and read."""
    idx = F.array(*[F.lit(i) for i in (B.INNINGS, B.RUNS_OFF_BAT, B.EXTRAS)])
    balls = ball_records(with_records(current_files(files)))
    return balls.select("match_id", "seq", "fields", F.explode(idx).alias("field_index")).select(
        "match_id",
        "seq",
        "field_index",
        F.get("fields", F.col("field_index")).alias("raw"),
        lenient_int(F.get("fields", F.col("field_index"))).alias("value"),
    )


def over_ball_fields(files: DataFrame) -> DataFrame:
    """The over.ball field of every valid ball, raw and split."""
    balls = ball_records(with_records(current_files(files)))
    raw = F.get("fields", B.OVER_BALL)
    ob = split_over_ball(raw)
    return balls.select(
        "match_id", "seq", raw.alias("raw"), ob["over"].alias("over"), ob["ball"].alias("ball")
    )


def dismissal_kinds(files: DataFrame) -> DataFrame:
    """Both dismissal rules for every valid ball record."""
    return current_typed_balls(files).select("match_id", "seq", "kind", "kind_corrected")


def runs_and_wicket(files: DataFrame) -> DataFrame:
    """Runs charged and the wicket flag under both rules, per valid ball."""
    return current_typed_balls(files).select(
        "match_id",
        "seq",
        add(F.col("runs_off_bat"), F.col("extras")).alias("runs"),
        B.wicket_flag(F.col("kind")).alias("wicket"),
        B.wicket_flag(F.col("kind_corrected")).alias("wicket_corrected"),
    )


# ---------------------------------------------------------------- parsed table


def parse_files(
    files_with_records: DataFrame,
    corrected: bool = False,
    keep: tuple[str, ...] = (),
    with_short: bool = False,
) -> DataFrame:
    """The 15-column parsed table of files that already carry ``records``.

    One row per valid ball record, or one placeholder per file without one.
    Each ball gets the venue, date, method and rain-rule flag known before its
    record; a placeholder gets the values at the end of its file.
    ``corrected`` reads the dismissal kind from field 14 alone and the rain
    rule from method records alone. ``keep`` names file columns carried onto
    every row after the parsed columns, followed by ``_seq`` (the record's
    position; the file's end for a placeholder).

    ``with_short`` also emits one row per ball record too short to count as
    play, marked by ``_short`` with its field count in ``_n_fields``, so one
    pass over the content serves both the deliveries and the rejects.
    """
    with_entries = files_with_records.withColumn("_info", info_entries(F.col("records")))
    info = F.col("_info")
    balls = valid_balls(F.col("records"))
    per_file = with_entries.select(
        "match_id",
        *keep,
        balls.alias("_balls"),
        key_events(info, "venue").alias("_venue"),
        date_events(info).alias("_date"),
        key_events(info, "method").alias("_method"),
        rain_rule_seq(info, corrected).alias("_dls_seq"),
        F.exists(balls, lambda r: lenient_int(F.get(r["fields"], B.INNINGS)) > 2).alias(
            "is_super_over"
        ),
        *([F.filter(F.col("records"), is_short_ball).alias("_short_balls")] if with_short else []),
    )
    if with_short:
        # A null element stands for the placeholder of a file without valid balls;
        # short records are told apart by their own field count.
        none = F.array(F.lit(None).cast("struct<seq:bigint,fields:array<string>>"))
        play = F.when(F.size("_balls") == 0, none).otherwise(F.col("_balls"))
        play = F.concat(play, F.col("_short_balls"))
        rows = per_file.select("*", F.explode_outer(play).alias("_b")).drop("_balls", "_short_balls")
    else:
        rows = per_file.select("*", F.explode_outer("_balls").alias("_b")).drop("_balls")
    b = F.col("_b")
    is_placeholder = b.isNull()
    seq = F.coalesce(b["seq"], F.lit(END_OF_FILE))
    fields = b["fields"]
    kind = B.dismissal_kind_corrected(fields) if corrected else B.dismissal_kind(fields)
    short_flag = fields.isNotNull() & (F.size(fields) < B.MIN_BALL_FIELDS)
    extra = [short_flag.alias("_short"), F.size(fields).alias("_n_fields")] if with_short else []
    return rows.select(
        "match_id",
        *ball_columns(b, with_non_striker=False),
        F.when(is_placeholder, F.lit("")).otherwise(kind).alias("dismissal_kind"),
        last_before(F.col("_venue"), seq).alias("venue"),
        last_before(F.col("_date"), seq).alias("date"),
        last_before(F.col("_method"), seq).alias("method"),
        F.coalesce(F.col("_dls_seq") < seq, F.lit(False)).alias("is_dls"),
        "is_super_over",
        is_placeholder.alias("is_abandoned"),
        seq.alias("_seq"),
        *keep,
        *extra,
    ).select(*PARSED_COLUMNS, *keep, "_seq", *[c for c in ("_short", "_n_fields") if with_short])


def parse_matches(files: DataFrame, corrected: bool = False, ordered: bool = False) -> DataFrame:
    """Parse the current version of every match file into the parsed table.

    ``ordered`` sorts rows by match id, then record order within the file
    (a range-partitioned sort); otherwise row order is unspecified.
    """
    parsed = parse_files(with_records(current_files(files)), corrected)
    if ordered:
        parsed = parsed.orderBy("match_id", "_seq")
    return parsed.drop("_seq")


def normalize_deliveries(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Force parsed rows into the 13 stored delivery columns and types.

    ``runs = runs_off_bat + extras``, or 0 if that is out of range; ``wicket`` is 1 when the
    trimmed dismissal kind is non-empty; null integers become 0 and null flags false.
    """

    def as_long(c: str) -> Column:
        return F.coalesce(F.col(c).try_cast("long"), F.lit(0).cast("long"))

    def as_flag(c: str) -> Column:
        return F.coalesce(F.col(c).cast("boolean"), F.lit(False)).alias(c)

    return parsed.select(
        F.col("match_id").cast("string").alias("match_id"),
        as_long("innings").alias("innings"),
        as_long("over").alias("over"),
        as_long("ball").alias("ball"),
        F.col("batsman"),
        F.col("bowler"),
        add(as_long("runs_off_bat"), as_long("extras")).alias("runs"),
        B.wicket_flag(F.col("dismissal_kind")).alias("wicket"),
        F.col("venue"),
        F.col("date").cast("date").alias("date"),
        *[as_flag(c) for c in ("is_dls", "is_super_over", "is_abandoned")],
        *keep,
    ).select(*DELIVERY_COLUMNS, *keep)


def parsed_rejects(parsed: DataFrame) -> DataFrame:
    """Records and files that lost something, from rows parsed ``with_short`` that keep ``_utf8``.

    These are ball records too short to count, balls whose runs are out of range, and undecodable files.
    """
    reason = F.when(F.col("_short"), "short_ball_record").when(
        F.try_add("runs_off_bat", "extras").isNull(), "runs_out_of_range"
    )
    records = parsed.select(
        "match_id", F.col("_seq").alias("seq"), F.col("_n_fields").alias("n_fields"), reason.alias("reason")
    ).filter("reason is not null")
    undecodable = (
        parsed.filter(~F.col("_utf8"))
        .select("match_id")
        .distinct()
        .select(
            "match_id",
            F.lit(None).cast("long").alias("seq"),
            F.lit(None).cast("int").alias("n_fields"),
            F.lit("invalid_utf8").alias("reason"),
        )
    )
    return records.unionByName(undecodable)


def ingest_deliveries(files: DataFrame, corrected: bool = False, ordered: bool = False) -> DataFrame:
    """Deliveries of the current version of every landed match file."""
    return normalize_deliveries(parse_matches(files, corrected, ordered))


def metadata_as_of(files: DataFrame) -> DataFrame:
    """Venue, date, method and rain-rule flag known at each valid ball of its file."""
    cur = with_info(with_records(current_files(files)))
    info = F.col("info")
    per_file = cur.select(
        "match_id",
        valid_balls(F.col("records")).alias("_balls"),
        key_events(info, "venue").alias("_venue"),
        date_events(info).alias("_date"),
        key_events(info, "method").alias("_method"),
        rain_rule_seq(info).alias("_dls_seq"),
    )
    rows = each(per_file, ["*"], F.col("_balls"), "_b")
    seq = F.col("_b.seq")
    return rows.select(
        "match_id",
        seq.alias("seq"),
        last_before(F.col("_venue"), seq).alias("venue"),
        last_before(F.col("_date"), seq).alias("date"),
        last_before(F.col("_method"), seq).alias("method"),
        F.coalesce(F.col("_dls_seq") < seq, F.lit(False)).alias("is_dls"),
    )


def super_over_flag(files: DataFrame) -> DataFrame:
    """Per current file: whether any valid ball is in an innings above 2."""
    balls = valid_balls(F.col("records"))
    return with_records(current_files(files)).select(
        "match_id",
        F.exists(balls, lambda b: lenient_int(F.get(b["fields"], B.INNINGS)) > 2).alias(
            "is_super_over"
        ),
    )


def abandoned_placeholders(files: DataFrame) -> DataFrame:
    """One row per current file with no valid ball, with its end-of-file metadata."""
    cur = with_info(with_records(current_files(files)))
    meta = file_metadata(F.col("info"))
    return where(cur, F.size(valid_balls(F.col("records"))) == 0, F.col("match_id"), meta.alias("m")).select("match_id", "m.*")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the view ``match_files``; see ``records.files_prelude``.


def info_ctes(scope: str = "current") -> str:
    """CTEs up to ``info`` (key, value per info record) and ``balls`` (valid ball records)."""
    return f"""{files_prelude(scope)},
info AS (
  SELECT path, match_id, seq, fields[2] AS raw_key,
         coalesce(nullif(lower({sql_strip('fields[2]')}), ''), 'unknown') AS key,
         {sql_strip("array_to_string(fields[3:], ',')")} AS value
  FROM typed WHERE kind = 'info' AND n >= 3
),
balls AS (SELECT path, match_id, seq, fields, n FROM typed WHERE kind = 'ball' AND n >= 9)"""


def _ball_columns_sql() -> str:
    over, ball = sql_split_over_ball("fields[3]")
    return f"""
  {sql_lenient_int('fields[2]')} AS innings, {over} AS "over", {ball} AS ball,
  coalesce({sql_strip('fields[5]')}, '') AS batsman, coalesce({sql_strip('fields[6]')}, '') AS non_striker,
  coalesce({sql_strip('fields[7]')}, '') AS bowler,
  {sql_lenient_int('fields[8]')} AS runs_off_bat, {sql_lenient_int('fields[9]')} AS extras,
  {sql_lenient_int('fields[10]')} AS wides, {sql_lenient_int('fields[11]')} AS noballs,
  {sql_lenient_int('fields[12]')} AS byes, {sql_lenient_int('fields[13]')} AS legbyes,
  {sql_lenient_int('fields[14]')} AS penalty,
  {B.sql_dismissal_kind()} AS kind, {B.sql_dismissal_kind_corrected()} AS kind_corrected,
  coalesce({sql_strip('fields[16]')}, '') AS player_out"""


def ball_ctes(scope: str = "current") -> str:
    """CTEs up to ``typed_balls``: every valid ball record with its typed fields."""
    return f"""{info_ctes(scope)},
typed_balls AS (SELECT path, match_id, seq, {_ball_columns_sql()} FROM balls)"""


def _rain_sql(corrected: bool, p: str = "") -> str:
    """Rain-rule test of an info row; ``p`` is the row's table prefix."""
    if corrected:
        return f"({p}key = 'method' AND {sql_rain_rule(p + 'value')})"
    return f"({sql_rain_rule(p + 'raw_key')} OR {sql_rain_rule(p + 'value')})"


def metadata_ctes(corrected: bool = False) -> str:
    """``as_of`` (metadata known at each record) and ``file_end`` (at the end of each file)."""
    return f"""
marks AS (
  SELECT match_id, seq, NULL::VARCHAR AS venue, NULL::VARCHAR AS date_raw, NULL::VARCHAR AS method,
         false AS dls FROM balls
  UNION ALL
  SELECT match_id, seq,
         CASE WHEN key = 'venue' AND value <> '' THEN value END,
         CASE WHEN key = 'date' AND value <> '' THEN value END,
         CASE WHEN key = 'method' AND value <> '' THEN value END,
         {_rain_sql(corrected)} FROM info
),
as_of AS (
  SELECT match_id, seq,
         last_value(venue IGNORE NULLS) OVER w AS venue,
         {sql_lenient_date('last_value(date_raw IGNORE NULLS) OVER w')} AS date,
         last_value(method IGNORE NULLS) OVER w AS method,
         coalesce(bool_or(dls) OVER w, false) AS is_dls
  FROM marks
  WINDOW w AS (PARTITION BY match_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
file_end AS (
  SELECT s.match_id,
         arg_max(i.value, i.seq) FILTER (WHERE i.key = 'venue' AND i.value <> '') AS venue,
         {sql_lenient_date("arg_max(i.value, i.seq) FILTER (WHERE i.key = 'date' AND i.value <> '')")} AS date,
         arg_max(i.value, i.seq) FILTER (WHERE i.key = 'method' AND i.value <> '') AS method,
         coalesce(bool_or({_rain_sql(corrected, 'i.')}), false) AS is_dls
  FROM scoped s LEFT JOIN info i ON i.match_id = s.match_id
  GROUP BY s.match_id
)"""


def parsed_sql(corrected: bool = False) -> str:
    """The 15-column parsed table."""
    kind = "kind_corrected" if corrected else "kind"
    return f"""
WITH {ball_ctes()}, {metadata_ctes(corrected)},
super AS (SELECT match_id, bool_or(innings > 2) AS is_super_over FROM typed_balls GROUP BY match_id)
SELECT b.match_id, b.innings, b."over", b.ball, b.batsman, b.bowler, b.runs_off_bat, b.extras,
       b.{kind} AS dismissal_kind, a.venue, a.date, a.method, a.is_dls,
       su.is_super_over, false AS is_abandoned
FROM typed_balls b
JOIN as_of a ON a.match_id = b.match_id AND a.seq = b.seq
JOIN super su ON su.match_id = b.match_id
UNION ALL
SELECT e.match_id, 0, 0, 0, '', '', 0, 0, '', e.venue, e.date, e.method, e.is_dls, false, true
FROM file_end e WHERE e.match_id NOT IN (SELECT match_id FROM balls)
"""


def deliveries_sql(corrected: bool = False) -> str:
    """The 13-column deliveries table of the ingest."""
    return f"""
SELECT match_id, innings, "over", ball, batsman, bowler, runs_off_bat + extras AS runs,
       CAST(CASE WHEN coalesce({sql_strip('dismissal_kind')}, '') <> '' THEN 1 ELSE 0 END AS BIGINT) AS wicket,
       venue, date, is_dls, is_super_over, is_abandoned
FROM ({parsed_sql(corrected)})
"""


PARSE_MATCHES_SQL = parsed_sql()
INGEST_DELIVERIES_SQL = deliveries_sql()
INGEST_CORRECTED_SQL = deliveries_sql(corrected=True)

INNINGS_RUN_RATE_SQL = f"""
SELECT match_id, innings, CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(wicket) AS BIGINT) AS wickets,
       CAST(count(*) AS BIGINT) AS balls, count(*) / 6.0::DOUBLE AS overs,
       sum(runs)::DOUBLE / (count(*) / 6.0::DOUBLE) AS run_rate
FROM ({INGEST_DELIVERIES_SQL}) WHERE innings > 0 GROUP BY match_id, innings
"""

EXTRACT_INFO_SQL = f"WITH {info_ctes()} SELECT match_id, seq, key, value FROM info"

INFO_MULTIMAP_SQL = f"""
WITH {info_ctes()} SELECT match_id, key, list(value ORDER BY seq) AS vals FROM info GROUP BY match_id, key
"""

MATCH_METADATA_SQL = f"WITH {info_ctes()}, {metadata_ctes()} SELECT match_id, venue, date, method FROM file_end"

METADATA_AS_OF_SQL = f"""
WITH {info_ctes()}, {metadata_ctes()}
SELECT a.match_id, a.seq, a.venue, a.date, a.method, a.is_dls
FROM as_of a JOIN balls b ON b.match_id = a.match_id AND b.seq = a.seq
"""

DLS_FLAG_SQL = f"""
WITH {info_ctes()}
SELECT s.match_id, coalesce(bool_or({_rain_sql(False, 'i.')}), false) AS is_dls,
       coalesce(bool_or({_rain_sql(True, 'i.')}), false) AS is_dls_corrected
FROM scoped s LEFT JOIN info i ON i.match_id = s.match_id GROUP BY s.match_id
"""

SUPER_OVER_FLAG_SQL = f"""
WITH {ball_ctes()}
SELECT s.match_id, coalesce(bool_or(b.innings > 2), false) AS is_super_over
FROM scoped s LEFT JOIN typed_balls b ON b.match_id = s.match_id GROUP BY s.match_id
"""

ABANDONED_PLACEHOLDERS_SQL = f"""
WITH {info_ctes()}, {metadata_ctes()}
SELECT match_id, venue, date, method, is_dls FROM file_end
WHERE match_id NOT IN (SELECT match_id FROM balls)
"""

EXTRACT_DELIVERIES_SQL = f"""
WITH {ball_ctes()}
SELECT match_id, seq, innings, "over", ball, batsman, non_striker, bowler, runs_off_bat, extras,
       kind AS dismissal_kind
FROM typed_balls
"""

LENIENT_INT_SQL = f"""
WITH {info_ctes()}
SELECT match_id, seq, CAST(i AS INTEGER) AS field_index, fields[i + 1] AS raw,
       {sql_lenient_int('fields[i + 1]')} AS value
FROM balls, (VALUES (1), (7), (8)) AS idx(i)
"""

SPLIT_OVER_BALL_SQL = f"""
WITH {info_ctes()}
SELECT match_id, seq, fields[3] AS raw, {sql_split_over_ball('fields[3]')[0]} AS "over",
       {sql_split_over_ball('fields[3]')[1]} AS ball
FROM balls
"""

DISMISSAL_KIND_SQL = f"WITH {ball_ctes()} SELECT match_id, seq, kind, kind_corrected FROM typed_balls"

LENIENT_DATE_SQL = f"""
WITH {info_ctes()} SELECT match_id, seq, value AS raw, {sql_lenient_date('value')} AS date FROM info WHERE key = 'date'
"""

RUNS_AND_WICKET_SQL = f"""
WITH {ball_ctes()}
SELECT match_id, seq, runs_off_bat + extras AS runs,
       CAST(CASE WHEN kind <> '' THEN 1 ELSE 0 END AS BIGINT) AS wicket,
       CAST(CASE WHEN kind_corrected <> '' THEN 1 ELSE 0 END AS BIGINT) AS wicket_corrected
FROM typed_balls
"""
