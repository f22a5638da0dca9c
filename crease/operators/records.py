"""Tokenizing landed files into ordered, ragged CSV records.

The records of a file are kept as one array column on the file's row:
``records: array<struct<seq: bigint, fields: array<string>>>``. Splitting is done
with two JVM regular expressions (no Python), and ``seq`` numbers the non-empty
records of a file from 0 in file order.

Quoting follows the usual CSV rules: a field that starts with a double quote
runs to the matching closing quote and may hold commas, line breaks and doubled
quotes; text after the closing quote is appended as is. A quote that is never
closed is an ordinary character. Records end at ``\\n``, ``\\r\\n`` or ``\\r``
outside quotes. Field counts are kept exactly (``a,b,,`` has four fields),
which the routing, rejection and dismissal rules depend on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.balls import MIN_BALL_FIELDS
from crease.functions.text import record_type, sql_strip
from crease.sources.files import current_files, decoded_text, is_utf8

# A closed quoted section: opening quote, any text with doubled quotes, closing quote.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# One record: fields separated by commas, each an optional quoted section
# followed by unquoted text; possessive quantifiers keep matching linear.
RECORD_PATTERN = rf"(?:{QUOTED})?+[^,\r\n]*+(?:,(?:{QUOTED})?+[^,\r\n]*+)*+"
# One field, matched against ',' + record; group 1 is the field text.
FIELD_PATTERN = rf",((?:{QUOTED})?+[^,]*+)"
_LEADING_QUOTED = r"(?s)^" + QUOTED
_QUOTED_BODY = r'(?s)^"((?:[^"]|"")*+)"'
_AFTER_QUOTED = r'(?s)^"(?:[^"]|"")*+"(.*)$'


def unquote(f: Column) -> Column:
    """Remove a field's outer quotes and undouble the quotes inside them."""
    body = F.regexp_replace(F.regexp_extract(f, _QUOTED_BODY, 1), '""', '"')
    rest = F.regexp_extract(f, _AFTER_QUOTED, 1)
    quoted = f.startswith('"') & f.rlike(_LEADING_QUOTED)
    return F.when(quoted, F.concat(body, rest)).otherwise(f)


def split_fields(record: Column) -> Column:
    """The fields of one record text, unquoted, in order.

    Most records hold no quote at all; those take a plain split on commas.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), F.lit(1))
    return F.when(record.contains('"'), F.transform(raw, unquote)).otherwise(
        F.split(record, ",", -1)
    )


def records_of(text: Column) -> Column:
    """Ordered non-empty records of a file's text as ``array<struct<seq, fields>>``."""
    raw = F.filter(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), F.lit(0)), lambda r: r != "")
    return F.transform(
        raw, lambda r, i: F.struct(i.cast("long").alias("seq"), split_fields(r).alias("fields"))
    )


def with_records(files: DataFrame) -> DataFrame:
    """Add the ``records`` array, decoding content as UTF-8 with bad bytes replaced."""
    return files.withColumn("records", records_of(decoded_text("content")))


def is_info(r: Column) -> Column:
    return (record_type(r["fields"]) == "info") & (F.size(r["fields"]) >= 3)


def is_ball_type(r: Column) -> Column:
    return record_type(r["fields"]) == "ball"


def is_valid_ball(r: Column) -> Column:
    return is_ball_type(r) & (F.size(r["fields"]) >= MIN_BALL_FIELDS)


def is_short_ball(r: Column) -> Column:
    return is_ball_type(r) & (F.size(r["fields"]) < MIN_BALL_FIELDS)


def valid_balls(records: Column) -> Column:
    return F.filter(records, is_valid_ball)


def each(df: DataFrame, columns: list, array, name: str) -> DataFrame:
    """``columns`` and one row per element of ``array``; none for an empty or null array.

    A plain ``explode`` makes Spark add a filter on the array below it, which computes the
    array, and so splits the file's content, a second time.
    """
    return df.select(*columns, F.explode_outer(array).alias(name)).filter(F.col(name).isNotNull())


def where(df: DataFrame, condition: Column, *columns: Column) -> DataFrame:
    """``columns`` of the rows that meet ``condition``.

    A plain ``filter`` on what was read from a file moves below the columns made from it, and so
    splits the file's content a second time.
    """
    return each(df, [], F.when(condition, F.array(F.struct(*columns))), "row").select("row.*")


def explode_records(files_with_records: DataFrame, *keep: str) -> DataFrame:
    """One row per record: the kept file columns, ``seq``, ``fields``, ``n_fields``."""
    return (
        each(files_with_records, ["match_id", *keep], F.col("records"), "r")
        .select(
            "match_id",
            *keep,
            F.col("r.seq").alias("seq"),
            F.size("r.fields").alias("n_fields"),
            F.col("r.fields").alias("fields"),
        )
    )


def tokenize_records(files: DataFrame) -> DataFrame:
    """Every record of every current file: ``match_id, seq, n_fields, fields``."""
    return explode_records(with_records(current_files(files)))


def route_records(files: DataFrame) -> DataFrame:
    """Per current file, how many records are routed as info, as balls, or ignored."""
    recs = F.col("records")
    info = F.size(F.filter(recs, is_info)).cast("long")
    balls = F.size(F.filter(recs, is_ball_type)).cast("long")
    return with_records(current_files(files)).select(
        "match_id",
        info.alias("info_records"),
        balls.alias("ball_records"),
        (F.size(recs).cast("long") - info - balls).alias("ignored_records"),
    )


def short_ball_records(files_with_records: DataFrame) -> DataFrame:
    """Ball records with too few fields to count as play."""
    return (
        each(files_with_records, ["match_id"], F.filter("records", is_short_ball), "r")
        .select(
            "match_id",
            F.col("r.seq").alias("seq"),
            F.size("r.fields").alias("n_fields"),
            F.lit("short_ball_record").alias("reason"),
        )
    )


def reject_bad_records(files: DataFrame) -> DataFrame:
    """Rejected input in place of log lines: short ball records and non-UTF-8 files.

    A non-UTF-8 file is still parsed (bad bytes replaced); it is listed here so
    it can be re-sent.
    """
    return rejected(with_records(current_files(files)))


def rejected(files_with_records: DataFrame) -> DataFrame:
    """The rejects of files that have been split into records and still have their content."""
    cur = files_with_records.select("match_id", "records", is_utf8("content").alias("_utf8"))
    bad_files = cur.filter(~F.col("_utf8")).select(
        "match_id",
        F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("int").alias("n_fields"),
        F.lit("invalid_utf8").alias("reason"),
    )
    return short_ball_records(cur).unionByName(bad_files)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the view ``match_files`` that state what the
# tokenizing queries return. ``files_prelude`` builds the shared CTEs: one
# row per file in scope (``current`` versions or every distinct ``path``), its
# records, their fields (``typed``: seq, fields, n, kind).


def _sql_unquote(f: str) -> str:
    body = f"""replace(regexp_extract({f}, '(?s)^"((?:[^"]|"")*)"', 1), '""', '"')"""
    rest = f"""regexp_extract({f}, '(?s)^"(?:[^"]|"")*"(.*)$', 1)"""
    return f"""CASE WHEN regexp_matches({f}, '(?s)^"[^"]*(?:""[^"]*)*"') THEN {body} || {rest} ELSE {f} END"""


_SQL_QUOTED = '"[^"]*(?:""[^"]*)*"'
_SQL_RECORD = f"(?:{_SQL_QUOTED})?[^,\\r\\n]*(?:,(?:{_SQL_QUOTED})?[^,\\r\\n]*)*"
_SQL_FIELD = f",((?:{_SQL_QUOTED})?[^,]*)"


def files_prelude(scope: str = "current") -> str:
    rank = (
        "QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY modified_at DESC, path DESC) = 1"
        if scope == "current"
        else ""
    )
    return f"""
scoped AS (
  SELECT * FROM (
    SELECT DISTINCT path, modified_at, length, content,
           regexp_replace(regexp_extract(path, '[^/]*$', 0), '\\.csv$', '') AS match_id
    FROM match_files) {rank}
),
split_records AS (
  SELECT path, match_id, unnest(rs) AS raw, CAST(generate_subscripts(rs, 1) - 1 AS BIGINT) AS seq
  FROM (SELECT path, match_id,
               list_filter(regexp_extract_all(decode(content), '{_SQL_RECORD}', 0), lambda r: r <> '') AS rs
        FROM scoped)
),
typed AS (
  SELECT path, match_id, seq, fields, len(fields) AS n, lower({sql_strip('fields[1]')}) AS kind
  FROM (SELECT path, match_id, seq,
               CASE WHEN contains(raw, '"')
                    THEN list_transform(regexp_extract_all(',' || raw, '{_SQL_FIELD}', 1),
                                        lambda f: {_sql_unquote('f')})
                    ELSE string_split(raw, ',') END AS fields
        FROM split_records)
)"""


TOKENIZE_RECORDS_SQL = f"""
WITH {files_prelude()}
SELECT match_id, seq, CAST(n AS INTEGER) AS n_fields, fields FROM typed
"""

ROUTE_RECORDS_SQL = f"""
WITH {files_prelude()}
SELECT s.match_id,
       CAST(count(t.seq) FILTER (WHERE t.kind = 'info' AND t.n >= 3) AS BIGINT) AS info_records,
       CAST(count(t.seq) FILTER (WHERE t.kind = 'ball') AS BIGINT) AS ball_records,
       CAST(count(t.seq) FILTER (WHERE NOT (t.kind = 'info' AND t.n >= 3) AND t.kind <> 'ball') AS BIGINT)
         AS ignored_records
FROM scoped s LEFT JOIN typed t ON t.match_id = s.match_id
GROUP BY s.match_id
"""

REJECT_BAD_RECORDS_SQL = f"""
WITH {files_prelude()}
SELECT match_id, seq, CAST(n AS INTEGER) AS n_fields, 'short_ball_record' AS reason
FROM typed WHERE kind = 'ball' AND n < 9
UNION ALL
SELECT match_id, NULL::BIGINT, NULL::INTEGER, 'invalid_utf8' FROM scoped WHERE try(decode(content)) IS NULL
"""
