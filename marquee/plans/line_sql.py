"""SQL statements of raw vote-line parsing (DuckDB dialect).

These spell out, in plain SQL over the ``vote_lines`` table, what the Spark
line readers in :mod:`marquee.sources.vote_lines` return; the tests compare
the two.  Regular expressions are written out in full here.
"""

from __future__ import annotations

BLANKS = "(' ' || chr(9))"

# One comma-separated field: double-quoted (doubled quotes inside, commas
# allowed, blanks around), or a run without commas and quotes.
COMMA_FIELD = '[ \\t]*"(?:[^"]|"")*"[ \\t]*|[^,"]*'
FOUR_COMMA_FIELDS = "^(" + COMMA_FIELD + "),(" + COMMA_FIELD + "),(" + COMMA_FIELD + "),(" + COMMA_FIELD + ")$"

# The same with tab as separator; only spaces surround a quoted field.
TAB_FIELD = '[ ]*"(?:[^"]|"")*"[ ]*|[^\\t"]*'
FOUR_TAB_FIELDS = "^(" + TAB_FIELD + ")\\t(" + TAB_FIELD + ")\\t(" + TAB_FIELD + ")\\t(" + TAB_FIELD + ")$"

# Leading fields for the lenient reader: up to four, the rest ignored.
LOOSE_FIELD = '[ \\t]*"(?:[^"]|"")*"[ \\t]*|[^,]*'
LEADING_FIELDS = ("^(" + LOOSE_FIELD + ")(?:,(" + LOOSE_FIELD + "))?(?:,(" + LOOSE_FIELD
                  + "))?(?:,(" + LOOSE_FIELD + "))?(?:,.*)?$")

DECIMAL = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER = "^[+-]?[0-9]+$"


def _unquote(x: str, blanks: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, '^\"[\\s\\S]*\"$') "
            f"THEN trim(replace(substr({x}, 2, length({x}) - 2), '\"\"', '\"'), {blanks}) ELSE {x} END")


def parsed_lines_sql(where: str = "", sep: str = ",") -> str:
    """Every line with its four unquoted, trimmed fields and typed numbers."""
    pattern = FOUR_COMMA_FIELDS if sep == "," else FOUR_TAB_FIELDS
    blanks = BLANKS if sep == "," else "' '"
    trimmed = ",\n".join(
        f"trim(regexp_extract(body, '{pattern}', {i}), {blanks}) AS t{i}" for i in range(1, 5))
    unq = ",\n".join(f"{_unquote(f't{i}', blanks)} AS f{i}" for i in range(1, 5))
    return f"""
WITH src AS (
  SELECT day, src_file, line_no, line, regexp_replace(line, '\\r\\z', '') AS body
  FROM vote_lines {where}
), raw AS (
  SELECT *, regexp_matches(body, '{pattern}') AS four,
         regexp_matches(body, '^[ \\t\\n\\r\\f]*$') AS blank,
         {trimmed}
  FROM src
), unq AS (
  SELECT *, {unq} FROM raw
)
SELECT day, src_file, line_no, line, blank, four,
       f1 AS user_id, f2 AS movie_id, f3, f4,
       CASE WHEN regexp_matches(f3, '{DECIMAL}') THEN TRY_CAST(f3 AS DOUBLE) END AS rating,
       CASE WHEN regexp_matches(f4, '{INTEGER}') THEN TRY_CAST(f4 AS BIGINT) END AS ts
FROM unq
"""


def clean_lines_sql(where: str = "", sep: str = ",") -> str:
    return f"""
SELECT day, src_file, line_no, user_id, movie_id, rating, ts
FROM ({parsed_lines_sql(where, sep)}) p
WHERE four AND user_id <> '' AND movie_id <> '' AND rating IS NOT NULL AND ts IS NOT NULL
"""


def rejected_lines_sql(where: str = "") -> str:
    return f"""
SELECT * FROM (
  SELECT day, src_file, line_no, line,
         CASE WHEN blank THEN 'blank'
              WHEN NOT four THEN 'field_count'
              WHEN user_id = '' OR movie_id = '' OR f3 = '' OR f4 = '' THEN 'empty_field'
              WHEN rating IS NULL THEN 'bad_rating'
              WHEN ts IS NULL THEN 'bad_ts' END AS reason
  FROM ({parsed_lines_sql(where)}) p) r
WHERE reason IS NOT NULL
"""


def _exact_unquote(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, '^[ \\t]*\"[\\s\\S]*\"[ \\t]*$') "
            f"THEN replace(regexp_extract({x}, '^[ \\t]*\"([\\s\\S]*)\"[ \\t]*$', 1), '\"\"', '\"') "
            f"ELSE {x} END")


PERMISSIVE_SCAN_SQL = f"""
WITH src AS (
  SELECT day, src_file, line_no, regexp_replace(line, '\\r\\z', '') AS body FROM vote_lines
), raw AS (
  SELECT day, src_file, line_no,
         regexp_extract(body, '{LEADING_FIELDS}', 1) AS r1,
         regexp_extract(body, '{LEADING_FIELDS}', 2) AS r2,
         {_unquote(f"trim(regexp_extract(body, '{LEADING_FIELDS}', 3), {BLANKS})", BLANKS)} AS r3,
         {_unquote(f"trim(regexp_extract(body, '{LEADING_FIELDS}', 4), {BLANKS})", BLANKS)} AS r4
  FROM src WHERE body <> ''
)
SELECT day, src_file, line_no,
       nullif({_exact_unquote('r1')}, '') AS user_id,
       nullif({_exact_unquote('r2')}, '') AS movie_id,
       CASE WHEN r3 = 'NaN' THEN CAST('NaN' AS DOUBLE)
            WHEN regexp_matches(r3, '{DECIMAL}') THEN TRY_CAST(r3 AS DOUBLE) END AS rating,
       CASE WHEN regexp_matches(r4, '{INTEGER}') THEN TRY_CAST(r4 AS BIGINT) END AS ts
FROM raw
"""
