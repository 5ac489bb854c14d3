"""Parse raw daily vote lines into typed votes.

A daily vote file is headerless text with four fields per line:
``user_id, movie_id, rating, ts``.  These readers work on a DataFrame of raw
lines (``day, src_file, line_no, line``), so one scan can cover any number of
files and days and the parsing stays in built-in expressions.

* :func:`clean_votes` keeps only valid lines, trimmed and typed (the strict
  ingest reader, like a CSV scan in DROPMALFORMED mode plus null checks);
* :func:`permissive_votes` keeps every non-blank line and turns unreadable
  fields into nulls (the lenient reader);
* :func:`rejected_lines` lists the lines :func:`clean_votes` drops, with the
  first reason, so an ingest can quarantine them;
* :func:`judged_lines` gives both in one pass, for an ingest that reads its
  files once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import parse_decimal, parse_decimal_or_nan, parse_long
from marquee.functions.text import (
    empty_to_null,
    exact_fields_pattern,
    leading_fields_pattern,
    strip_one_cr,
    trim_blanks,
    unquote,
    unquote_exact,
)

#: Why a line is rejected; the first that applies.
REASONS = ["blank", "field_count", "empty_field", "bad_rating", "bad_ts"]

VOTE_COLUMNS = ["day", "src_file", "line_no", "user_id", "movie_id", "rating", "ts"]


def _blanks_for(sep: str) -> str:
    # The separator itself is never trimmed away from a field.
    return "".join(c for c in " \t" if c != sep)


def _split_pattern(sep: str) -> str:
    return {"\t": "\t", "|": "\\|"}.get(sep, sep)


def _strict_fields(body: Column, sep: str) -> tuple[Column, list[Column]]:
    """Whether the line has exactly four fields, and the four unquoted, trimmed fields.

    Lines without a double quote (nearly all) are split with ``split``; only
    quoted lines go through the full field pattern.  ``CASE WHEN`` evaluates
    just the branch a line needs.
    """
    pattern = exact_fields_pattern(4, sep)
    blanks = _blanks_for(sep)
    quoted = body.contains('"')
    parts = F.split(body, _split_pattern(sep), -1)
    fields = [F.when(quoted, unquote(F.regexp_extract(body, pattern, i), blanks))
              .otherwise(trim_blanks(F.get(parts, F.lit(i - 1)), blanks)) for i in range(1, 5)]
    four = F.when(quoted, body.rlike(pattern)).otherwise(F.size(parts) == 4)
    return four, fields


def _spread(lines: DataFrame) -> DataFrame:
    """Spread a small input that arrives in fewer partitions than there are
    cores; inputs with enough partitions are parsed where they are read."""
    if lines.isStreaming:
        return lines
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def _parsed(lines: DataFrame, sep: str) -> DataFrame:
    body = strip_one_cr(F.col("line"))
    matched, (user, movie, rating_txt, ts_txt) = _strict_fields(body, sep)
    return _spread(lines).select(
        "day", "src_file", "line_no", "line",
        body.rlike(r"(?U)^\s*\z").alias("_blank"),
        matched.alias("_four"),
        user.alias("user_id"), movie.alias("movie_id"),
        rating_txt.alias("_rating_txt"), ts_txt.alias("_ts_txt"),
        parse_decimal(rating_txt).alias("rating"),
        parse_long(ts_txt).alias("ts"),
    )


def _reason() -> Column:
    """The first test that a parsed line fails; null for a valid one."""
    return (
        F.when(F.col("_blank"), "blank")
        .when(~F.col("_four"), "field_count")
        .when((F.col("user_id") == "") | (F.col("movie_id") == "")
              | (F.col("_rating_txt") == "") | (F.col("_ts_txt") == ""), "empty_field")
        .when(F.col("rating").isNull(), "bad_rating")
        .when(F.col("ts").isNull(), "bad_ts")
    )


def clean_votes(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Valid lines as typed votes; every other line is dropped.

    A line is valid when, after removing one trailing carriage return, it
    splits at ``sep`` into exactly four fields (double-quoted fields allowed),
    each non-empty after trimming spaces and tabs; the rating reads as a
    decimal number (not NaN) and ts as a 64-bit integer.  Ratings outside the
    star scale are kept.  Output columns: ``day, src_file, line_no, user_id,
    movie_id, rating, ts``.
    """
    p = _parsed(lines, sep)
    valid = (F.col("_four") & (F.col("user_id") != "") & (F.col("movie_id") != "")
             & F.col("rating").isNotNull() & F.col("ts").isNotNull())
    return p.where(valid).select(*VOTE_COLUMNS)


def rejected_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Lines that :func:`clean_votes` drops, with the first failed test.

    Reasons, tested in this order: ``blank``, ``field_count``,
    ``empty_field``, ``bad_rating``, ``bad_ts``.  Every line is either here
    or a row of :func:`clean_votes`, never both.
    """
    return (_parsed(lines, sep).select("day", "src_file", "line_no", "line", _reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def judged_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Every line once: a vote, or its text and the reason for its rejection.

    ``reason`` is null for valid lines, whose vote fields are those of
    :func:`clean_votes`; ``line`` is kept for rejected ones only.
    ``line_hash`` identifies the line with its place.
    """
    valid = _reason().isNull()
    fields = [F.when(valid, F.col(c)).alias(c) for c in ["user_id", "movie_id", "rating", "ts"]]
    return _parsed(lines, sep).select(
        "day", "src_file", "line_no", *fields, _reason().alias("reason"), F.when(~valid, F.col("line")).alias("line"),
        F.xxhash64("src_file", "line_no", "line").alias("line_hash"))


def permissive_votes(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Every non-blank line, with unreadable fields as nulls.

    Fields are split at ``sep`` with enclosing double quotes removed; missing
    fields are null and fields past the fourth are ignored.  Ids are kept as
    written (white space included; empty is null).  The rating is the trimmed
    third field as a decimal number (``NaN`` stays NaN), ts the trimmed fourth
    field as a 64-bit integer; anything else is null.
    """
    body = strip_one_cr(F.col("line"))
    pattern = leading_fields_pattern(4, sep)
    quoted = body.contains('"')
    parts = F.split(body, _split_pattern(sep), -1)

    def field(i: int) -> Column:
        plain = F.when(F.size(parts) > i - 1, parts[i - 1]).otherwise(F.lit(""))
        return F.when(quoted, F.regexp_extract(body, pattern, i)).otherwise(plain)

    raw = [field(i) for i in range(1, 5)]
    blanks = _blanks_for(sep)
    rating_txt = unquote(raw[2], blanks)
    ts_txt = unquote(raw[3], blanks)
    return _spread(lines).where(body != "").select(
        "day", "src_file", "line_no",
        empty_to_null(unquote_exact(raw[0])).alias("user_id"),
        empty_to_null(unquote_exact(raw[1])).alias("movie_id"),
        parse_decimal_or_nan(rating_txt).alias("rating"),
        parse_long(ts_txt).alias("ts"),
    )
