"""Raw vote lines, daily files, header CSVs and the JSON export, on invented rows."""

from __future__ import annotations

import json
import os
import tempfile

from marquee.operators import ratings as R
from marquee.sources import daily_files, lookup
from marquee.sources.export import to_json_objects
from marquee.sources.vote_lines import clean_votes, permissive_votes, rejected_lines

# Invented raw lines covering every kind of dirt a daily file can hold.
LINES = [
    "u1,m1,4.0,10",                 # plain
    "u2 , m1 , 3.0 , 11",           # padded fields
    "u3,m1,,12",                    # empty rating
    ",m1,2.0,15",                   # empty user
    "u8,m1,NaN,16",                 # NaN rating
    "u4,m1,abc,13",                 # not a number
    "u9,m1,1.0,17.5",               # fractional ts
    "u5,m1,2.0",                    # three fields
    "u6,m1,2.0,14,x",               # five fields
    "user_id,movie_id,rating,ts",   # header
    "",                             # blank
    "u7\tm1\t3.5\t18",              # tab separated
    '"u10","m2",4.5,19',            # quoted ids
    "u11,m2,5.0,20\r",              # CRLF ending
    "u12,m2,0.5,99999999999999999999",  # ts beyond 64 bits
    "u13,m3,1.2e1,21",              # exponent, off the scale
    "\u00a0u14,m3,3.0,22",  # leading no-break space stays part of the id
]


def _lines(spark, lines=LINES, day="20240101"):
    rows = [(day, f"ratings/{day}/partition1/f.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "day string, src_file string, line_no int, line string")


def test_clean_votes(spark):
    got = {(r.line_no, r.user_id, r.movie_id, r.rating, r.ts) for r in clean_votes(_lines(spark)).collect()}
    assert got == {
        (1, "u1", "m1", 4.0, 10), (2, "u2", "m1", 3.0, 11), (13, "u10", "m2", 4.5, 19),
        (14, "u11", "m2", 5.0, 20), (16, "u13", "m3", 12.0, 21), (17, "\u00a0u14", "m3", 3.0, 22),
    }


def test_rejected_lines_partition_the_input(spark):
    lines = _lines(spark)
    reasons = {r.line_no: r.reason for r in rejected_lines(lines).collect()}
    assert reasons == {3: "empty_field", 4: "empty_field", 5: "bad_rating", 6: "bad_rating",
                       7: "bad_ts", 8: "field_count", 9: "field_count", 10: "bad_rating",
                       11: "blank", 12: "field_count", 15: "bad_ts"}
    kept = {r.line_no for r in clean_votes(lines).collect()}
    assert kept.isdisjoint(reasons) and kept | set(reasons) == set(range(1, len(LINES) + 1))


def test_tab_separated(spark):
    got = [(r.user_id, r.rating) for r in clean_votes(_lines(spark), sep="\t").collect()]
    assert got == [("u7", 3.5)]


def test_permissive_votes(spark):
    got = {r.line_no: (r.user_id, r.movie_id, r.rating, r.ts)
           for r in permissive_votes(_lines(spark)).collect()}
    assert 11 not in got  # blank line
    assert got[2] == ("u2 ", " m1 ", 3.0, 11)
    assert got[3] == ("u3", "m1", None, 12)
    assert got[4] == (None, "m1", 2.0, 15)
    assert got[5][2] != got[5][2]  # NaN stays NaN
    assert got[8] == ("u5", "m1", 2.0, None)
    assert got[9] == ("u6", "m1", 2.0, 14)
    assert got[10] == ("user_id", "movie_id", None, None)
    assert got[12] == ("u7\tm1\t3.5\t18", None, None, None)
    assert got[13] == ("u10", "m2", 4.5, 19)


def test_daily_file_reader_matches_line_parser(spark):
    root = tempfile.mkdtemp(prefix="daily-")
    good = [line for line in LINES if "\t" not in line and " " not in line and '"' not in line]
    for day in ("20240101", "20240102"):
        folder = os.path.join(root, day, "partition1")
        os.makedirs(folder)
        with open(os.path.join(folder, f"ratings.{day}.partition1.csv"), "w", newline="") as fh:
            fh.write("\n".join(good) + "\n")
    files = daily_files.read_clean(spark, root, ["20240102"])
    got = sorted((r.day, r.user_id, r.movie_id, r.rating, r.ts) for r in files.collect())
    parsed = clean_votes(_lines(spark, good, "20240102"))
    want = sorted((r.day, r.user_id, r.movie_id, r.rating, r.ts) for r in parsed.collect())
    assert got == want
    assert all(r.src_file.endswith("ratings.20240102.partition1.csv") for r in files.collect())
    assert daily_files.read_permissive(spark, root).count() == 2 * len([g for g in good if g])
    assert daily_files.matching_days(spark, root, ".*2") == ["20240102"]
    assert daily_files.matching_days(spark, root, "(2024)01(0[12])") == ["20240101", "20240102"]
    assert daily_files.matching_days(spark, root, "0101") == []


def test_header_csv_and_prefix(spark):
    folder = tempfile.mkdtemp(prefix="lookup-")
    path = os.path.join(folder, "movies.csv")
    with open(path, "w") as fh:
        # Made-up metadata rows; a title with a comma and doubled quotes.
        fh.write('id,title,runtime\n1,"Storm, ""The"" Sequel",120\n2,Salt,\n')
    df = lookup.read_metadata_csv(spark, path)
    assert [tuple(r) for r in df.orderBy("id").collect()] == [
        ("1", 'Storm, "The" Sequel', "120"), ("2", "Salt", None)]
    assert lookup.prefixed(df).columns == ["movie_id", "movie_title", "movie_runtime"]
    assert lookup.prefixed(lookup.prefixed(df)).columns == ["movie_id", "movie_title", "movie_runtime"]


def test_json_export_omits_nulls(spark):
    df = spark.createDataFrame([("m1", None, "90", 4.5, 2), ("m2", "Sé", None, 3.0, 1)],
                               "movie_id string, movie_title string, movie_runtime string, "
                               "avg_movie_rating double, number_of_votes bigint")
    got = [json.loads(r.json) for r in to_json_objects(df).collect()]
    assert {"movie_id": "m1", "movie_runtime": "90", "avg_movie_rating": 4.5, "number_of_votes": 2} in got
    assert {"movie_id": "m2", "movie_title": "Sé", "avg_movie_rating": 3.0, "number_of_votes": 1} in got


def test_filter_expression_refuses_statements(spark):
    view = spark.createDataFrame([("m1", "Salt", "90", 4.0, 5)],
                                 "movie_id string, movie_title string, movie_runtime string, "
                                 "avg_movie_rating double, number_of_votes bigint")
    assert R.query(view, "avg_movie_rating >= 3.5").count() == 1
    assert R.query(view, "movie_title LIKE 'select%'").count() == 0
    for bad in ["1=1 UNION SELECT 1", "movie_id IN (SELECT 1)", "1=1; DROP TABLE x",
                "reflect('java.lang.System', 'exit', '0') IS NULL"]:
        try:
            R.query(view, bad)
        except ValueError:
            continue
        raise AssertionError(f"accepted: {bad}")
