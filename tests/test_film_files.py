"""Film search from a stored index, and metadata files whose texts must survive loading."""

from __future__ import annotations

import csv
import gzip
import io
import math
import re

from pyspark.sql import functions as F

from marquee.plans.film_files import load_film_files
from marquee.plans.film_index import FILM_SEARCH_SQL, FilmIndex, film_search
from oracle import assert_same_rows


def test_search_equals_sql(spark, odd):
    assert_same_rows(film_search(spark, odd), FILM_SEARCH_SQL, odd)


# Made-up films: repeated rows, missing texts, accents, digits, and one without any word.
FILMS = [("1", "Blue Élan", None, "The blue boat. A boat, blue!"), ("1", "Blue Élan", "Zzz", None), ("2", "élan 42", "blue", None),
         ("3", None, None, "..."), ("4", "Boat_boat", "", "x" * 5000), ("5", "Other", None, None), ("5", "Other", None, None)]


def test_search_by_a_later_opened_index(spark, tmp_path):
    schema = "id string, title string, tagline string, overview string"
    movies = spark.createDataFrame(FILMS, schema)
    FilmIndex(spark, str(tmp_path)).build(movies)
    index = FilmIndex(spark, str(tmp_path))
    texts = {}
    for i, *parts in FILMS:
        texts.setdefault(i, []).append(parts)
    words = {i: re.findall(r"[^\W_]+", "\n".join(min(t for t in c if t is not None) for c in zip(*rows) if any(t is not None for t in c)).lower())
             for i, rows in texts.items()}
    mean = sum(map(len, words.values())) / len(words)
    want = {}
    for word in ("blue", "boat", "élan"):
        n = sum(word in w for w in words.values())
        for i, w in words.items():
            if f := w.count(word):
                want[i] = want.get(i, 0) + math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(w) / mean))
    got = index.search("BOAT, blue boat Élan").orderBy("rank").collect()
    assert [r.movie_id for r in got] == sorted(want, key=lambda i: (-want[i], i))
    assert all(math.isclose(r.score, want[r.movie_id]) for r in got) and [r.rank for r in got] == list(range(1, len(want) + 1))
    assert index.search("").count() == index.search("unheard-of").count() == 0
    index.build(movies.where("id = '5'"))
    assert [r.title for r in index.search("other boat").collect()] == ["Other"]
    index.build(movies.limit(0))
    assert index.search("other").count() == 0


def test_files_keep_every_text(spark, tmp_path):
    """Deliberately awkward texts, written by Python's own CSV writer."""
    odd = ['a,b', '"', '""', '"quoted"', 'back\\slash', 'ends in \\', '\\"', ' blanks ', '\ttab\t', 'two\nlines', 'old\r\nbreak', 'a\rb',
           '[{"name": "O\'Neil, \\"Jr\\"", "id": 7}]', '007', 'null', 'NaN', '#note', '日本語 é', ' ', "'", 'x' * 100_000, '', None]
    rows = [[str(i), value, "last"] for i, value in enumerate(odd)] + [["same", "row", value] for value in odd] + [["same", "row", None]]
    for name, header, line_end, pack in (("movies", ["id", "text", "end"], "\n", False), ("credits", ["movie_id", "a b", "cast"], "\r\n", False),
                                         ("lookup", ["id", "title", "runtime"], "\n", True)):
        text = io.StringIO()
        csv.writer(text, lineterminator=line_end).writerows([header] + rows)
        data = text.getvalue().encode()
        (tmp_path / (f"{name}.csv" + ".gz" * pack)).write_bytes(gzip.compress(data) if pack else data)
    files = {"movies": "movies.csv", "credits": "credits.csv", "lookup": "lookup.csv.gz"}
    got = load_film_files(spark, {name: str(tmp_path / path) for name, path in files.items()}, str(tmp_path / "tables"))
    want = sorted((name, row[0], repr([value or None for value in row])) for name in files for row in rows)
    found = sorted((r.file, r.id, repr(list(r.fields))) for r in got.collect())
    assert [pair for pair in zip(found, want) if pair[0] != pair[1]] == [] and len(found) == len(want)
    stored = spark.read.parquet(str(tmp_path / "tables" / "credits"))
    assert stored.columns == ["movie_id", "a b", "cast"] and stored.where(F.col("a b") == "two\nlines").count() == 1
