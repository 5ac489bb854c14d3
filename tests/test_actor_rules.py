"""Actor-ranking rules on invented credits and movies."""

from __future__ import annotations

import json

from marquee.operators import actors as A
from marquee.operators.audit import credit_parse_failures


def _cast(*entries):
    return json.dumps([dict(zip(["id", "order", "gender", "name", "credit_id"], e)) for e in entries])


def _frames(spark, credits, movies):
    c = spark.createDataFrame(credits, "movie_id string, title string, cast string")
    m = spark.createDataFrame(movies, "id string, budget string")
    return c, m


def test_decoding_and_best_billing(spark):
    # Made-up films: broken, empty and null casts; duplicate roles; null orders.
    credits = [
        ("f1", "One", _cast((1, 1, 2, "Ann", "a"), (1, 7, 2, "Ann", "b"), (2, None, 1, "Bo", "c"),
                            (2, 2, 1, "Bo", "d"), (3, 4, 0, "Cy", "e"), (4, 5, 0, "Di", "f"))),
        ("f2", "Two", "[]"),
        ("f3", "Three", None),
        ("f4", "Four", '[{"id": 9, "order": 0'),
    ]
    c, m = _frames(spark, credits, [("f1", "1000")])
    best = {r.id: r.order for r in A.best_billed(A.cast_with_budget(c, m)).collect()}
    assert best == {1: 1, 2: 2, 3: 4, 4: 5}
    q = {r.id for r in A.qualifying(A.best_billed(A.cast_with_budget(c, m))).collect()}
    assert q == {1, 2, 3}
    problems = {r.movie_id: r.problem for r in credit_parse_failures(c).collect()}
    assert problems == {"f2": "empty", "f3": "null", "f4": "broken"}


def test_budgets_film_counts_gender_and_ties(spark):
    budgets = ["1000", "999", "7", "abc", None, " 2500000 ", "1.2e7", "999.5", "3000000000", "-5"]
    movies = [(f"b{i}", b) for i, b in enumerate(budgets)]
    credits = [(f"b{i}", "t", _cast((50, 0, 2, "Budget", f"x{i}"))) for i in range(len(budgets))]
    # Actor 60: five qualifying films, gender 0 and 2 -> 2; actor 61: four films.
    for i in range(5):
        movies.append((f"g{i}", "5000"))
        credits.append((f"g{i}", "t", _cast((60, 0, 2 if i == 0 else 0, "Gen", f"g{i}"),
                                            (61, 1, 1, "Four", f"h{i}") if i < 4 else (62, 9, 2, "Low", f"l{i}"))))
    # Actor 70: gender 2 only on a credit billed too low, 0 elsewhere -> 0.
    for i in range(5):
        movies.append((f"k{i}", "8000"))
        credits.append((f"k{i}", "t", _cast((70, 0, 0, "Kay", f"k{i}"))))
    movies.append(("k9", "8000"))
    credits.append(("k9", "t", _cast((70, 6, 2, "Kay", "k9"))))
    # Eleven actors of gender 1 with equal means: the ten lowest ids rank.
    for a in range(100, 111):
        for i in range(5):
            movies.append((f"e{a}-{i}", "9000"))
            credits.append((f"e{a}-{i}", "t", _cast((a, 0, 1, f"E{a}", f"e{a}{i}"))))
    c, m = _frames(spark, credits, movies)
    best = A.best_billed(A.cast_with_budget(c, m))
    got = {r.movie_id: r.budget_value for r in best.where("id = 50").collect()}
    assert got["b0"] == 1000 and got["b5"] == 2500000 and got["b6"] == 12000000
    assert got["b8"] == 3000000000 and got["b3"] is None and got["b4"] is None and got["b9"] == -5
    qualifying = A.qualifying(best)
    assert {r.movie_id for r in qualifying.where("id = 50").collect()} == {"b0", "b5", "b6", "b7", "b8"}
    stats = {r.id: r for r in A.actor_stats(qualifying).collect()}
    assert stats[60].max_gender == 2 and stats[60].movie_count == 5
    assert stats[61].movie_count == 4
    assert stats[70].max_gender == 0 and stats[70].movie_count == 5
    top = A.top_per_gender(A.qualifying_actors(A.actor_stats(qualifying)), 10).collect()
    women = sorted((r.rank, r.id) for r in top if r.max_gender == 1)
    assert women == [(i + 1, 100 + i) for i in range(10)]
    assert 61 not in {r.id for r in top}


def test_cast_values_of_another_type_are_null(spark):
    # Made-up cast texts with mistyped values, non-object entries and trailing text.
    rows = [
        ('[{"id": 1, "order": "3", "name": "A", "gender": 1.5, "extra": [1]}, {"id": 2, "order": 1, "name": 5}]',),
        ('[{"id": 3, "order": 3000000000, "credit_id": "c"}]',),
        ('[{"id": 6, "name": "F"}, 7]',),
        ('[{"id": 4}] trailing',),
        ('{"id": 5}',),
        ('  []  ',),
    ]
    from marquee.functions.cast_json import decode_cast
    from pyspark.sql import functions as F

    got = [r.c for r in spark.createDataFrame(rows, "cast string")
           .select(decode_cast(F.col("cast")).alias("c")).collect()]
    a, b = got[0]
    assert (a.id, a.order, a.name, a.gender) == (1, None, "A", None)
    assert (b.id, b.order, b.name) == (2, 1, None)
    (only,) = got[1]
    assert (only.id, only.order, only.credit_id) == (3, None, "c")
    assert got[2] is None  # an element that is not an object
    assert got[3] is None and got[4] is None and got[5] == []
