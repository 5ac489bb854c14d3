"""Actor-ranking queries against their SQL statements."""

from __future__ import annotations

import pytest

from marquee.plans import actor_jobs as J
from oracle import assert_same_rows

CASES = [
    ("cast_decode", J.cast_decode, J.CAST_DECODE_SQL),
    ("cast_entries", J.cast_entries, J.CAST_ENTRIES_SQL),
    ("cast_with_budget", J.cast_with_budget, J.CAST_WITH_BUDGET_SQL),
    ("budget_parse", J.budget_parse, J.BUDGET_PARSE_SQL),
    ("best_billed_credit", J.best_billed_credit, J.BEST_BILLED_CREDIT_SQL),
    ("qualifying_credits", J.qualifying_credits, J.QUALIFYING_CREDITS_SQL),
    ("actor_stats", J.actor_stats, J.ACTOR_STATS_SQL),
    ("qualifying_actors", J.qualifying_actors, J.QUALIFYING_ACTORS_SQL),
    ("actors_by_budget", J.actors_by_budget, J.ACTORS_BY_BUDGET_SQL),
    ("actors_of_gender", J.actors_of_gender, J.ACTORS_OF_GENDER_SQL),
    ("actor_films", J.actor_films, J.ACTOR_FILMS_SQL),
    ("actor_trimmed_geomean", J.actor_trimmed_geomean, J.ACTOR_TRIMMED_GEOMEAN_SQL),
    ("top_actors_by_gender", J.top_actors_by_gender, J.TOP_ACTORS_BY_GENDER_SQL),
    ("top_actor_film_ratings", J.top_actor_film_ratings, J.TOP_ACTOR_FILM_RATINGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, which, name, job, sql):
    from marquee_data import data_folder
    folder = data_folder(which)
    assert_same_rows(job(spark, folder), sql, folder)
