"""Hand-built edge cases for the catalog reports, expected values worked out by hand.

All ids, names and numbers here are made up for the tests.
"""

from __future__ import annotations

import pytest

from screenlytics.plans import collaborations, genres, people, series, titles
from tests.conftest import make_catalog, rows_of


def title(tconst, kind="movie", adult=0, year=2000, runtime=100, genres_=None, name=None):
    return (tconst, kind, name or f"T {tconst}", name or f"T {tconst}", adult, year, None, runtime, genres_)


def test_null_marker_cells_become_null(spark):
    cat = make_catalog(spark, titles=[title("tt1", genres_="\\N")])
    from screenlytics.catalog import conform, SCHEMAS

    cleaned = conform(cat.titles, SCHEMAS["titles"])
    assert cleaned.collect()[0]["genres"] is None


def test_horror_excludes_null_adult_flag(spark):
    cat = make_catalog(
        spark,
        titles=[title("tt1", genres_="Horror"), title("tt2", adult=None, genres_="Horror"), title("tt3", genres_="Drama")],
        ratings=[("tt1", 6.0, 10), ("tt2", 7.0, 10), ("tt3", 7.0, 10)],
    )
    assert rows_of(titles.horror_movie_ratings(cat), "tconst") == [("tt1",)]


def test_acclaimed_thresholds_are_strict_and_any_type(spark):
    cat = make_catalog(
        spark,
        titles=[title("tt1"), title("tt2"), title("tt3", kind="tvSeries")],
        ratings=[("tt1", 8.0, 10001), ("tt2", 8.1, 10000), ("tt3", 8.1, 10001)],
    )
    assert rows_of(titles.acclaimed_titles(cat), "tconst") == [("tt3",)]


def test_yearly_counts_include_bounds(spark):
    cat = make_catalog(
        spark,
        titles=[title(f"tt{y}", year=y, genres_="Documentary") for y in (1989, 1990, 1999, 2000, 2024, 2025)],
    )
    assert rows_of(titles.yearly_movie_counts(cat)) == [(2000, 1), (2024, 1)]
    assert rows_of(titles.yearly_documentary_counts(cat)) == [(1990, 1), (1999, 1), (2000, 1), (2024, 1)]


def test_weighted_ranking_counts_repeated_credit_twice_in_sums(spark):
    cat = make_catalog(
        spark,
        titles=[title("tt1"), title("tt2")],
        ratings=[("tt1", 8.0, 100), ("tt2", 5.0, 100)],
        principals=[("tt1", 1, "nm1", "actor", None, None), ("tt1", 2, "nm1", "actor", None, None),
                    ("tt2", 1, "nm1", "actor", None, None)],
        people=[("nm1", "Pat", None, None, None, None)],
    )
    row = people.performer_weighted_ranking(cat, min_movies=2).collect()[0]
    assert (row["rank"], row["average_rating"], row["total_votes"], row["num_movies"]) == (1, 7.0, 300, 2)


def test_weighted_ranking_ties_share_rank_and_zero_votes_rank_last(spark):
    rows_titles, rows_ratings, credits, names = [], [], [], []
    plan = {"nm1": 9.0, "nm2": 9.0, "nm3": 8.0, "nm4": None}
    for i, (person, rating) in enumerate(plan.items()):
        tconst = f"tt{i}"
        rows_titles.append(title(tconst))
        rows_ratings.append((tconst, rating if rating is not None else 5.0, 0 if rating is None else 10))
        credits.append((tconst, 1, person, "actress", None, None))
        names.append((person, person.upper(), None, None, None, None))
    cat = make_catalog(spark, titles=rows_titles, ratings=rows_ratings, principals=credits, people=names)
    got = rows_of(people.performer_weighted_ranking(cat, min_movies=1), "nconst", "rank", "average_rating")
    assert got == [("nm1", 1, 9.0), ("nm2", 1, 9.0), ("nm3", 3, 8.0), ("nm4", 4, None)]


def test_longest_movies_keep_unknown_writer_with_null_name(spark):
    cat = make_catalog(
        spark,
        titles=[title("tt1", runtime=300), title("tt2", runtime=200)],
        crew=[("tt1", "nm9", None), ("tt2", None, "nm1,nm404")],
        people=[("nm1", "Writer One", None, None, None, None)],
    )
    got = rows_of(people.longest_movie_writing_credits(cat, top_n=1), "tconst", "writer_id", "primaryName")
    assert got == [("tt2", "nm1", "Writer One"), ("tt2", "nm404", None)]


def test_small_filmography_mean_rounds_half_up(spark):
    ratings = [("tt1", 8.0, 1000), ("tt2", 8.1, 1000), ("tt3", 8.1, 1000), ("tt4", 8.1, 1000)]
    cat = make_catalog(
        spark,
        titles=[title(t) for t, _, _ in ratings],
        ratings=ratings,
        crew=[(t, "nm1", None) for t, _, _ in ratings],
        people=[("nm1", "Dee", None, None, None, None)],
    )
    row = people.small_filmography_directors(cat).collect()[0]
    assert (row["rank"], row["avg_rating"], row["num_movies"]) == (1, 8.08, 4)


def test_yearly_best_breaks_ties_by_id_and_needs_more_than_min_votes(spark):
    cat = make_catalog(
        spark,
        titles=[title(f"tt{i}", year=2001) for i in range(1, 6)],
        ratings=[("tt1", 7.0, 2000), ("tt2", 7.0, 2000), ("tt3", 7.0, 2000), ("tt4", 7.0, 2000), ("tt5", 9.0, 1000)],
    )
    assert rows_of(titles.yearly_best_movies(cat), "rank", "tconst") == [(1, "tt1"), (2, "tt2"), (3, "tt3")]


def test_actor_counts_distinct_titles_and_drama_counts_rows(spark):
    cat = make_catalog(
        spark,
        titles=[title("tt1", runtime=200, genres_="Drama")],
        principals=[("tt1", 1, "nm1", "actor", None, None), ("tt1", 2, "nm1", "actor", None, None),
                    ("tt1", 3, "nm2", "actress", None, None)],
        people=[("nm1", "A", None, None, None, None), ("nm2", "B", None, None, None, None)],
    )
    assert rows_of(people.actor_title_counts(cat), "nconst", "uniqueTitleCount") == [("nm1", 1)]
    assert rows_of(people.long_drama_actor_counts(cat), "nconst", "movie_count") == [("nm1", 2)]


def test_director_means_merge_namesakes(spark):
    cat = make_catalog(
        spark,
        titles=[title("tt1"), title("tt2")],
        ratings=[("tt1", 6.0, 5), ("tt2", 8.0, 5)],
        crew=[("tt1", "nm1", None), ("tt2", "nm2", None)],
        people=[("nm1", "Sam Lee", None, None, None, None), ("nm2", "Sam Lee", None, None, None, None)],
    )
    assert rows_of(people.director_mean_ratings(cat)) == [("Sam Lee", 7.0)]


def test_genre_reports_split_lists_and_skip_null_genres(spark):
    cat = make_catalog(
        spark,
        titles=[title("tt1", genres_="Comedy,Drama"), title("tt2", genres_=None)],
        ratings=[("tt1", 7.0, 50), ("tt2", 9.0, 80)],
    )
    assert rows_of(genres.genre_mean_ratings(cat)) == [("Comedy", 7.0), ("Drama", 7.0)]
    assert rows_of(genres.genre_best_movie(cat), "genre", "tconst") == [("Comedy", "tt1"), ("Drama", "tt1")]
    assert rows_of(genres.genre_most_voted_movies(cat), "genre", "rank", "tconst") == [
        ("Comedy", 1, "tt1"), ("Drama", 1, "tt1"),
    ]


def test_season_means_skip_unrated_and_seasonless_episodes(spark):
    cat = make_catalog(
        spark,
        titles=[title("tt0", kind="tvSeries", name="Show")],
        episodes=[("tt1", "tt0", 1, 1), ("tt2", "tt0", 1, 2), ("tt3", "tt0", 1, 3), ("tt4", "tt0", None, 4)],
        ratings=[("tt1", 6.0, 5), ("tt2", 8.0, 5), ("tt4", 1.0, 5)],
    )
    assert rows_of(series.season_mean_ratings(cat)) == [("tt0", "Show", 1, 7.0)]


def test_self_partnership_removes_writer(spark):
    cat = make_catalog(
        spark,
        titles=[title("tt1"), title("tt2"), title("tt3")],
        ratings=[("tt1", 9.0, 5), ("tt2", 9.0, 5), ("tt3", 9.0, 5)],
        crew=[("tt1", "nm1", "nm1"), ("tt2", "nm1", "nm1"), ("tt3", "nm2", "nm1")],
        people=[("nm1", "Solo", None, None, None, None), ("nm2", "Other", None, None, None, None)],
    )
    assert collaborations.writer_director_partners(cat).count() == 0


def test_translated_cut_comes_before_title_join(spark):
    cat = make_catalog(
        spark,
        titles=[title("tt2")],
        akas=[("tt1", i, "x", None, lang, None, None, 0) for i, lang in enumerate(["en", "fr", "de"])]
        + [("tt2", i, "y", None, lang, None, None, 0) for i, lang in enumerate(["en", "fr"])]
        + [("tt3", 1, "z", None, "en", None, None, 0)],
    )
    assert rows_of(titles.most_translated_titles(cat, top=2), "titleId", "langCount") == [("tt2", 2)]


def test_debut_year_filter_comes_first(spark):
    cat = make_catalog(
        spark,
        titles=[title("tt1", year=1895), title("tt2", year=1905)],
        principals=[("tt1", 1, "nm1", "actor", None, None), ("tt2", 1, "nm1", "actor", None, None)],
    )
    assert rows_of(people.performer_debut_cohorts(cat)) == [(1905, 1)]


def test_lowest_rated_is_empty_when_only_minimum_has_null_votes(spark):
    cat = make_catalog(
        spark, titles=[title("tt1"), title("tt2")], ratings=[("tt1", 1.0, None), ("tt2", 2.0, 10)]
    )
    assert titles.lowest_rated_movies(cat).count() == 0


def test_genre_pairs_are_sorted_and_repeats_pair_with_themselves(spark):
    cat = make_catalog(spark, titles=[title("tt1", genres_="C,A,B"), title("tt2", genres_="A,A")])
    assert rows_of(genres.genre_pair_counts(cat)) == [("A", "A", 1), ("A", "B", 1), ("A", "C", 1), ("B", "C", 1)]


def test_costar_projects_multiply_repeated_credits(spark):
    credits = [("tt1", i, "nm1", "actor", None, None) for i in (1, 2)]
    credits += [("tt1", i, "nm2", "actress", None, None) for i in (3, 4, 5)]
    cat = make_catalog(
        spark,
        titles=[title("tt1")],
        principals=credits,
        people=[("nm1", "One", None, None, None, None), ("nm2", "Two", None, None, None, None)],
    )
    assert rows_of(collaborations.frequent_costars(cat), "actor1", "actor2", "projects") == [("nm1", "nm2", 6)]


def test_recent_panned_thresholds_are_strict(spark):
    cat = make_catalog(
        spark,
        titles=[title("tt1", year=2010), title("tt2", year=2011), title("tt3", year=2011), title("tt4", year=2011)],
        ratings=[("tt1", 4.0, 6000), ("tt2", 5.0, 6000), ("tt3", 4.0, 5000), ("tt4", 4.9, 5001)],
    )
    assert rows_of(titles.recent_panned_movies(cat), "tconst") == [("tt4",)]


def test_series_directors_null_empty_and_episode_counts(spark):
    cat = make_catalog(
        spark,
        titles=[title("tt1", kind="tvSeries"), title("tt2", kind="tvSeries"), title("tt3", kind="tvSeries")],
        episodes=[("tt11", "tt1", 1, 1), ("tt12", "tt1", 1, 2), ("tt13", "tt1", 1, 2),
                  ("tt21", "tt2", 1, 1), ("tt31", "tt3", 1, 1)],
        crew=[("tt1", "nm2,nm1", None), ("tt2", None, None), ("tt3", "nm404", None)],
        people=[("nm1", "Bea", None, None, None, None), ("nm2", "Al", None, None, None, None)],
    )
    got = {r["tconst"]: (r["episode_count"], r["directors"]) for r in series.series_episode_counts(cat).collect()}
    assert got == {"tt1": (3, ["Al", "Bea"]), "tt2": (1, None), "tt3": (1, [])}


def test_young_debut_exclusions(spark):
    cat = make_catalog(
        spark,
        titles=[title("tt1", year=None), title("tt2", year=2000), title("tt3", year=1995),
                title("tt4", year=2010), title("tt5", year=2000)],
        ratings=[("tt1", 5.0, 1), ("tt2", 6.0, 1), ("tt4", 7.0, 1), ("tt5", 8.0, 1)],
        principals=[("tt1", 1, "nm1", "actor", None, None), ("tt2", 1, "nm1", "actor", None, None),
                    ("tt2", 2, "nm2", "actress", None, None),
                    ("tt3", 1, "nm3", "actor", None, None), ("tt4", 1, "nm3", "actor", None, None),
                    ("tt5", 1, "nm4", "actor", None, None)],
        people=[("nm1", "Undated", 1990, None, None, None), ("nm2", "Twentyfive", 1975, None, None, None),
                ("nm3", "Late", 1977, None, None, None), ("nm4", "Young", 1990, None, None, None)],
    )
    assert rows_of(people.young_debut_ratings(cat), "nconst", "age") == [("nm4", 10)]


@pytest.mark.parametrize("values,expected", [([1, 2, 3, None], (3, 2.0, 1.0, 1.0, 3.0))])
def test_profile_numeric_statistics(spark, values, expected):
    from screenlytics.plans.profile import profile_numeric

    cat = make_catalog(spark, episodes=[(f"tt{i}", "tt0", v, None) for i, v in enumerate(values)])
    row = [r for r in profile_numeric(cat, tables=["episodes"]).collect() if r["column_name"] == "seasonNumber"][0]
    assert (row["non_null"], row["mean"], row["stddev"], row["min"], row["max"]) == expected


def test_detail_columns_keep_the_same_rows(spark, sf0001):
    from screenlytics.catalog import load_catalog

    cat = load_catalog(spark, sf0001)
    expected_columns = {
        titles.horror_movie_ratings: list(titles.TITLE_COLUMNS) + ["averageRating", "numVotes"],
        titles.acclaimed_titles: ["tconst", "averageRating", "numVotes"] + list(titles.TITLE_COLUMNS[1:]),
        people.performer_weighted_ranking: ["nconst", "weighted_sum", "total_votes", "num_movies", "average_rating", "primaryName", "rank"],
        people.small_filmography_directors: ["director_id", "avg_rating", "num_movies", "nconst", "primaryName", "rank"],
        collaborations.frequent_costars: ["actor2", "actor1", "projects", "firstActor", "secondActor"],
    }
    for report, columns in expected_columns.items():
        plain, detailed = report(cat), report(cat, detail=True)
        assert detailed.columns == columns
        shared = [c for c in plain.columns if c in columns]
        assert rows_of(plain, *shared) == rows_of(detailed, *shared)
    longest = people.longest_movie_writing_credits(cat, detail=True)
    assert longest.columns[-5:] == ["writers", "rank", "writer_id", "nconst", "primaryName"]
    assert rows_of(longest, "tconst", "writer_id") == rows_of(people.longest_movie_writing_credits(cat), "tconst", "writer_id")
