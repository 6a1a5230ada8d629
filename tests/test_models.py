from collections import Counter, defaultdict

import numpy as np

from cinelake.models.casting import recommend_performers
from cinelake.models.genres import predict_missing_genres
from cinelake.models.ratings import predict_title_rating
from cinelake.models.segments import cluster_movies
from cinelake.operators import overlap
from tests.awkward import generate_edge_case_tables
from tests.brute_force import generate_clustered_casts
from tests.support import assert_rows_equal, select, write_raw_tables


def is_held_out(tconst: str | None) -> bool:
    return bool(tconst) and tconst[-1] in "05"


def split(tconst: str, label, unlabelled_split: str) -> str:
    return unlabelled_split if not label else "test" if is_held_out(tconst) else "train"


def test_rating_model_beats_mean_baseline_on_test_set(spark, medium_catalogue):
    rows = predict_title_rating(spark, medium_catalogue).collect()
    actual = select(
        medium_catalogue,
        "SELECT DISTINCT tconst, average_rating FROM titles LEFT JOIN best_ratings USING (tconst) WHERE tconst NOTNULL",
    )
    assert_rows_equal(
        [row[:3] for row in rows],
        [(key, split(key, rating, "unrated"), rating) for key, rating in actual],
    )
    assert all(1 <= row.predicted_rating <= 10 for row in rows)
    train_mean = np.mean(
        [row.actual_rating for row in rows if row.data_split == "train"]
    )
    y_true, y_pred = np.array([row[2:] for row in rows if row.data_split == "test"]).T
    assert np.linalg.norm(y_true - y_pred) < 0.8 * np.linalg.norm(y_true - train_mean)


def test_genre_model_beats_majority_class_baseline_on_test_set(spark, medium_catalogue):
    rows = predict_missing_genres(spark, medium_catalogue).collect()
    genres = dict(
        select(
            medium_catalogue,
            "SELECT tconst, list(genre) FROM title_genres GROUP BY tconst",
        )
    )
    titles = select(
        medium_catalogue, "SELECT DISTINCT tconst FROM titles WHERE tconst NOTNULL"
    )
    assert_rows_equal(
        [row[:2] for row in rows],
        [(key, split(key, genres.get(key), "unlabelled")) for key, in titles],
    )
    train_genre_counts = Counter(
        genre for key in genres if not is_held_out(key) for genre in genres[key]
    )
    assert {row.predicted_genre for row in rows} <= set(train_genre_counts)
    test_rows = [row for row in rows if row.data_split == "test"]
    baseline = np.mean(
        [
            max(train_genre_counts, key=train_genre_counts.get) in genres[row.tconst]
            for row in test_rows
        ]
    )
    assert (
        np.mean([row.predicted_genre in genres[row.tconst] for row in test_rows])
        > baseline + 0.2
    )


def test_models_are_robust_to_outlier_title_with_many_genres_and_directors(
    spark, tmp_path
):
    def make_title_row(tconst: str, genres: str) -> tuple:
        return tconst, "movie", None, None, 0, 2000, None, 90, genres

    # Each of the 300 directors has three training titles and one held-out title, all with the same genre and rating.
    directors = {
        f"tt{director}{suffix}": director
        for director in range(100, 400)
        for suffix in (1, 2, 3, 5)
    }
    genres = ["Drama", "Comedy", "Crime"]
    ratings = [4.0, 5.0, 6.0]
    data_dir = write_raw_tables(
        tmp_path,
        title_basics=[
            make_title_row(key, genres[directors[key] % 3]) for key in directors
        ]
        + [make_title_row("tt1", f"Odd{i}") for i in range(30)],
        title_crew=[
            (tconst, f"nm{directors[key]}", f"nm{directors[key]}")
            for key in directors
            for tconst in (key, "tt1")
        ],
        title_ratings=[(key, ratings[directors[key] % 3], 10) for key in directors]
        + [("tt1", 10.0, 10)],
    )
    genre_predictions_df = (
        predict_missing_genres(spark, data_dir)
        .filter("data_split = 'test'")
        .drop("data_split")
    )
    assert_rows_equal(
        genre_predictions_df,
        [(key, genres[directors[key] % 3]) for key in directors if is_held_out(key)],
    )
    rating_predictions = (
        predict_title_rating(spark, data_dir).filter("data_split = 'test'").collect()
    )
    assert (
        max(abs(row.actual_rating - row.predicted_rating) for row in rating_predictions)
        < 0.3
    )


def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward_catalogue, tmp_path
):
    tables = generate_edge_case_tables()
    modified_ratings = [
        (row[0], 2.0, 3) if row and is_held_out(row[0]) else row
        for row in tables["title_ratings"]
    ]
    modified_titles = [
        (*row[:8], "Secret") if row and is_held_out(row[0]) else row
        for row in tables["title_basics"]
    ]
    for query, overrides in (
        (predict_title_rating, {"title_ratings": modified_ratings}),
        (predict_missing_genres, {"title_basics": modified_titles}),
    ):
        modified_dir = write_raw_tables(
            tmp_path / query.__name__, **(tables | overrides)
        )
        label_cols = "data_split", "actual_rating"
        assert_rows_equal(
            query(spark, modified_dir).drop(*label_cols),
            query(spark, awkward_catalogue).drop(*label_cols),
        )


def test_models_handle_empty_training_set(spark, tmp_path):
    titles = [("tt5", "movie", "A", "A", 0, 2000, None, 90, "Drama"), ("tt6", "movie")]
    data_dir = write_raw_tables(
        tmp_path, title_basics=titles, title_ratings=[("tt5", 9.0, 10)]
    )
    assert_rows_equal(
        predict_title_rating(spark, data_dir),
        [("tt5", "test", 9.0, 5.5), ("tt6", "unrated", None, 5.5)],
    )
    assert_rows_equal(
        predict_missing_genres(spark, data_dir),
        [("tt5", "test", None), ("tt6", "unlabelled", None)],
    )
    assert_rows_equal(cluster_movies(spark, data_dir), [("tt5", 0)])
    assert_rows_equal(recommend_performers(spark, data_dir), [])


def test_clustering_converges_to_eight_compact_clusters(spark, medium_catalogue):
    feature_rows = select(
        medium_catalogue,
        """
        SELECT tconst, min(start_year), ln(min(runtime_minutes)), average_rating, ln(number_of_votes)
        FROM titles JOIN best_ratings USING (tconst)
        WHERE title_type = 'Movie' AND start_year BETWEEN 1870 AND 2040 AND runtime_minutes BETWEEN 1 AND 1440
        GROUP BY ALL
        """,
    )
    assignments = dict(cluster_movies(spark, medium_catalogue).collect())
    assert len(assignments) == len(feature_rows) and set(assignments.values()) == set(
        range(8)
    )
    points, labels = np.array([row[1:] for row in feature_rows]), np.array(
        [assignments[row[0]] for row in feature_rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(8)]
    )
    nearest_clusters = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert np.mean(nearest_clusters == labels) >= 0.97
    assert np.sum((points - centroids[labels]) ** 2) <= 0.5 * np.sum(points**2)


def load_collaborations(
    data_dir: str,
) -> tuple[dict[str, set[str]], set[tuple[str, str]]]:
    """Return each director's performers in training titles and the (director, performer) pairs in held-out titles."""
    train_collaborators = defaultdict(set)
    held_out_pairs = set()
    sql = """
        SELECT tconst, d.nconst, p.nconst FROM directed d JOIN casts p USING (tconst) WHERE d.nconst <> p.nconst
    """
    for title, director, performer in select(data_dir, sql):
        if is_held_out(title):
            held_out_pairs.add((director, performer))
        else:
            train_collaborators[director].add(performer)
    return train_collaborators, held_out_pairs


def assert_ten_new_performers_each(rows, train_collaborators):
    all_performers = set().union(*train_collaborators.values())
    recommendations = defaultdict(dict)
    for director, rank, performer in rows:
        recommendations[director][performer] = rank
    assert set(recommendations) <= set(train_collaborators)
    for director, collaborators in train_collaborators.items():
        eligible = all_performers - collaborators - {director}
        assert set(recommendations[director]) <= eligible
        assert sorted(recommendations[director].values()) == list(
            range(1, min(10, len(eligible)) + 1)
        )


def test_recommendations_beat_popularity_baseline(spark, medium_catalogue):
    rows = recommend_performers(spark, medium_catalogue).collect()
    train_collaborators, held_out_pairs = load_collaborations(medium_catalogue)
    assert_ten_new_performers_each(rows, train_collaborators)
    director_counts = Counter(
        performer
        for collaborators in train_collaborators.values()
        for performer in collaborators
    )
    by_popularity = sorted(
        director_counts, key=lambda performer: (-director_counts[performer], performer)
    )
    baseline = {
        (director, performer)
        for director, collaborators in train_collaborators.items()
        for performer in [
            candidate
            for candidate in by_popularity
            if candidate not in collaborators and candidate != director
        ][:10]
    }
    assert len({(row[0], row[2]) for row in rows} & held_out_pairs) > 1.5 * len(
        baseline & held_out_pairs
    )


def test_recommendations_exclude_existing_collaborators_from_large_casts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(overlap, "MAX_PAIRS_PER_GROUP", 30)
    casts = {
        "tt1": range(60),
        "tt2": range(60),
        "tt3": range(40, 66),
        "tt4": [1, 70],
        "tt6": [2, 71],
    }
    data_dir = write_raw_tables(
        tmp_path,
        title_crew=[
            ("tt1", "d1,nm3"),
            ("tt2", "d1"),
            ("tt3", "d2,d3"),
            ("tt4", "d2,d4"),
            ("tt6", "d1"),
            ("tt7", "d5"),
        ],
        title_principals=[
            (title, 1, f"nm{i}", "actor") for title in casts for i in casts[title]
        ],
    )
    assert_ten_new_performers_each(
        recommend_performers(spark, data_dir).collect(),
        load_collaborations(data_dir)[0],
    )


def test_recommendations_find_candidates_beyond_multiple_tiers_of_large_casts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(overlap, "MAX_PAIRS_PER_GROUP", 0)
    casts = {f"tt{i}1": range(70) for i in range(4)} | {
        f"tt{i}2": range(70 + i, 73 + i) for i in range(30)
    }
    crew = [
        (title, "everywhere" if title[-1] == "1" else f"d{title}") for title in casts
    ]
    crew += [(f"tt{i}2", "everywhere,picky") for i in range(0, 21, 3)] + [
        ("tt01", "picky"),
        ("tt252", "picky"),
    ]
    credits = [(title, 1, f"nm{i}", "actor") for title in casts for i in casts[title]]
    data_dir = write_raw_tables(tmp_path, title_crew=crew, title_principals=credits)
    assert_ten_new_performers_each(
        recommend_performers(spark, data_dir).collect(),
        load_collaborations(data_dir)[0],
    )


def test_recommendations_avoid_cross_join_for_fully_connected_directors(
    spark, tmp_path
):
    """A cross join of these directors and performers would produce 400 million rows."""
    size = 20_000
    crew = [("tt1", f"d{i}") for i in range(size)] + [("tt2", "newcomer")]
    credits = [("tt1", 1, f"nm{i}", "actor") for i in range(size)] + [
        ("tt2", 1, "nm0", "actor")
    ]
    rows = recommend_performers(
        spark, write_raw_tables(tmp_path, title_crew=crew, title_principals=credits)
    ).collect()
    assert_rows_equal(
        [row[:2] for row in rows], [("newcomer", rank) for rank in range(1, 11)]
    )
    assert len({row.performer_nconst for row in rows} - {"nm0"}) == 10


def test_recommendation_shuffle_bytes_per_credit_are_bounded(
    spark, tmp_path, shuffled_by
):
    casts = generate_clustered_casts(4000)
    crew = [(title, f"d{i % 200}") for i, title in enumerate(casts)]
    credits = [
        (title, 1, person, "actor") for title in casts for person in casts[title]
    ]
    data_dir = write_raw_tables(tmp_path, title_crew=crew, title_principals=credits)
    assert (
        shuffled_by(lambda: recommend_performers(spark, data_dir).collect())
        / len(credits)
        < 300
    )
