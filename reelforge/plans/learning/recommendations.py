"""Recommend the films that each user is most likely to rate next.

Each film has one primary genre, stored in `shelf`. The model assumes a user chooses a genre based
on their history, then a film in it based on popularity (`audience`). The ranking within a genre is
therefore the same for all users, so the exact top N comes from scanning a few ranked lists instead
of scoring every user-film pair. Only heavy users need entries beyond the head of each list. The
heads are broadcast, so candidates are generated and ranked in the partition that holds the user's
interactions, without a shuffle.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.catalog.metadata import extract_film_genres
from reelforge.operators.dedup import get_top_n_per_key
from reelforge.operators.joins import join_spread
from reelforge.operators.ordering import with_position
from reelforge.plans.learning.holdout import split_ratings
from reelforge.plans.ratings.summaries import current_ratings
from reelforge.session import get_task_count_for_rows
from reelforge.sinks.scratch import stage
from reelforge.sources.tables import FILM_METADATA

# Pseudo-count that smooths each user's genre preferences toward the global distribution.
PRIOR_INTERACTIONS = 25

# Key of the global ranked list, which covers genres that a user has never rated.
_ALL_FILMS = "all"
_POSITIONS_PER_ROW = 1_000
# Maximum number of entries across all list heads. Does not affect results.
_HEAD_ENTRIES = 20_000
# Approximate number of rows generated per interaction when ranking candidates.
_CANDIDATES_PER_PICK = 4


def recommend_films(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Recommend unrated catalog films to each user; `score` is the interaction probability.

    Each active user's latest rating is held out of training for evaluation.
    """
    train_df, _ = split_ratings(current_ratings(spark, data_dir))
    genre_key = F.concat_ws(":", F.lit("genre"), F.get("genres", 0)).alias("shelf")
    catalog = extract_film_genres(FILM_METADATA.read(spark, data_dir)).select(
        "movie_id", genre_key
    )
    return recommend(train_df, catalog, places)


def recommend(train_df: DataFrame, catalog: DataFrame, places: int) -> DataFrame:
    """Return the top `places` unrated films per user in `train_df`, a stored or staged table.

    `catalog` maps each `movie_id` to its genre (`shelf`). Films with no ratings are excluded.
    """
    ranked_lists = _build_ranked_lists(train_df, catalog)
    list_bounds = stage(
        ranked_lists.groupBy("shelf").agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.sum("audience").alias("picks"),
        ),
        "list-extents",
    )
    head_size = _HEAD_ENTRIES // max(list_bounds.count(), 1)
    with_bounds = join_spread(
        ranked_lists,
        list_bounds.select("shelf", "first"),
        ["shelf"],
        spread_by=["position"],
    )
    ranked_lists = with_bounds.withColumn(
        "in_head", F.col("position") < F.col("first") + head_size
    ).drop("shelf")
    list_bounds = list_bounds.drop("shelf")

    rating_counts = train_df.groupBy("user_id").count()
    heavy_users = stage(
        rating_counts.filter(F.col("count") + places > head_size).select("user_id"),
        "busy-users",
    )
    train_df = train_df.select("user_id", "movie_id")
    regular_ratings = join_spread(
        train_df, heavy_users, ["user_id"], spread_by=["movie_id"], how="left_anti"
    )
    preferences = _compute_user_preferences(
        regular_ratings, train_df, ranked_lists, list_bounds
    )
    recommendations = _select_top_candidates(
        _get_head_candidates(preferences, ranked_lists, places), places
    )
    if heavy_users.isEmpty():
        return recommendations

    heavy_ratings = join_spread(
        train_df, heavy_users, ["user_id"], spread_by=["movie_id"], how="left_semi"
    )
    heavy_ratings = stage(heavy_ratings, "busy-picks")
    positions = _get_candidate_positions(
        _compute_user_preferences(
            heavy_ratings, heavy_ratings, ranked_lists, list_bounds
        ),
        places,
    )
    candidates = join_spread(
        positions, ranked_lists, ["position"], spread_by=["user_id"]
    )
    unrated = _score_candidates(candidates).join(
        heavy_ratings, ["user_id", "movie_id"], "left_anti"
    )
    return recommendations.union(
        stage(_select_top_candidates(unrated, places), "busy-lists")
    )


def _score_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.selectExpr("user_id", "movie_id", "weight * audience AS score")


def _select_top_candidates(candidates: DataFrame, places: int) -> DataFrame:
    # A film can come from both its genre list and the global list; keep the higher, genre score.
    scored = candidates.groupBy("user_id", "movie_id").agg(
        F.max("score").alias("score")
    )
    top_candidates = get_top_n_per_key(
        scored, ["user_id"], [F.desc("score"), "movie_id"], places
    )
    return top_candidates.select("user_id", "place", "movie_id", "score")


def _rerank_with_extra_candidates(
    recommendations: DataFrame, candidates: DataFrame, places: int
) -> DataFrame:
    """Rerank recommendations for the few users with `candidates` beyond the list heads."""
    users = stage(candidates.select("user_id").distinct(), "deep-users")
    unchanged, to_rerank = (
        join_spread(
            recommendations, users, ["user_id"], spread_by=["place"], how=join_type
        )
        for join_type in ("left_anti", "left_semi")
    )
    return unchanged.union(
        _select_top_candidates(to_rerank.drop("place").union(candidates), places)
    )


def _get_head_candidates(
    preferences: DataFrame, ranked_lists: DataFrame, places: int
) -> DataFrame:
    """Score the first `places` unrated films per list, for users who only need the list heads.

    A list with that many candidates sets a lower bound (`floor`) on the user's top scores, and
    candidates below it are pruned.
    """
    list_heads = ranked_lists.filter("in_head").select(
        "position", "movie_id", "audience"
    )
    list_heads = F.broadcast(stage(list_heads, "list-heads"))
    cutoff = F.col("first") + F.size("seen") + (places - 1)
    with_cutoff = preferences.withColumn(
        "position", F.when(cutoff <= F.col("last"), cutoff)
    )
    score_threshold = F.max(F.col("weight") * F.col("audience")).over(
        Window.partitionBy("user_id")
    )
    unrated_positions = F.slice(
        F.array_except(F.sequence("first", F.least("last", cutoff)), "seen"), 1, places
    )
    positions = (
        with_cutoff.join(list_heads, "position", "left")
        .withColumn("floor", F.zeroifnull(score_threshold))
        .select(
            "user_id", "weight", "floor", F.explode(unrated_positions).alias("position")
        )
    )
    return _score_candidates(
        positions.join(list_heads, "position").filter("weight * audience >= floor")
    )


def _build_ranked_lists(train_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the concatenated popularity rankings: `position`, `shelf`, `movie_id`, `audience`."""
    popularity = train_df.groupBy("movie_id").agg(F.count("*").alias("audience"))
    entries = popularity.join(catalog, "movie_id").withColumns(
        {
            "shelf": F.explode(F.array("shelf", F.lit(_ALL_FILMS))),
            "rank": -F.col("audience"),
        }
    )
    ranked = with_position(
        stage(entries, "list-entries"), ["shelf", "rank", "movie_id"]
    )
    return stage(ranked.drop("rank"), "ranked-lists")


def _compute_user_preferences(
    ratings: DataFrame,
    stored_ratings: DataFrame,
    ranked_lists: DataFrame,
    list_bounds: DataFrame,
) -> DataFrame:
    """Compute the `rated` count, `first` and `last` positions and `weight` per user and list.

    The weight times a film's `audience` is the probability that the user chooses that film. `seen`
    holds the positions in the list's head that the user has rated. Output is partitioned by user.
    `ratings` holds training rows, and should cover all or most of `stored_ratings`.
    """
    spark = ratings.sparkSession
    row_count = stored_ratings.count()
    # The global list sorts before the genre lists, so it starts at position 0.
    is_genre_list = F.col("first") > 0
    head_position = F.when(F.col("in_head"), F.col("position"))
    film_positions = ranked_lists.groupBy("movie_id").agg(
        F.max("first").alias("shelf_first"),
        F.max(F.when(is_genre_list, head_position)).alias("on_shelf"),
        F.max(F.when(~is_genre_list, head_position)).alias("overall"),
    )
    interactions = join_spread(
        ratings,
        stage(film_positions, "listed-films"),
        ["movie_id"],
        spread_by=["user_id"],
        how="left",
        keys_like=stored_ratings,
        tasks=get_task_count_for_rows(spark, row_count),
    )
    stack_expr = "stack(2, shelf_first, on_shelf, 0L, overall) AS (first, position)"
    counts = (
        interactions.drop("movie_id")
        .repartition(
            get_task_count_for_rows(spark, _CANDIDATES_PER_PICK * row_count), "user_id"
        )
        .selectExpr("user_id", "shelf_first", stack_expr)
        .filter(F.col("first").isNotNull())
        .groupBy("user_id", "first")
        .agg(
            F.count("shelf_first").alias("rated"),
            F.collect_list("position").alias("seen"),
        )
    )
    # Each user has one row per rated genre, plus a global-list row that holds the totals.
    user_window = Window.partitionBy("user_id")
    genre_affinity = F.when(is_genre_list, F.col("rated") / F.col("picks")).otherwise(0)
    prior = PRIOR_INTERACTIONS / F.max("picks").over(user_window)
    weight = (genre_affinity + prior) / (
        F.max("rated").over(user_window) + PRIOR_INTERACTIONS
    )
    with_bounds = join_spread(counts, list_bounds, ["first"], spread_by=["user_id"])
    return with_bounds.withColumn("weight", weight)


def _get_candidate_positions(preferences: DataFrame, places: int) -> DataFrame:
    """Return enough top positions from each list to include `places` films the user has not rated.

    Long ranges are split into chunks before exploding, to distribute the work across tasks.
    """
    cutoff = F.least("last", F.col("first") + F.col("rated") + (places - 1))
    chunk_starts = F.sequence("first", "deepest", F.lit(_POSITIONS_PER_ROW))
    chunks = preferences.withColumn("deepest", cutoff).select(
        "user_id", "weight", "deepest", F.explode(chunk_starts).alias("start")
    )
    chunk_positions = F.sequence(
        "start", F.least("deepest", F.col("start") + (_POSITIONS_PER_ROW - 1))
    )
    repartitioned = stage(chunks.repartition("user_id", "start"), "list-pieces")
    return repartitioned.select(
        "user_id", "weight", F.explode(chunk_positions).alias("position")
    )
