"""Registry of all jobs by name, used by the CLI and schedulers."""

from reelforge.plans.learning.biases import predict_ratings, rating_bias_baseline
from reelforge.plans.learning.film_facts import (
    estimate_missing_revenue,
    predict_missing_genre,
)
from reelforge.plans.learning.recommendations import recommend_films
from reelforge.plans.learning.tastes import cluster_rater_tastes
from reelforge.plans.loading.deliveries import (
    load_delivery_files,
    read_metadata_files,
    read_rating_lines,
    read_wiki_files,
)
from reelforge.plans.loading.export import export_enriched_ratings
from reelforge.plans.loading.ledger import audit_delivery_files
from reelforge.plans.loading.warehouse import (
    load_film_warehouse,
    load_ratings_table,
    trial_load_first_ratings,
)
from reelforge.plans.metadata.cleaning import (
    clean_metadata,
    conversion_audit,
    strict_metadata_gate,
    unpack_metadata_lists,
)
from reelforge.plans.movies.audits import (
    constant_columns,
    id_collisions,
    join_coverage,
    load_row_funnel,
    movie_figure_sources,
    movie_value_counts,
    orphan_ratings,
    source_conflict_report,
    suspect_matches,
)
from reelforge.plans.movies.figures import film_figure_correlations
from reelforge.plans.movies.finances import genre_year_finances
from reelforge.plans.movies.identity import film_identity_clusters, match_unlinked_pages
from reelforge.plans.movies.merging import build_movies, movies_with_ratings
from reelforge.plans.pages.aliases import suggest_key_aliases
from reelforge.plans.pages.changes import wiki_key_drift, wiki_page_changes
from reelforge.plans.pages.cleaning import (
    clean_wiki_films,
    dedup_wiki_films,
    fold_alt_titles,
    merge_key_aliases,
    prune_sparse_columns,
    select_film_records,
)
from reelforge.plans.pages.exploration import (
    approx_key_cardinality,
    explore_wiki_records,
    pages_with_arabic_title,
    peek_wiki_records,
    tabulate_wiki_records,
    wiki_key_inventory,
)
from reelforge.plans.pages.losses import (
    gaps_fillable_from_repeats,
    misread_page_values,
    overruled_alias_values,
)
from reelforge.plans.pages.parsing import (
    money_form_coverage,
    parse_box_office,
    parse_budget,
    parse_release_date,
    parse_running_time,
    unparsed_text_shapes,
)
from reelforge.plans.people.careers import (
    director_track_record,
    film_credits,
    frequent_collaborators,
)
from reelforge.plans.people.costars import costar_distance, costar_rank
from reelforge.plans.people.names import resolve_person_names
from reelforge.plans.ratings.audiences import films_liked_together, similar_films
from reelforge.plans.ratings.cohorts import rater_cohort_retention
from reelforge.plans.ratings.estimates import (
    approx_distinct_raters,
    approx_most_rated_films,
    approx_rating_age_quantiles,
)
from reelforge.plans.ratings.quality import late_ratings_report, ratings_quality_report
from reelforge.plans.ratings.summaries import (
    current_ratings,
    film_rating_stats,
    rating_histogram,
    rating_value_counts,
    top_films_per_genre,
    user_rating_profiles,
)
from reelforge.plans.ratings.trends import monthly_rating_trend, rating_spikes
from reelforge.plans.refresh.metadata import metadata_history, upsert_metadata
from reelforge.plans.refresh.movies import refresh_movies
from reelforge.plans.refresh.ratings import refresh_rating_histogram, upsert_ratings
from reelforge.streaming.feed import stream_daily_film_ratings, stream_ingest_ratings
from reelforge.streaming.pages import stream_first_film_pages
from reelforge.streaming.ratings import (
    stream_current_film_scores,
    stream_rating_histogram,
    stream_rating_sessions,
)

JOBS = {
    job.__name__: job
    for job in (
        rating_bias_baseline,
        predict_ratings,
        estimate_missing_revenue,
        predict_missing_genre,
        recommend_films,
        cluster_rater_tastes,
        load_delivery_files,
        read_wiki_files,
        read_metadata_files,
        read_rating_lines,
        audit_delivery_files,
        export_enriched_ratings,
        load_film_warehouse,
        trial_load_first_ratings,
        load_ratings_table,
        clean_metadata,
        conversion_audit,
        strict_metadata_gate,
        unpack_metadata_lists,
        constant_columns,
        movie_value_counts,
        source_conflict_report,
        movie_figure_sources,
        suspect_matches,
        join_coverage,
        id_collisions,
        orphan_ratings,
        load_row_funnel,
        genre_year_finances,
        film_figure_correlations,
        match_unlinked_pages,
        film_identity_clusters,
        build_movies,
        movies_with_ratings,
        suggest_key_aliases,
        wiki_page_changes,
        wiki_key_drift,
        select_film_records,
        fold_alt_titles,
        merge_key_aliases,
        dedup_wiki_films,
        prune_sparse_columns,
        clean_wiki_films,
        explore_wiki_records,
        wiki_key_inventory,
        peek_wiki_records,
        pages_with_arabic_title,
        tabulate_wiki_records,
        approx_key_cardinality,
        misread_page_values,
        overruled_alias_values,
        gaps_fillable_from_repeats,
        parse_box_office,
        parse_budget,
        parse_release_date,
        parse_running_time,
        money_form_coverage,
        unparsed_text_shapes,
        film_credits,
        frequent_collaborators,
        director_track_record,
        costar_rank,
        costar_distance,
        resolve_person_names,
        similar_films,
        films_liked_together,
        approx_distinct_raters,
        approx_rating_age_quantiles,
        approx_most_rated_films,
        ratings_quality_report,
        late_ratings_report,
        current_ratings,
        rating_histogram,
        rating_value_counts,
        film_rating_stats,
        top_films_per_genre,
        user_rating_profiles,
        monthly_rating_trend,
        rating_spikes,
        rater_cohort_retention,
        upsert_metadata,
        metadata_history,
        refresh_movies,
        upsert_ratings,
        refresh_rating_histogram,
        stream_ingest_ratings,
        stream_daily_film_ratings,
        stream_first_film_pages,
        stream_rating_histogram,
        stream_current_film_scores,
        stream_rating_sessions,
    )
}
