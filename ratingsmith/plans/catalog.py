"""Every report and job by name, for the command line."""

from __future__ import annotations

from ratingsmith.plans import (catalogue, events, export, factors, jobs, lists, models, online, ratings_quality, related, release,
                               statistics, streams)

RUNNABLE = {
    "rating_counts": statistics.rating_counts,
    "monthly_rating_counts": statistics.monthly_rating_counts,
    "average_scores": statistics.average_scores,
    "distinct_raters": statistics.distinct_raters,
    "distinct_rated_products": statistics.distinct_rated_products,
    "monthly_top_products": statistics.monthly_top_products,
    "product_rating_summary": statistics.product_rating_summary,
    "user_rating_profile": statistics.user_rating_profile,
    "score_histogram": statistics.score_histogram,
    "monthly_active_raters": statistics.monthly_active_raters,
    "approx_distinct_raters": statistics.approx_distinct_raters,
    "monthly_trending_sql": statistics.monthly_trending_sql,
    "scan_products": catalogue.scan_products,
    "scan_ratings": catalogue.scan_ratings,
    "quarantine_bad_lines": catalogue.quarantine_bad_lines,
    "catalogue_by_product": catalogue.catalogue_by_product,
    "catalogue_categories": catalogue.catalogue_categories,
    "category_rating_counts": catalogue.category_rating_counts,
    "category_monthly_trend": catalogue.category_monthly_trend,
    "orphan_ratings": catalogue.orphan_ratings,
    "unrated_products": catalogue.unrated_products,
    "most_rated_products": catalogue.most_rated_products,
    "exact_duplicate_ratings": ratings_quality.exact_duplicate_ratings,
    "latest_rating_per_pair": ratings_quality.latest_rating_per_pair,
    "users_without_vectors": ratings_quality.users_without_vectors,
    "recent_ratings": ratings_quality.recent_ratings,
    "build_history_lists": jobs.build_history_lists,
    "keyed_ratings_layout": jobs.keyed_ratings_layout,
    "parse_rating_events": events.parse_rating_events,
    "parse_history_lists": events.parse_history_lists,
    "neighbour_edges": events.neighbour_edges,
    "rated_pairs": events.rated_pairs,
    "merge_recent_history": events.merge_recent_history,
    "event_lag_report": events.event_lag_report,
    "predict_rated_pairs": factors.predict_rated_pairs,
    "vector_rmse": factors.vector_rmse,
    "user_top_k": factors.user_top_k,
    "item_similarity": factors.item_similarity,
    "similar_product_lists": factors.similar_product_lists,
    "approx_item_neighbours": factors.approx_item_neighbours,
    "top_similar_candidates": online.top_similar_candidates,
    "candidate_scores": online.candidate_scores,
    "online_recommendations": online.online_recommendations,
    "online_quality_job": online.online_quality_job,
    "train_test_split": models.train_test_split,
    "als_train": models.als_train,
    "als_user_recs": models.als_user_recs,
    "als_product_recs": models.als_product_recs,
    "als_holdout_rmse": models.als_holdout_rmse,
    "als_grid_search": models.als_grid_search,
    "load_job": jobs.load_job,
    "statistics_job": jobs.statistics_job,
    "offline_job": jobs.offline_job,
    "tune_job": jobs.tune_job,
    "model_release_job": release.model_release_job,
    "export_documents_job": export.export_documents_job,
    "publish_lists_job": lists.publish_lists_job,
    "new_user_job": lists.new_user_job,
    "ranking_quality_job": lists.ranking_quality_job,
    "co_rating_job": related.co_rating_job,
    "new_product_job": related.new_product_job,
    "variant_groups_job": related.variant_groups_job,
    "log_extract_stream": streams.log_extract_stream,
    "log_extract_restart": streams.log_extract_restart,
    "rating_event_stream": streams.rating_event_stream,
    "user_history_stream": streams.user_history_stream,
    "seeded_history_stream": streams.seeded_history_stream,
    "stream_rating_counts": streams.stream_rating_counts,
    "rating_ingest_job": streams.rating_ingest_job,
    "stream_late_events": streams.stream_late_events,
    "trending_now_stream": streams.trending_now_stream,
    "online_job": streams.online_job,
    "online_job_restart": streams.online_job_restart,
    "live_online_job": streams.live_online_job,
}
