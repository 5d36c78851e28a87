"""Each job against the DuckDB reference SQL that states its result."""

import pytest

from revscope.operators import (
    category_tree, cleaning, explore, insights, month_summaries, negation_model, profiling, quality, reports, sentiment,
    text_index,
)
from revscope.plans import jobs, publish
from tests.oracle import assert_same, duck

CASES = {
    "clean_reviews": (jobs.clean_reviews, cleaning.CLEAN_REVIEWS_SQL),
    "clean_products": (jobs.clean_products, cleaning.CLEAN_PRODUCTS_SQL),
    "clean_prices": (jobs.clean_prices, cleaning.CLEAN_PRICES_SQL),
    "expand_recommendations": (jobs.expand_recommendations, cleaning.EXPAND_RECOMMENDATIONS_SQL),
    "parse_prices": (jobs.parse_prices, cleaning.PARSE_PRICES_SQL),
    "explode_categories": (jobs.explode_categories, cleaning.EXPLODE_CATEGORIES_SQL),
    "star_sentiment": (jobs.star_sentiment, sentiment.STAR_SENTIMENT_SQL),
    "lexicon_sentiment": (jobs.lexicon_sentiment, sentiment.LEXICON_SENTIMENT_SQL),
    "tokenize_reviews": (jobs.tokenize_reviews, sentiment.TOKENIZE_REVIEWS_SQL),
    "review_sentiment": (jobs.review_sentiment, sentiment.REVIEW_SENTIMENT_SQL),
    "star_sentiment_counts": (jobs.star_sentiment_counts, reports.STAR_SENTIMENT_COUNTS_SQL),
    "star_vote_correlations": (jobs.star_vote_correlations, reports.STAR_VOTE_CORRELATIONS_SQL),
    "star_votes_by_sentiment": (jobs.star_votes_by_sentiment, reports.STAR_VOTES_BY_SENTIMENT_SQL),
    "votes_by_star_rating": (jobs.votes_by_star_rating, reports.VOTES_BY_STAR_RATING_SQL),
    "predicted_sentiment_counts": (jobs.predicted_sentiment_counts, reports.PREDICTED_SENTIMENT_COUNTS_SQL),
    "predicted_vote_correlations": (jobs.predicted_vote_correlations, reports.PREDICTED_VOTE_CORRELATIONS_SQL),
    "predicted_votes_by_sentiment": (jobs.predicted_votes_by_sentiment, reports.PREDICTED_VOTES_BY_SENTIMENT_SQL),
    "price_tier_ratings": (jobs.price_tier_ratings, reports.PRICE_TIER_RATINGS_SQL),
    "price_tier_sentiment": (jobs.price_tier_sentiment, reports.PRICE_TIER_SENTIMENT_SQL),
    "review_length_summary": (jobs.review_length_summary, reports.REVIEW_LENGTH_SUMMARY_SQL),
    "recommendation_sentiment": (jobs.recommendation_sentiment, reports.RECOMMENDATION_SENTIMENT_SQL),
    "recommendation_sentiment_normalized": (
        jobs.recommendation_sentiment_normalized, reports.RECOMMENDATION_SENTIMENT_NORMALIZED_SQL),
    "sentiment_star_crosstab": (jobs.sentiment_star_crosstab, reports.SENTIMENT_STAR_CROSSTAB_SQL),
    "brand_sentiment_disagreement": (jobs.brand_sentiment_disagreement, reports.BRAND_SENTIMENT_DISAGREEMENT_SQL),
    "brand_stats": (jobs.brand_stats, reports.BRAND_STATS_SQL),
    "brand_stats_by_product": (jobs.brand_stats_by_product, reports.BRAND_STATS_BY_PRODUCT_SQL),
    "category_stats": (jobs.category_stats, reports.CATEGORY_STATS_SQL),
    "monthly_reviews": (jobs.monthly_reviews, reports.MONTHLY_REVIEWS_SQL),
    "yearly_reviews": (jobs.yearly_reviews, reports.YEARLY_REVIEWS_SQL),
    "monthly_reviews_in_zone": (jobs.monthly_reviews_in_zone, reports.MONTHLY_REVIEWS_IN_ZONE_SQL),
    "monthly_trend_rollup": (jobs.monthly_trend_rollup, reports.MONTHLY_TREND_ROLLUP_SQL),
    "top_brands": (jobs.top_brands, reports.TOP_BRANDS_SQL),
    "top_categories": (jobs.top_categories, reports.TOP_CATEGORIES_SQL),
    "brand_price_rating_correlation": (
        jobs.brand_price_rating_correlation, reports.BRAND_PRICE_RATING_CORRELATION_SQL),
    "review_counts_by_product": (jobs.review_counts_by_product, reports.REVIEW_COUNTS_BY_PRODUCT_SQL),
    "review_word_counts": (jobs.review_word_counts, reports.REVIEW_WORD_COUNTS_SQL),
    "review_quality_report": (jobs.review_quality_report, quality.REVIEW_QUALITY_REPORT_SQL),
    "product_quality_report": (jobs.product_quality_report, quality.PRODUCT_QUALITY_REPORT_SQL),
    "duplicate_review_report": (jobs.duplicate_review_report, quality.DUPLICATE_REVIEW_REPORT_SQL),
    "join_coverage_report": (jobs.join_coverage_report, quality.JOIN_COVERAGE_REPORT_SQL),
    "input_profile": (jobs.input_profile, profiling.INPUT_PROFILE_SQL),
    "export_fact_csv": (jobs.export_fact_csv, sentiment.REVIEW_SENTIMENT_SQL),
    "publish_review_tables": (jobs.publish_review_tables, publish.PUBLISH_REVIEW_TABLES_SQL),
    "published_columns": (jobs.published_columns, publish.PUBLISHED_COLUMNS_SQL),
    "browse_table": (jobs.browse_table, explore.BROWSE_TABLE_SQL),
    "column_facets": (jobs.column_facets, explore.COLUMN_FACETS_SQL),
    "faceted_filter": (jobs.faceted_filter, explore.FACETED_FILTER_SQL),
    "search_review_text": (jobs.search_review_text, explore.SEARCH_REVIEW_TEXT_SQL),
    "sentiment_distribution": (jobs.sentiment_distribution, explore.SENTIMENT_DISTRIBUTION_SQL),
    "length_share": (jobs.length_share, explore.LENGTH_SHARE_SQL),
    "category_series": (jobs.category_series, explore.CATEGORY_SERIES_SQL),
    "trend_series": (jobs.trend_series, explore.TREND_SERIES_SQL),
    "brand_monthly_trend": (jobs.brand_monthly_trend, reports.BRAND_MONTHLY_TREND_SQL),
    "reviewer_activity": (jobs.reviewer_activity, reports.REVIEWER_ACTIVITY_SQL),
    "helpfulness_by_star": (jobs.helpfulness_by_star, reports.HELPFULNESS_BY_STAR_SQL),
    "brand_sentiment_trend": (jobs.brand_sentiment_trend, insights.BRAND_SENTIMENT_TREND_SQL),
    "product_reception": (jobs.product_reception, insights.PRODUCT_RECEPTION_SQL),
    "brand_complaint_words": (jobs.brand_complaint_words, insights.BRAND_COMPLAINT_WORDS_SQL),
    "monthly_product_ranking": (jobs.monthly_product_ranking, insights.MONTHLY_PRODUCT_RANKING_SQL),
    "search_saved_patterns": (jobs.search_saved_patterns, text_index.SAVED_PATTERNS_SQL),
    "train_negation_sentiment": (jobs.train_negation_sentiment, negation_model.NEGATION_SENTIMENT_SQL),
    "category_tree_stats": (jobs.category_tree_stats, category_tree.CATEGORY_TREE_STATS_SQL),
    "reviewer_retention": (jobs.reviewer_retention, month_summaries.REVIEWER_RETENTION_SQL),
    "sentiment_trend_monthly": (jobs.sentiment_trend_monthly, reports.SENTIMENT_TREND_MONTHLY_SQL),
}

ORDERED = {"price_tier_ratings", "top_brands", "top_categories", "review_counts_by_product",
           "sentiment_distribution", "brand_stats"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same(job(spark, base), duck(base), sql, ordered=name in ORDERED)
