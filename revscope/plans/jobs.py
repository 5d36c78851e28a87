"""One job per analysis: load the input tables from ``base_dir`` and run it.

Each function takes ``(spark, base_dir)`` where ``base_dir`` holds the input
tables (``reviews``, ``products``, ``retailer_reviews`` and
``sentiment_lexicon``, one Parquet file or folder each) and returns the result
as a lazy ``DataFrame``.  Jobs that must write (staging, publishing, exports)
write under the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.text import LexiconScorer
from revscope.operators import (
    category_tree, change_points, cleaning, explore, fair_ranking, ingest, insights, model, month_summaries,
    negation_model, profiling, quality, reports, sentiment, text_index, vote_drivers as drivers,
)
from revscope.plans import publish
from revscope.sources.tables import load_table, run_dir, stage


def _reviews(spark, base_dir):
    return load_table(spark, base_dir, "reviews")


def _products(spark, base_dir):
    return load_table(spark, base_dir, "products")


def _feed(spark, base_dir):
    return load_table(spark, base_dir, "retailer_reviews")


def _lexicon(spark, base_dir):
    return load_table(spark, base_dir, "sentiment_lexicon")


def build_fact(spark: SparkSession, base_dir: str, scorer=None) -> DataFrame:
    """The scored fact table, computed lazily (not staged).

    ``scorer`` labels the text (anything with ``add_score(df, text_col)``, such
    as ``model.TrainedScorer``); the lexicon scorer over ``sentiment_lexicon``
    is the default.
    """
    clean_r = cleaning.clean_reviews(_reviews(spark, base_dir), cleaning.FACT_INPUT_COLUMNS)
    clean_p = cleaning.clean_products(_products(spark, base_dir))
    scorer = scorer or LexiconScorer(_lexicon(spark, base_dir))
    return sentiment.review_sentiment(clean_r, clean_p, scorer)


def staged_fact(spark: SparkSession, base_dir: str, scorer=None) -> DataFrame:
    """The fact table written once as Parquet and re-read, for reuse by many reports."""
    return stage(build_fact(spark, base_dir, scorer), run_dir(spark, "fact"))


def fact_sums(spark: SparkSession, base_dir: str, scorer=None) -> DataFrame:
    """The fact table's measures summed per product, without building the table."""
    clean_r = cleaning.clean_reviews(_reviews(spark, base_dir), cleaning.FACT_INPUT_COLUMNS)
    clean_p = cleaning.clean_products(_products(spark, base_dir), cleaning.PRICE_INPUT_COLUMNS)
    return reports.fact_sums_per_product(clean_r, clean_p, scorer or LexiconScorer(_lexicon(spark, base_dir)))


# -- cleaning ----------------------------------------------------------------------------

def clean_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews with product, text and rating, one per product and exact text (lowest review_id)."""
    return cleaning.clean_reviews(_reviews(spark, base_dir))


def clean_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue lines with product and brand, one per product and brand (lowest row id)."""
    return cleaning.clean_products(_products(spark, base_dir))


def clean_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned catalogue lines whose price is a plain unsigned decimal, with its value."""
    return cleaning.clean_prices(cleaning.clean_products(_products(spark, base_dir), cleaning.PRICE_INPUT_COLUMNS))


def expand_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per product id listed in each retailer review, with its raw recommend flag."""
    return cleaning.expand_recommendations(_feed(spark, base_dir))


def parse_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strict and the lenient price reading of every catalogue line."""
    return cleaning.parse_prices(_products(spark, base_dir))


def explode_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per category occurrence in each catalogue line's category paths."""
    return cleaning.explode_categories(_products(spark, base_dir))


# -- sentiment ---------------------------------------------------------------------------

def star_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw review labelled by stars, with class index, votes and text length."""
    return sentiment.star_sentiment(_reviews(spark, base_dir))


def lexicon_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon score and label of each distinct review's text."""
    return sentiment.lexicon_sentiment(_reviews(spark, base_dir), _lexicon(spark, base_dir))


def tokenize_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case word tokens of each distinct review with text."""
    return sentiment.tokenize_reviews(_reviews(spark, base_dir))


def review_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table, staged as Parquet, re-read and registered as view ``review_sentiment``."""
    fact = staged_fact(spark, base_dir)
    fact.createOrReplaceTempView("review_sentiment")
    return fact


# -- star-rating reports -----------------------------------------------------------------

def star_sentiment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw reviews per star-rating class."""
    return reports.star_sentiment_counts(star_sentiment(spark, base_dir))


def star_vote_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlations of votes with length, stars and star class over raw reviews."""
    return reports.vote_correlations(star_sentiment(spark, base_dir))


def star_votes_by_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean votes per star-rating class over raw reviews."""
    return reports.star_votes_by_sentiment(star_sentiment(spark, base_dir))


def votes_by_star_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count and mean votes per star value among cleaned reviews."""
    return reports.votes_by_star_rating(cleaning.clean_reviews(_reviews(spark, base_dir), cleaning.FACT_INPUT_COLUMNS))


# -- fact-table reports ------------------------------------------------------------------

def predicted_sentiment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact-table reviews per predicted label."""
    return reports.predicted_sentiment_counts(build_fact(spark, base_dir))


def predicted_vote_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlations of votes with length, stars and predicted index over the fact table."""
    return reports.vote_correlations(build_fact(spark, base_dir))


def predicted_votes_by_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count and mean votes per predicted label."""
    return reports.predicted_votes_by_sentiment(build_fact(spark, base_dir))


def price_tier_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean star rating per price tier (Low, Medium, High)."""
    tiers = reports.price_tier_ratings_of_sums(fact_sums(spark, base_dir), clean_prices(spark, base_dir))
    return tiers.orderBy("price_tier")


def price_tier_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs and mean predicted sentiment index per price tier."""
    return reports.price_tier_sentiment_of_sums(fact_sums(spark, base_dir), clean_prices(spark, base_dir))


def review_length_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean votes and review count for long and short reviews."""
    return reports.review_length_summary(build_fact(spark, base_dir))


def recommendation_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sentiment index and votes per raw retailer recommend flag."""
    flags = cleaning.expand_recommendations(_feed(spark, base_dir))
    return reports.recommendation_sentiment_of_sums(fact_sums(spark, base_dir), flags)


def recommendation_sentiment_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommendation report with trimmed ids and TRUE/FALSE flags."""
    flags = cleaning.expand_recommendations_normalized(_feed(spark, base_dir))
    return reports.recommendation_sentiment_of_sums(fact_sums(spark, base_dir), flags)


def sentiment_star_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star class against predicted label over the fact table."""
    return reports.sentiment_star_crosstab(build_fact(spark, base_dir))


def brand_sentiment_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand, how often the text label contradicts a clear star rating."""
    return reports.brand_sentiment_disagreement(build_fact(spark, base_dir))


# -- raw-input reports -------------------------------------------------------------------

def brand_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per known brand: joined rows, mean stars and mean price, busiest first."""
    return reports.brand_stats(_products(spark, base_dir), _reviews(spark, base_dir))


def brand_stats_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brand report counting real reviews, price averaged over catalogue lines."""
    return reports.brand_stats_by_product(_products(spark, base_dir), _reviews(spark, base_dir))


def category_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: joined rows, mean stars and mean price, best rated first."""
    return reports.category_stats(_products(spark, base_dir), _reviews(spark, base_dir))


def monthly_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count and mean stars per product and UTC month."""
    return reports.period_reviews(_products(spark, base_dir), _reviews(spark, base_dir), "month")


def yearly_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count and mean stars per product and UTC year."""
    return reports.period_reviews(_products(spark, base_dir), _reviews(spark, base_dir), "year")


def monthly_reviews_in_zone(spark: SparkSession, base_dir: str, zone: str = "America/Los_Angeles") -> DataFrame:
    """Monthly product summary with months in a named time zone."""
    return reports.period_reviews(_products(spark, base_dir), _reviews(spark, base_dir), "month", zone)


def monthly_trend_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count and mean stars per month across all catalogued products."""
    return reports.monthly_trend_rollup(_products(spark, base_dir), _reviews(spark, base_dir))


def top_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 brands with the most reviews."""
    return reports.top_brands(brand_stats(spark, base_dir))


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 categories with the highest mean stars."""
    return reports.top_categories(category_stats(spark, base_dir))


def brand_price_rating_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of brand mean stars with brand mean price."""
    return reports.brand_price_rating_correlation(brand_stats(spark, base_dir))


def brand_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count and mean stars per known brand and month."""
    return reports.brand_monthly_trend(_products(spark, base_dir), _reviews(spark, base_dir))


def reviewer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reviewer: reviews, products, mean stars, first and last review day."""
    return reports.reviewer_activity(_reviews(spark, base_dir))


def helpfulness_by_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per star value: reviews, helpful and total votes, helpful share."""
    return reports.helpfulness_by_star(_reviews(spark, base_dir))


def sentiment_trend_monthly(spark: SparkSession, base_dir: str, scorer=None) -> DataFrame:
    """Fact rows per month by predicted label, with the negative share and mean stars."""
    columns = cleaning.FACT_INPUT_COLUMNS + ["unixReviewTime"]
    clean_r = cleaning.clean_reviews(_reviews(spark, base_dir), columns)
    scorer = scorer or LexiconScorer(_lexicon(spark, base_dir))
    return reports.sentiment_trend_monthly(clean_r, cleaning.clean_products(_products(spark, base_dir)), scorer)


def brand_sentiment_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews by predicted label per known brand and month, flagging text that turns before stars."""
    clean_r = cleaning.clean_reviews(_reviews(spark, base_dir), cleaning.FACT_INPUT_COLUMNS + ["unixReviewTime"])
    clean_p = cleaning.clean_products(_products(spark, base_dir), cleaning.PRICE_INPUT_COLUMNS)
    return insights.brand_sentiment_trend(clean_r, clean_p, LexiconScorer(_lexicon(spark, base_dir)))


def product_reception(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text sentiment and stars per product beside its share of recommending retailer reviews."""
    clean = cleaning.clean_reviews(_reviews(spark, base_dir), cleaning.FACT_INPUT_COLUMNS)
    flags = cleaning.expand_recommendations_normalized(_feed(spark, base_dir))
    return insights.product_reception(clean, flags, LexiconScorer(_lexicon(spark, base_dir)))


def brand_complaint_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 words per known brand that set low-star reviews apart from high-star ones."""
    clean_r = stage(
        cleaning.clean_reviews(_reviews(spark, base_dir), cleaning.FACT_INPUT_COLUMNS), run_dir(spark, "clean-reviews")
    )
    clean_p = cleaning.clean_products(_products(spark, base_dir), cleaning.PRICE_INPUT_COLUMNS)
    return insights.brand_complaint_words(clean_r, clean_p)


def monthly_product_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most reviewed products of every month with their rank the month before."""
    return insights.monthly_product_ranking(stage(monthly_reviews(spark, base_dir), run_dir(spark, "monthly")))


def review_counts_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw review rows per product, most reviewed first."""
    return reports.review_counts_by_product(_reviews(spark, base_dir))


def review_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each word, splitting texts on single spaces."""
    return reports.review_word_counts(_reviews(spark, base_dir))


# -- data quality ------------------------------------------------------------------------

def review_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw review rows failing each data-quality check."""
    return quality.review_quality_report(_reviews(spark, base_dir), _products(spark, base_dir))


def product_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw catalogue lines failing each data-quality check."""
    return quality.product_quality_report(_products(spark, base_dir))


def duplicate_review_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product-and-text groups that cleaning collapses, with the kept review id."""
    return quality.duplicate_review_report(_reviews(spark, base_dir))


def join_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join misses and boundary cases the published reports depend on."""
    clean_r = cleaning.clean_reviews(_reviews(spark, base_dir), cleaning.FACT_INPUT_COLUMNS)
    clean_p = cleaning.clean_products(_products(spark, base_dir), cleaning.PRICE_INPUT_COLUMNS)
    fact = sentiment.review_sentiment(clean_r, clean_p, LexiconScorer(_lexicon(spark, base_dir)))
    return quality.join_coverage_report(clean_r, clean_p, fact, cleaning.clean_prices(clean_p))


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values of every review column, in one pass."""
    return quality.approx_distinct_counts(_reviews(spark, base_dir))


# -- profiling and export ----------------------------------------------------------------

def input_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schema, row count and column count of each input table."""
    tables = {name: load_table(spark, base_dir, name) for name in ("reviews", "products", "retailer_reviews")}
    return profiling.input_profile(tables)


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """A few rows of the reviews table."""
    return profiling.preview_rows(_reviews(spark, base_dir), n)


def export_fact_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table exported to a CSV folder and read back with its declared types."""
    return ingest.export_fact_csv(build_fact(spark, base_dir), run_dir(spark, "fact-csv"))


# -- publishing and exploration ----------------------------------------------------------

def publish_review_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the eight result tables under a new folder of the shared folder."""
    return publish.publish_review_tables(spark, base_dir, run_dir(spark, "published"))


def published_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published tables with a description and row count."""
    root = run_dir(spark, "published")
    publish.publish_review_tables(spark, base_dir, root)
    return publish.published_catalog(spark, root)


def published_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns, order and types of every published table."""
    root = run_dir(spark, "published")
    publish.publish_review_tables(spark, base_dir, root)
    return publish.published_columns(spark, root)


def browse_table(spark: SparkSession, base_dir: str, table: str = "brand_stats",
                 columns: tuple[str, ...] = ("brand", "avg_stars"), cap: int = explore.BROWSE_CAP) -> DataFrame:
    """Chosen columns of a published table, capped at 1,000 rows."""
    tables = publish.table_builders(spark, base_dir)
    if table not in tables:
        raise ValueError(f"unknown table {table}; published tables are {list(tables)}")
    return explore.browse_table(tables[table](), list(columns), cap)


def column_facets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fact column: distinct count, pick list or search, and the pick values."""
    return explore.column_facets(staged_fact(spark, base_dir))


FACETED_FILTERS = (
    {"column": "brand"},
    {"column": "predicted_sentiment", "selection": ["negative"]},
    {"column": "reviewText", "pattern": "broken|dead"},
)


def faceted_filter(spark: SparkSession, base_dir: str, filters: tuple[dict, ...] = FACETED_FILTERS) -> DataFrame:
    """Fact rows left after per-column facet filters applied in order."""
    return explore.faceted_filter(staged_fact(spark, base_dir), list(filters))


def search_review_text(spark: SparkSession, base_dir: str, pattern: str = "not (good|great)") -> DataFrame:
    """Fact rows whose text matches a pattern, ignoring case."""
    return explore.search_text(build_fact(spark, base_dir), pattern, "reviewText")


def sentiment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each predicted label, most frequent first."""
    return explore.value_frequencies(build_fact(spark, base_dir), "predicted_sentiment")


def length_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of long and short reviews in percent."""
    return explore.length_share(reports.review_length_summary(build_fact(spark, base_dir)))


def category_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-form chart series: tier rating, flag sentiment, brand and category figures."""
    per_product = stage(fact_sums(spark, base_dir), run_dir(spark, "fact-sums"))
    products, per_asin = _products(spark, base_dir), reports.reviews_per_product(_reviews(spark, base_dir))
    flags = cleaning.expand_recommendations(_feed(spark, base_dir))
    return explore.category_series(
        reports.price_tier_ratings_of_sums(per_product, clean_prices(spark, base_dir)),
        reports.recommendation_sentiment_of_sums(per_product, flags),
        reports.brand_stats_of_sums(products, per_asin), reports.category_stats_of_sums(products, per_asin),
    )


def trend_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-product monthly rows ordered by month."""
    return explore.trend_series(monthly_reviews(spark, base_dir), "review_month")


def yearly_trend_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-product yearly rows ordered by year."""
    return explore.trend_series(yearly_reviews(spark, base_dir), "review_year")


BRAND_SENTIMENT_QUERY = """
SELECT b.brand, b.review_count, b.avg_stars, b.avg_price,
       COUNT(s.asin) AS n_scored, AVG(s.sentiment_index) AS avg_sentiment
FROM brand_stats b LEFT JOIN review_sentiment s ON s.brand = b.brand
GROUP BY b.brand, b.review_count, b.avg_stars, b.avg_price"""


def query_published_tables(spark: SparkSession, base_dir: str, query: str = BRAND_SENTIMENT_QUERY) -> DataFrame:
    """Publish the result tables and run a SQL query over them by name."""
    root = run_dir(spark, "published")
    publish.publish_review_tables(spark, base_dir, root)
    return publish.query_published(spark, root, query)


# -- trained sentiment model -------------------------------------------------------------

def predict_sentiment_pretrained(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews of catalogued products labelled by a delivered model of word and word-pair weights."""
    clean = cleaning.clean_reviews(_reviews(spark, base_dir), cleaning.FACT_INPUT_COLUMNS)
    weights = load_table(spark, base_dir, "sentiment_model_weights")
    return sentiment.weighted_sentiment(clean, cleaning.clean_products(_products(spark, base_dir)), weights)


def train_sentiment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on star-labelled cleaned reviews, save and reload the model, label held-out rows."""
    clean = cleaning.clean_reviews(_reviews(spark, base_dir), cleaning.FACT_INPUT_COLUMNS)
    return model.train_and_label_held_out(clean, run_dir(spark, "sentiment-model"))


# -- deeper analyses ---------------------------------------------------------------------

def search_saved_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches of the saved text searches, all answered from one stored index."""
    root = run_dir(spark, "text-index")
    clean = cleaning.clean_reviews(_reviews(spark, base_dir), ["review_id", "asin", "reviewText", "overall"])
    text_index.build_text_index(clean.drop("overall"), root)
    found = text_index.search_patterns(spark, root, text_index.SAVED_PATTERNS)
    return found.select("pattern", "review_id", "asin")


def train_negation_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out reviews scored by a Naive Bayes model in which negated words are words of their own."""
    clean = cleaning.clean_reviews(_reviews(spark, base_dir), cleaning.FACT_INPUT_COLUMNS)
    return negation_model.train_and_score_held_out(clean, _lexicon(spark, base_dir), run_dir(spark, "negation-model"))


def category_tree_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products, reviews and mean stars at every level of the category tree."""
    clean = cleaning.clean_reviews(_reviews(spark, base_dir), cleaning.FACT_INPUT_COLUMNS)
    return category_tree.category_tree_stats(clean, _products(spark, base_dir))


def rating_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of steady ratings per product, split where the ratings shifted for good."""
    columns = ["review_id", "asin", "reviewText", "overall", "unixReviewTime"]
    return change_points.rating_change_points(cleaning.clean_reviews(_reviews(spark, base_dir), columns))


def fair_brand_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brands by stars, each pulled towards the mean of all as far as chance may explain its own."""
    clean = cleaning.clean_reviews(_reviews(spark, base_dir), cleaning.FACT_INPUT_COLUMNS)
    return fair_ranking.fair_brand_ranking(clean, cleaning.clean_products(_products(spark, base_dir)))


def vote_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much length, stars, sentiment and age of a review each add to its votes."""
    clean = cleaning.clean_reviews(_reviews(spark, base_dir), [*cleaning.FACT_INPUT_COLUMNS, "unixReviewTime"])
    return drivers.vote_drivers(drivers.vote_measures(clean, _lexicon(spark, base_dir)))


def reviewer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """New, kept, returning and lost reviewers per month, from stored monthly summaries."""
    summaries = month_summaries.store_active_reviewers(_reviews(spark, base_dir), run_dir(spark, "active-reviewers"))
    return month_summaries.reviewer_retention(summaries)


def brand_review_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical and high review length and votes per brand and year, from stored monthly summaries."""
    clean = cleaning.clean_reviews(_reviews(spark, base_dir), [*cleaning.FACT_INPUT_COLUMNS, "unixReviewTime"])
    products = cleaning.clean_products(_products(spark, base_dir))
    summaries = month_summaries.store_brand_measures(clean, products, run_dir(spark, "brand-measures"))
    found = month_summaries.brand_review_quantiles(summaries, F.substring("review_month", 1, 4), "review_year")
    return found.select("brand", "review_year", "n_reviews", "median_length", "p90_length", "median_votes", "p90_votes")
