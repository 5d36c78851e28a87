"""Reports on small hand-made tables, against results worked out by hand."""

import pytest

from revscope.operators import cleaning, reports, sentiment
from tests.fixtures import StubScorer, golden


def rows(df, digits=4):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
    return out


@pytest.fixture(scope="module")
def inputs(spark):
    return golden(spark)


@pytest.fixture(scope="module")
def fact(inputs):
    reviews, products, _ = inputs
    return sentiment.review_sentiment(
        cleaning.clean_reviews(reviews), cleaning.clean_products(products), StubScorer()
    )


def test_star_classes_counts_and_votes(inputs):
    star = sentiment.star_sentiment(inputs[0])
    counts = dict(rows(reports.star_sentiment_counts(star)))
    assert counts == {"Negative": 2, "Neutral": 1, "Positive": 5}
    votes = dict(rows(reports.star_votes_by_sentiment(star)))
    assert votes == {"Negative": 4.5, "Neutral": None, "Positive": 2.8}


def test_star_correlations_read_nulls_as_zero(inputs):
    star = sentiment.star_sentiment(inputs[0])
    assert rows(reports.vote_correlations(star)) == [(-0.1634, -0.2756, -0.1752)]


def test_fact_table(fact):
    got = sorted((r.review_length, r.sentiment_index, r.vote_count) for r in fact.collect())
    assert got == sorted([(5, 2, 2), (501, 2, 4), (8, 0, 0), (500, 2, None), (11, 2, 6)])


def test_fact_reports(fact, inputs):
    assert sorted(rows(reports.predicted_votes_by_sentiment(fact))) == [("negative", 1, 0.0), ("positive", 4, 4.0)]
    assert rows(reports.vote_correlations(fact)) == [(-0.135, 0.7647, 0.5145)]
    prices = cleaning.clean_prices(cleaning.clean_products(inputs[1]))
    assert rows(reports.price_tier_ratings(fact, prices)) == [("High", 2.5), ("Low", 5.0), ("Medium", 4.5)]
    assert sorted(rows(reports.review_length_summary(fact))) == [("Long", 4.0, 1), ("Short", 2.6667, 4)]
    flags = cleaning.expand_recommendations(inputs[2])
    assert sorted(rows(reports.recommendation_sentiment(fact, flags))) == [
        ("FALSE", 2.0, 6.0, 1), ("TRUE", 1.6667, 2.4, 6)]


def test_raw_reports(inputs):
    reviews, products, _ = inputs
    assert rows(reports.brand_stats(products, reviews)) == [
        ("Acme", 5, 3.0, 90.2), ("Bolt", 1, 5.0, 49.75), ("Cord", 1, None, 10.0)]
    assert rows(reports.category_stats(products, reviews)) == [
        ("Cable", 4, 3.75, 49.94), ("El", 9, 3.33, 72.31), ("Audio", 5, 3.0, 90.2)]
    assert sorted(rows(reports.period_reviews(products, reviews, "month"))) == [
        ("A", "2014-01", 2, 3.0), ("A", "2014-02", 1, 4.0), ("B", "2013-12", 1, 2.0), ("B", "2014-01", 1, 3.0),
        ("C", "2014-01", 1, 5.0), ("D", "2015-01", 1, 5.0)]
    assert sorted(rows(reports.period_reviews(products, reviews, "year"))) == [
        ("A", "2014", 3, 3.33), ("B", "2013", 1, 2.0), ("B", "2014", 1, 3.0), ("C", "2014", 1, 5.0),
        ("D", "2015", 1, 5.0)]


def test_month_in_another_zone(inputs):
    reviews, products, _ = inputs
    got = dict(((a, m), n) for a, m, n, _ in rows(reports.period_reviews(products, reviews, "month",
                                                                          "America/Los_Angeles")))
    # 2014-01-01 00:00 UTC is still December 2013 in Los Angeles.
    assert got[("A", "2013-12")] == 1
    assert got[("B", "2013-12")] == 2
