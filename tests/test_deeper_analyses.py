"""Analyses without fixed SQL, against direct calculation on small invented rows."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revscope.operators import change_points, cleaning, fair_ranking, month_summaries, negation_model, text_index, vote_drivers
from revscope.plans import jobs
from revscope.sources.tables import load_table, run_dir
from revscope.streaming import bursts
from tests.fixtures import large_tables, physical_plan

DAY = 86400
START = 1_400_000_000 // DAY


def every_split(values, penalty):
    """Cheapest split of a list of monthly value lists, by trying all of them."""
    def cost(part):
        flat = [v for month in part for v in month]
        return sum((v - sum(flat) / len(flat)) ** 2 for v in flat)

    months, tried = len(values), []
    for n in range(months):
        for cuts in itertools.combinations(range(1, months), n):
            starts = [0, *cuts]
            total = sum(cost(values[a:b]) for a, b in zip(starts, [*cuts, months])) + penalty * n
            tried.append((total, n, starts))
    least = min(t[0] for t in tried)
    return min((t for t in tried if t[0] < least + 1e-6), key=lambda t: t[1:])[2]


def test_splits_match_trying_all():
    draw = random.Random(5)
    for _ in range(150):
        level = [draw.choice([1, 3, 5]) for _ in range(3)]
        months = [[float(level[i * 3 // 9]) + draw.choice([0, 0, 1, -1]) for _ in range(draw.randint(1, 9))]
                  for i in range(draw.randint(1, 9))]
        sums = [np.array([f(m) for m in months]) for f in (len, sum, lambda m: sum(v * v for v in m))]
        assert change_points.best_starts(*(s.astype(float) for s in sums)) == every_split(months, 15)
    flat = np.full(40, 7.0)
    assert change_points.best_starts(flat, flat * 4, flat * 16) == [0]


def test_planted_shift_is_found(spark):
    rows = [(i, asin, f"text {i}", 5.0 if asin == "steady" or m < 12 else 2.0, (START + 31 * m) * DAY)
            for i, (asin, m, _) in enumerate(itertools.product(("steady", "shifted"), range(24), range(5)))]
    reviews = spark.createDataFrame(rows, "review_id long, asin string, reviewText string, overall double, unixReviewTime long")
    found = change_points.rating_change_points(reviews).orderBy("asin", "period").collect()
    assert [(r.asin, r.period, r.n_reviews, r.avg_stars) for r in found] == [
        ("shifted", 1, 60, 5.0), ("shifted", 2, 60, 2.0), ("steady", 1, 120, 5.0)]


def test_fair_ranking_matches_direct_calculation(spark, odd_dir):
    clean = cleaning.clean_reviews(load_table(spark, odd_dir, "reviews"), cleaning.FACT_INPUT_COLUMNS)
    brands = cleaning.clean_products(load_table(spark, odd_dir, "products")).where("brand != 'Unknown'")
    stars = {}
    for r in clean.join(brands.select("asin", "brand"), "asin").select("brand", "overall").collect():
        stars.setdefault(r.brand, []).append(r.overall)
    n = {b: len(v) for b, v in stars.items()}
    y = {b: sum(v) / len(v) for b, v in stars.items()}
    s = sum((x - y[b]) ** 2 for b, v in stars.items() for x in v) / (sum(n.values()) - len(n))

    def fit(t):
        w = {b: 1 / (t + s / n[b]) for b in n}
        m = sum(w[b] * y[b] for b in n) / sum(w.values())
        return w, m, sum(w[b] * (y[b] - m) ** 2 for b in n)

    low, high = 0.0, 100.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if fit(middle)[2] > len(n) - 1 else (low, middle)
    w, m, _ = fit(low)
    want = {b: m + (y[b] - m) * low * w[b] for b in n}
    found = jobs.fair_brand_ranking(spark, odd_dir).collect()
    assert {r.brand: r.n_reviews for r in found} == n
    assert all(math.isclose(r.fair_stars, want[r.brand], rel_tol=1e-9) for r in found)
    order = sorted(found, key=lambda r: (-r.fair_stars, r.brand))
    assert [r.rank for r in order] == list(range(1, len(n) + 1))


def test_one_five_star_review_does_not_lead(spark):
    reviews = [(i, "many", float(4 + (i % 5 > 0))) for i in range(1000)] + [(2000, "one", 5.0)]
    reviews += [(3000 + i, f"p{i % 20}", float(1 + (i // 20 + i % 3) % 5)) for i in range(400)]
    reviews = spark.createDataFrame(reviews, "review_id long, asin string, overall double")
    products = reviews.select("asin", F.col("asin").alias("brand")).distinct()
    ranks = {r.brand: r["rank"] for r in fair_ranking.fair_brand_ranking(reviews, products).collect()}
    assert ranks["many"] < ranks["one"]
    single = fair_ranking.fair_brand_ranking(reviews.where("asin = 'one'"), products).collect()
    assert [(r["rank"], r.fair_stars) for r in single] == [(1, 5.0)]


def test_vote_drivers_match_least_squares(spark, odd_dir):
    clean = cleaning.clean_reviews(load_table(spark, odd_dir, "reviews"), [*cleaning.FACT_INPUT_COLUMNS, "unixReviewTime"])
    measures = vote_drivers.vote_measures(clean, load_table(spark, odd_dir, "sentiment_lexicon"))
    rows = np.array([[float(r[c]) for c in (*vote_drivers.MEASURES, "vote_count")] for r in measures.collect()])
    x, votes = rows[:, :-1] - rows[:, :-1].mean(axis=0), rows[:, -1]
    together = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), votes, rcond=None)[0][1:]
    found = vote_drivers.vote_drivers(measures).collect()
    assert np.allclose([r.effect for r in found], together, rtol=1e-7)
    alone = [np.polyfit(column, votes, 1)[0] for column in x.T]
    assert np.allclose([r.effect_alone for r in found], alone, rtol=1e-7)
    constant = vote_drivers.vote_drivers(measures.withColumns({"overall": F.lit(4.0), "sentiment_score": F.col("review_length")}))
    effect = {r.measure: (r.effect, r.effect_alone) for r in constant.collect()}
    assert effect["overall"] == (None, None) and effect["review_length"][0] is None and effect["age_days"][0]
    assert [r.effect for r in vote_drivers.vote_drivers(measures.limit(0)).collect()] == [None] * 4


def test_month_summaries_answer_any_months(spark, odd_dir):
    reviews = load_table(spark, odd_dir, "reviews")
    summaries = month_summaries.store_active_reviewers(reviews, run_dir(spark, "summaries"))
    months = {}
    for r in reviews.where("unixReviewTime is not null").select(
            F.date_format(F.timestamp_seconds("unixReviewTime"), "yyyy-MM").alias("m"), "reviewerID").collect():
        months.setdefault(r.m, set()).add(r.reviewerID)
    a, b, c, *_ = sorted(months, key=lambda m: -len(months[m]))
    count = lambda *sets: month_summaries.count_reviewers(summaries, *sets).first().n_reviewers
    assert count([a, b]) == len(months[a] | months[b])
    assert count([a], [b, c]) == len(months[a] & (months[b] | months[c]))
    assert count([a], None, [b, c]) == len(months[a] - months[b] - months[c])


@pytest.mark.parametrize("size", [3, 40_000])
def test_quantiles_stay_within_one_percent(spark, size):
    reviews = spark.range(size).select(
        F.col("id").alias("review_id"), F.concat(F.lit("p"), F.col("id") % 3).alias("asin"),
        F.expr("repeat('x', int(pow(id * 7919 % 1000, 2) / 1000))").alias("reviewText"),
        F.array(F.lit(0), F.when(F.col("id") % 2 == 0, F.col("id") % 50)).alias("helpful"),
        (F.lit(START) + F.col("id") % 700).alias("day")).withColumn("unixReviewTime", F.col("day") * DAY).cache()
    products = spark.createDataFrame([(f"p{i}", "Brand") for i in range(3)], "asin string, brand string")
    summaries = month_summaries.store_brand_measures(reviews, products, run_dir(spark, "summaries"))
    row = month_summaries.brand_review_quantiles(summaries, F.lit("all"), "span").first()
    lengths = sorted(len(r.reviewText) for r in reviews.select("reviewText").collect())
    votes = sorted(r.v for r in reviews.select(F.get("helpful", F.lit(1)).alias("v")).collect() if r.v is not None)
    for values, value, share in ((lengths, row.median_length, 0.5), (lengths, row.p90_length, 0.9),
                                 (votes, row.median_votes, 0.5), (votes, row.p90_votes, 0.9)):
        assert value in values
        assert sum(v < value for v in values) / len(values) <= share + 0.01
        assert sum(v <= value for v in values) / len(values) >= share - 0.01
    assert row.n_reviews == size


# Invented review texts with case, accents, line breaks and characters that search folds.
TEXTS = ["HDMI cable", "an hdmı port", "KABEL", "ſound is GOOD sound", "not good\nat all", "Naïve NAÏVE", "never\nagain",
         "never ever again", "日本製です", "a[b]c", "cord-free", "", None, "x" * 500 + "refund"]


def test_index_finds_what_a_full_scan_finds(spark):
    texts = spark.createDataFrame(list(enumerate(TEXTS * 7)), "review_id long, reviewText string")
    patterns = ["hdmi", "kabel", "sound", "(great|good) sound", "never.*again", "naïve", "日本製", r"a\[b\]c", "[a-c]ord", "colou?r",
                "refunds?", "(?i)x{3}r", r"\bgood\b", "HDMI|cord", "^not", "c[^x]rd-fre+", "no match at all", r"\x68dmi", "x{500}ref"]
    root = run_dir(spark, "index")
    text_index.build_text_index(texts, root)
    found = sorted((r.pattern, r.review_id) for r in text_index.search_patterns(spark, root, patterns).collect())
    scanned = [texts.where(text_index.contains_pattern("reviewText", p)).select(F.lit(p), "review_id") for p in patterns]
    assert found == sorted(tuple(r) for part in scanned for r in part.collect())
    read = {r.pattern: (r.texts_read, r.n_texts) for r in text_index.texts_read(spark, root, patterns).collect()}
    assert read["refunds?"] == (7, 91) and read["no match at all"] == (0, 91) and read["HDMI|cord"] == (91, 91)


def test_required_texts_are_in_every_match():
    required = {"love (it|this)": ["love "], "ab?c+de": ["a", "c", "de"], "(a|b)c{0,2}d": ["d"], "x|y": [], r"\Qa.b\E": [],
                "[]a]": [], "(?x)a b": [], "a*?bc": ["bc"], "ab(cd[)]ef)gh": ["ab", "gh"], "ΟΔΟΣ tag": [" tag"]}
    assert {p: text_index.required_texts(p) for p in required} == required


def test_characters_taken_for_indexed_ones_are_folded(spark):
    every = spark.range(1, 0x3000).select(F.expr("decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE')").alias("c"))
    for letter in "ksiàåþ7":
        missed = every.where(F.col("c").rlike(f"(?iu){letter}") & (text_index.folded(F.col("c")) != letter))
        assert missed.collect() == []


def test_negated_words_are_words_of_their_own(spark, small_dir):
    texts = ["It is NOT good at all, but cheap", "Isn't not bad. good", "...", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in rows.select(negation_model.negation_features("t", ["not", "no"])).collect()]
    assert found == [["it", "is", "not", "not good", "not at", "not all", "but", "cheap"], ["isn't", "not", "not bad", "good"], [], None]
    assert rows.select(negation_model.negation_features("t", [])).first()[0][3] == "good"


def test_negation_model_tells_held_out_labels_apart(spark, odd_dir):
    scored = jobs.train_negation_sentiment(spark, odd_dir)
    assert negation_model.balanced_accuracy(scored).first().balanced_accuracy > 0.75


def test_bursts_follow_late_reviews_and_restarts(spark):
    """Invented reviews: a quiet product, then five reviews on three days; a late one of the days before undoes nothing."""
    days = [(1, 0), (2, 40)] + [(10 + i, 60 + i // 2) for i in range(5)]
    row = lambda i, day: (i, f"r{i % 4}", "p", 4.0, (START + day) * DAY)
    names = "review_id long, reviewerID string, asin string, overall double, unixReviewTime long"
    landing, out, checkpoint = (run_dir(spark, p) for p in ("landing", "bursts", "checkpoint"))

    def arrive(rows):
        spark.createDataFrame(rows, names).coalesce(1).write.mode("append").json(landing)
        bursts.watch_review_days(spark, landing, out, checkpoint)
        return [(r.n_reviews, r.n_reviewers, r.n_before, (r.last_day - r.first_day).days) for r in
                bursts.current_bursts(spark, out).collect()]

    assert arrive([row(*d) for d in days[3:]]) == []
    assert arrive([row(*d) for d in days[:3]] + [row(*days[4])]) == [(5, 4, 2, 2)]
    assert arrive([row(20, 63)]) == [(6, 4, 2, 3)]
    assert arrive([row(100 + i, 20) for i in range(40)]) == [(40, 4, 1, 0)]


def test_a_search_leaves_the_texts_in_place(spark, monkeypatch):
    texts = spark.createDataFrame(list(enumerate(TEXTS)), "review_id long, reviewText string")
    root = run_dir(spark, "index")
    text_index.build_text_index(texts, root)
    with large_tables(spark):
        found = text_index.search_patterns(spark, root, ["refund", "é"])
        assert "SortMergeJoin" not in physical_plan(found)
        rows = sorted((r.pattern, r.review_id) for r in found.collect())
        monkeypatch.setattr("revscope.sources.tables.SENT_ROWS", -1)
        found = text_index.search_patterns(spark, root, ["refund", "é"])
        assert "SortMergeJoin" in physical_plan(found)
        assert rows == sorted((r.pattern, r.review_id) for r in found.collect()) == [("refund", 13)]


def test_negation_model_cleans_reviews_once(spark, odd_dir):
    assert not [f for f in jobs.train_negation_sentiment(spark, odd_dir).inputFiles() if "/reviews.parquet" in f]
