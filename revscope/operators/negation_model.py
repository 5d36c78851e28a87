"""Naive Bayes sentiment in which a negated word is a word of its own.

"not good" has the features ``not`` and ``not good``: from the first negator up to the
next punctuation mark every word counts as negated.  Each feature counts once per text,
only features that tell something about the label are kept, and a feature's weight is
the log ratio of how often positive and negative texts hold it.  The model is a table of
features and weights, built from sums, so it is trained and applied where the data lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.functions.columns import NEGATIVE, POSITIVE, safe_ratio
from revscope.functions.text import TOKEN_PATTERN, tokens
from revscope.operators.cleaning import CLEAN_REVIEWS_CTE
from revscope.operators.model import is_held_out, star_labels
from revscope.sources.tables import run_dir, stage

LEAST_INFORMATION = 0.0001
ZERO = 1e-9
CLAUSE_END = "[.,;:!?]"
NEGATED = "not "


def read_negators(lexicon: DataFrame) -> list[str]:
    """Words that negate what follows them: a closed class of a language, so a short list."""
    usable = lexicon.where(F.col("is_negator") & F.col("term").rlike(rf"\A{TOKEN_PATTERN}\z"))
    return sorted(row["term"] for row in usable.select("term").distinct().collect())


def negation_features(text: str, negators: list[str]) -> Column:
    """Distinct words of a text; a word after a negator in the same clause is marked as negated."""

    def clause_features(words: Column) -> Column:
        first = F.array_position(F.transform(words, lambda w: w.isin(*negators)), True)
        negated = F.transform(F.slice(words, first + 1, F.size(words)), lambda w: F.concat(F.lit(NEGATED), w))
        return F.when(first > 0, F.concat(F.slice(words, F.lit(1), first), negated)).otherwise(words)

    words = F.transform(F.split(F.lower(F.col(text)), CLAUSE_END), tokens)
    return F.array_distinct(F.flatten(F.transform(words, clause_features) if negators else words))


def _information(cells: list[tuple[Column, Column, Column]], total: Column) -> Column:
    """Mutual information from the cells of a table, each given with its row and column sums."""
    parts = (
        F.when(n > 0, n / total * F.ln(n * total / (row * column))).otherwise(0.0) for n, row, column in cells
    )
    return sum(parts, F.lit(0.0))


def train_negation_model(labelled: DataFrame, negators: list[str], text: str = "reviewText") -> DataFrame:
    """``feature`` and ``weight`` from texts with a ``label``."""
    positive = (F.col("label") == POSITIVE).cast("long")
    size = labelled.agg(F.coalesce(F.sum(positive), F.lit(0)).alias("p"), F.count("*").alias("all")).first()
    all_p, all_n = F.lit(float(size["p"])), F.lit(float(size["all"] - size["p"]))
    held = labelled.select(positive.alias("positive"), F.explode(negation_features(text, negators)).alias("feature"))
    counts = held.groupBy("feature").agg(
        F.sum("positive").cast("double").alias("p"), F.sum(1 - F.col("positive")).cast("double").alias("n")
    )
    p, n = F.col("p"), F.col("n")
    with_it, without, total = p + n, all_p + all_n - p - n, all_p + all_n
    information = _information(
        [(p, with_it, all_p), (n, with_it, all_n), (all_p - p, without, all_p), (all_n - n, without, all_n)], total
    )
    weight = F.ln((p + 1) / (all_p + 2)) - F.ln((n + 1) / (all_n + 2))
    return counts.where(information >= LEAST_INFORMATION).select("feature", weight.alias("weight"))


def score_texts(reviews: DataFrame, model: DataFrame, negators: list[str], text: str = "reviewText") -> DataFrame:
    """``review_id``, ``score`` and ``predicted_sentiment`` of every text under a trained model."""
    features = reviews.select("review_id", F.explode(negation_features(text, negators)).alias("feature"))
    scores = features.join(model, "feature").groupBy("review_id").agg(F.sum("weight").alias("score"))
    scored = reviews.select("review_id").join(scores, "review_id", "left").fillna(0.0, ["score"])
    return scored.withColumn("predicted_sentiment", F.when(F.col("score") < -ZERO, NEGATIVE).otherwise(POSITIVE))


def balanced_accuracy(predicted: DataFrame) -> DataFrame:
    """Recall of each ``label`` and their mean."""
    hit = F.col("label") == F.col("predicted_sentiment")
    recall = [
        safe_ratio(F.count(F.when(hit & (F.col("label") == label), 1)), F.count(F.when(F.col("label") == label, 1)))
        .alias(f"{label}_recall") for label in (NEGATIVE, POSITIVE)
    ]
    mean = ((F.col("negative_recall") + F.col("positive_recall")) / 2).alias("balanced_accuracy")
    return predicted.agg(*recall).select("*", mean)


def train_and_score_held_out(clean_reviews_df: DataFrame, lexicon: DataFrame, model_path: str) -> DataFrame:
    """Train on the star labels of the rows not held out, save the model as the new table
    ``model_path``, and score the held-out rows with the saved model."""
    negators = read_negators(lexicon)
    labelled = star_labels(clean_reviews_df).select("review_id", "reviewText", "label")
    # Training and scoring read the labelled texts several times; they are cleaned once.
    labelled = stage(labelled, run_dir(labelled.sparkSession, "labelled-reviews"))
    model = stage(train_negation_model(labelled.where(~is_held_out()), negators), model_path)
    held_out = labelled.where(is_held_out())
    scored = score_texts(held_out, model, negators)
    return held_out.select("review_id", "label").join(scored, "review_id")


# Reference SQL (DuckDB, over the input tables as views) stating the result.
NEGATION_SENTIMENT_SQL = "WITH" + CLEAN_REVIEWS_CTE + r""",
labelled AS (
    SELECT review_id, reviewText, CASE WHEN overall IN (1, 2) THEN 'negative' ELSE 'positive' END AS label
    FROM clean_reviews WHERE overall IN (1, 2, 4, 5)
),
clauses AS (
    SELECT review_id, unnest(cs) AS clause, unnest(range(len(cs))) AS clause_no
    FROM (SELECT review_id, regexp_split_to_array(lower(reviewText), '[.,;:!?]') AS cs FROM labelled)
),
words AS (
    SELECT review_id, clause_no, unnest(ws) AS word, unnest(range(len(ws))) AS pos
    FROM (SELECT review_id, clause_no, regexp_extract_all(clause, '[\p{L}0-9'']+') AS ws FROM clauses)
),
features AS (
    SELECT DISTINCT review_id, CASE WHEN negated THEN 'not ' || word ELSE word END AS feature FROM (
        SELECT w.review_id, w.word, coalesce(max(l.term IS NOT NULL) OVER (
            PARTITION BY w.review_id, w.clause_no ORDER BY w.pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), false) AS negated
        FROM words w LEFT JOIN sentiment_lexicon l ON l.term = w.word AND l.is_negator
    )
),
sizes AS (
    SELECT count(*) FILTER (label = 'positive')::DOUBLE AS ap, count(*) FILTER (label = 'negative')::DOUBLE AS an
    FROM labelled WHERE review_id % 5 <> 0
),
counts AS (
    SELECT feature, count(*) FILTER (label = 'positive')::DOUBLE AS p, count(*) FILTER (label = 'negative')::DOUBLE AS n
    FROM features JOIN labelled USING (review_id) WHERE review_id % 5 <> 0 GROUP BY feature
),
cells AS (
    SELECT feature, unnest([p, n, ap - p, an - n]) AS c, unnest([p + n, p + n, ap + an - p - n, ap + an - p - n]) AS r,
        unnest([ap, an, ap, an]) AS k, ap + an AS t
    FROM counts, sizes
),
kept AS (
    SELECT feature FROM cells GROUP BY feature
    HAVING sum(CASE WHEN c > 0 THEN c / t * ln(c * t / (r * k)) ELSE 0 END) >= 0.0001
),
model AS (
    SELECT feature, ln((p + 1) / (ap + 2)) - ln((n + 1) / (an + 2)) AS weight
    FROM counts JOIN kept USING (feature), sizes
),
scores AS (SELECT review_id, sum(weight) AS score FROM features JOIN model USING (feature) GROUP BY review_id)
SELECT l.review_id, l.label, coalesce(s.score, 0) AS score,
    CASE WHEN s.score < -1e-9 THEN 'negative' ELSE 'positive' END AS predicted_sentiment
FROM labelled l LEFT JOIN scores s USING (review_id) WHERE l.review_id % 5 = 0"""
