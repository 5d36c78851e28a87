"""What drives the votes of a review: the effect of each measure while the others stay equal.

One pass sums the products of all pairs of measures.  The least-squares fits then need
only these few numbers, however many reviews there are.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.columns import SECONDS_PER_DAY, text_length, vote_count
from revscope.functions.text import LexiconScorer

MEASURES = ["review_length", "overall", "sentiment_score", "age_days"]
NO_VARIATION = 1e-10


def vote_measures(clean_reviews_df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``vote_count`` and the measures of every review with a time and votes."""
    scored = LexiconScorer(lexicon).add_score(clean_reviews_df.where(F.col("unixReviewTime").isNotNull()), "reviewText")
    return scored.select(
        vote_count("helpful").alias("vote_count"), text_length("reviewText").alias("review_length"), "overall",
        F.coalesce("score", F.lit(0)).alias("sentiment_score"),
        # Ages differ from this by the same number of days for all, which no effect depends on.
        (-F.floor(F.col("unixReviewTime") / SECONDS_PER_DAY)).alias("age_days"),
    ).where(F.col("vote_count").isNotNull())


def effects(covariance: np.ndarray) -> list[float | None]:
    """Coefficients of all but the last variable when the last is fitted by them and a constant.

    A coefficient that the data do not determine is None.
    """
    inner, outer = covariance[:-1, :-1], covariance[:-1, -1]
    scale = np.sqrt(np.maximum(np.diag(inner), 0))
    varies = scale > 0
    if not varies.any():
        return [None] * len(scale)
    size = scale[varies]
    values, vectors = np.linalg.eigh(inner[np.ix_(varies, varies)] / np.outer(size, size))
    free = values < NO_VARIATION
    solved = vectors[:, ~free] @ ((vectors[:, ~free].T @ (outer[varies] / size)) / values[~free]) / size
    fixed = np.abs(vectors[:, free]).max(axis=1, initial=0) < NO_VARIATION ** 0.5
    found = dict(zip(np.flatnonzero(varies), (float(b) if known else None for b, known in zip(solved, fixed))))
    return [found.get(i) for i in range(len(scale))]


def vote_drivers(measures: DataFrame) -> DataFrame:
    """Per measure, its effect on votes beside all others (``effect``) and by itself (``effect_alone``)."""
    names = [*MEASURES, "vote_count"]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    sums = measures.agg(F.count("*"), *(F.covar_pop(names[i], names[j]) for i, j in pairs)).first()
    covariance = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, sums[1:]):
        covariance[i, j] = covariance[j, i] = value or 0.0
    last = len(MEASURES)
    alone = [effects(covariance[np.ix_([i, last], [i, last])])[0] for i in range(last)]
    rows = [(name, e, a, sums[0]) for name, e, a in zip(MEASURES, effects(covariance), alone)]
    return measures.sparkSession.createDataFrame(rows, "measure string, effect double, effect_alone double, n_reviews long")
