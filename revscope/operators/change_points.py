"""Months in which a product's ratings shifted for good.

Reviews are first reduced to sums per product and month, so a product has at most as
many rows as the calendar has months.  Its months are then split into periods by
dynamic programming over all possible splits: the best split of the months from one on
is found from the best splits of the later ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.columns import period

PENALTY = 15.0
SAME_COST = 1e-6


def best_starts(n: np.ndarray, s: np.ndarray, squares: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """First month of each period of the best split, from counts, sums and sums of squares per month.

    The cost of a split is the squared distance of all values from their period's mean,
    plus ``penalty`` for every period after the first.  Of equal costs, fewer periods
    win, then earlier starts.
    """
    months = len(n)
    n, s, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (n, s, squares))
    if squares[-1] - s[-1] ** 2 / n[-1] <= penalty:
        return [0]
    # What follows a period that ends before month j; nothing follows the last.
    rest = np.full(months + 1, 0.0)
    periods = np.zeros(months + 1, int)
    following = np.zeros(months, int)
    for i in range(months - 1, -1, -1):
        count, total = n[i + 1 :] - n[i], s[i + 1 :] - s[i]
        costs = squares[i + 1 :] - squares[i] - total * total / count + rest[i + 1 :]
        near = np.flatnonzero(costs < costs.min() + SAME_COST)
        few = near[periods[i + 1 + near] == periods[i + 1 + near].min()]
        following[i] = i + 1 + few[0]
        periods[i] = periods[following[i]] + 1
        rest[i] = costs[few[0]] + penalty
    starts = [0]
    while following[starts[-1]] < months:
        starts.append(int(following[starts[-1]]))
    return starts


def rating_change_points(clean_reviews_df: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Periods of steady ratings of every product; a second period means that ratings shifted."""
    stars = F.col("overall")
    monthly = clean_reviews_df.where(F.col("unixReviewTime").isNotNull()).groupBy(
        "asin", period("unixReviewTime", "month").alias("month")
    ).agg(F.count("*").cast("double").alias("n"), F.sum(stars).alias("s"), F.sum(stars * stars).alias("squares"))
    series = monthly.groupBy("asin").agg(F.sort_array(F.collect_list(F.struct("month", "n", "s", "squares"))).alias("months"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            months, *sums = lists.flatten().flatten()
            offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            n, s, squares = (x.to_numpy() for x in sums)
            rows = []
            for product, first, end in zip(range(len(batch)), offsets, offsets[1:]):
                starts = best_starts(n[first:end], s[first:end], squares[first:end], penalty)
                for number, (a, b) in enumerate(zip(starts, starts[1:] + [end - first]), 1):
                    a, b = first + a, first + b
                    rows.append((product, number, a, b - 1, int(n[a:b].sum()), s[a:b].sum() / n[a:b].sum()))
            if rows:
                product, number, a, b, count, mean = map(list, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(product)), pa.array(number, pa.int32()), months.take(pa.array(a)),
                     months.take(pa.array(b)), pa.array(count, pa.int64()), pa.array(mean, pa.float64())],
                    ["asin", "period", "first_month", "last_month", "n_reviews", "avg_stars"],
                )

    schema = "asin string, period int, first_month string, last_month string, n_reviews long, avg_stars double"
    return series.mapInArrow(split, schema)
