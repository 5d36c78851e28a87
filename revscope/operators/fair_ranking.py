"""Ranking brands by stars without favouring brands with few reviews.

A brand's mean is pulled towards the mean of all brands, the more so the fewer reviews
it has.  How strongly is fitted to the data: the spread between brands that chance
alone does not explain.  The fit repeats a few sums over one row per brand.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.sources.tables import run_dir, stage

MAX_STEPS = 100


def with_rank(df: DataFrame, *order: Column) -> DataFrame:
    """Append ``rank`` from 1 in the given order, sorting by ranges so that no task sees all rows."""
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranges = stage(ranges, run_dir(df.sparkSession, "ranges"))
    # One row per range: as many as there are partitions.
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("size"))
    before = sizes.select("_range", (F.sum("size").over(Window.orderBy("_range")) - F.col("size")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ranked = ranges.join(F.broadcast(before), "_range").withColumn("rank", (F.col("_before") + place).cast("int"))
    return ranked.drop("_range", "_before")


def brand_sums(clean_reviews_df: DataFrame, clean_products_df: DataFrame) -> DataFrame:
    """``n``, mean ``y`` and squared distances from it (``within``) per known brand."""
    stars = F.col("overall")
    per_product = clean_reviews_df.groupBy("asin").agg(
        F.count("*").alias("n"), F.sum(stars).alias("s"), F.sum(stars * stars).alias("squares")
    )
    brands = clean_products_df.where("brand != 'Unknown'").select("asin", "brand")
    sums = brands.join(per_product, "asin").groupBy("brand").agg(*(F.sum(c).alias(c) for c in ("n", "s", "squares")))
    return sums.select(
        "brand", "n", (F.col("s") / F.col("n")).alias("y"),
        F.greatest(F.col("squares") - F.col("s") * F.col("s") / F.col("n"), F.lit(0.0)).alias("within"),
    )


def fit_spread(brands: DataFrame, noise: float, k: int, centre: float) -> tuple[float, float]:
    """Variance between brands beyond chance (``t``), and the weighted mean of all brands at it.

    With weights ``w = 1 / (t + noise / n)`` the weighted squared distances from the mean
    fall as ``t`` grows; ``t`` is where they equal ``k - 1``, or 0 if they are below it
    from the start.  Newton's method on their inverse, which is almost a straight line.
    """
    t, mean = 0.0, centre
    for _ in range(MAX_STEPS):
        w, z = 1 / (F.lit(t) + F.lit(noise) / F.col("n")), F.col("y") - centre
        a, b, c, d, e, g = brands.agg(
            F.sum(w), F.sum(w * z), F.sum(w * z * z), F.sum(w * w), F.sum(w * w * z), F.sum(w * w * z * z)
        ).first()
        m = b / a
        mean, spread, slope = centre + m, c - b * m, g - 2 * m * e + m * m * d
        if (t == 0 and spread <= k - 1) or slope <= 0:
            break
        step = spread * (spread / (k - 1) - 1) / slope
        t = max(t + step, 0.0)
        if math.isclose(t, t - step, rel_tol=1e-14):
            break
    return t, mean


def fair_brand_ranking(clean_reviews_df: DataFrame, clean_products_df: DataFrame) -> DataFrame:
    """Brands by ``fair_stars``, best first; ties go by name."""
    brands = stage(brand_sums(clean_reviews_df, clean_products_df), run_dir(clean_reviews_df.sparkSession, "brand-sums"))
    k, rows, within, centre = brands.agg(F.count("*"), F.sum("n"), F.sum("within"), F.avg("y")).first()
    fair = F.col("y")
    if k > 1 and rows > k and within > 0:
        noise = within / (rows - k)
        t, mean = fit_spread(brands, noise, k, centre)
        fair = mean + (F.col("y") - mean) * (t / (t + noise / F.col("n")))
    rated = brands.select("brand", F.col("n").alias("n_reviews"), F.col("y").alias("avg_stars"), fair.alias("fair_stars"))
    ranked = with_rank(rated, F.desc("fair_stars"), F.asc("brand"))
    return ranked.select("rank", "brand", "n_reviews", "avg_stars", "fair_stars")
