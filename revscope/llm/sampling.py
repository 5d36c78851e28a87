"""Bounded training samples, the same rows on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.sources.tables import run_dir, stage


def stratified_sample(rows: DataFrame, class_col: str, key_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every class (all of a smaller one), chosen by a hash of the key."""
    sizes = rows.groupBy(class_col).agg(F.count("*").alias("class_size"))
    # Staged, so that Spark knows there are few classes and leaves the rows where they are.
    sizes = stage(sizes, run_dir(rows.sparkSession, "class-sizes"))
    place = F.pmod(F.xxhash64(F.col(key_col).cast("string")), F.lit(1 << 30)) / F.lit(1 << 30)
    return (
        rows.join(sizes, class_col)
        .filter(place * F.col("class_size") < per_class)
        .drop("class_size")
    )
