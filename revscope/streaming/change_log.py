"""Keyed tables kept by streams: a snapshot plus the changes of later batches.

Under the table's folder, a micro-batch writes the rows it changed to
``changes/batch_id=<n>/attempt=<id>`` and then a marker under ``committed``.  A batch
replayed after a restart writes a new attempt; readers take one committed attempt per
batch, so nothing is lost or counted twice.

Once ``FOLD_AFTER`` batches have followed the last snapshot, the current rows are written
as a new one, again with a marker last.  Readers open the newest marked snapshot and only
the batches after it.  A fold that stops half-way leaves no marker, so the old snapshot
and changes stay in force and the next batch folds again.  A replay of a batch that a
snapshot already holds is not read.

No file is ever overwritten or deleted.  Batches up to the newest snapshot, and older
snapshots, are no longer read, so the storage may expire them once no reader that started
earlier is left and no other stream follows the changes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.sources import versions

FOLD_AFTER = 10
NO_BATCH = -1


def write_changes(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one batch's rows as a new attempt folder, then its commit marker."""
    attempt = versions.new_run_id()
    versions.write_new(df, f"{out_dir}/changes/batch_id={batch_id}/attempt={attempt}")
    _mark(df.sparkSession, f"{out_dir}/committed/batch_id={batch_id}", attempt)


def _mark(spark: SparkSession, folder: str, attempt: str) -> None:
    marker = spark.createDataFrame([(attempt,)], "attempt string").coalesce(1)
    versions.write_new(marker, f"{folder}/marker={attempt}")


def _markers(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("attempt string, batch_id long, marker string").parquet(folder)


def newest_snapshot(spark: SparkSession, out_dir: str) -> tuple[int, str | None]:
    """Last batch that the newest snapshot holds, and its folder; ``(-1, None)`` before the first."""
    try:
        markers = _markers(spark, f"{out_dir}/folded")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return NO_BATCH, None
        raise
    newest = markers.agg(F.max(F.struct("batch_id", "attempt")).alias("newest")).first()["newest"]
    if newest is None:
        return NO_BATCH, None
    return newest["batch_id"], f"{out_dir}/snapshots/batch_id={newest['batch_id']}/attempt={newest['attempt']}"


def committed_changes(spark: SparkSession, out_dir: str, after: int = NO_BATCH) -> DataFrame:
    """Committed rows of the batches after ``after``, one attempt per batch, with their ``batch_id``."""
    later = F.col("batch_id") > after
    chosen = _markers(spark, f"{out_dir}/committed").where(later).groupBy("batch_id").agg(
        F.max("attempt").alias("attempt")
    )
    log = spark.read.parquet(f"{out_dir}/changes").where(later)
    return log.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def current_rows(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The newest row per key.  Only later changes are grouped; the snapshot's other rows stay in place."""
    through, path = newest_snapshot(spark, out_dir)
    log = committed_changes(spark, out_dir, through)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row")).select(*keys, "_row.*")
    if path is None:
        return newest
    snapshot = spark.read.parquet(path)
    changed = log.select(*keys).distinct()
    same = [snapshot[k].eqNullSafe(changed[k]) for k in keys]
    return snapshot.join(changed, same, "left_anti").unionByName(newest)


def fold_changes(spark: SparkSession, out_dir: str, keys: list[str], batch_id: int) -> None:
    """Write the current rows, of which ``batch_id`` is the last batch, as a new snapshot."""
    attempt = versions.new_run_id()
    versions.write_new(current_rows(spark, out_dir, keys), f"{out_dir}/snapshots/batch_id={batch_id}/attempt={attempt}")
    _mark(spark, f"{out_dir}/folded/batch_id={batch_id}", attempt)


def apply_batch(df: DataFrame, out_dir: str, keys: list[str], batch_id: int, fold_after: int = FOLD_AFTER) -> None:
    """Commit one batch's rows, and fold once ``fold_after`` batches follow the last snapshot.

    A fold rewrites the table, so a very large one with small batches is better folded less often.
    """
    write_changes(df, out_dir, batch_id)
    if batch_id - newest_snapshot(df.sparkSession, out_dir)[0] >= fold_after:
        fold_changes(df.sparkSession, out_dir, keys, batch_id)


def keyed_sink(out_dir: str, keys: list[str], fold_after: int = FOLD_AFTER):
    """A ``foreachBatch`` function that keeps the table of ``keys`` in ``out_dir`` current."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, out_dir, keys, batch_id, fold_after)

    return sink
