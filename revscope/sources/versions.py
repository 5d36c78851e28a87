"""Versioned outputs: replace results without deleting anything.

A job writes each output into a new folder ``<root>/<name>/run=<run id>`` and,
once every output is complete, commits a small manifest
``<root>/_manifest/run=<run id>``.  Readers resolve the newest committed run,
so a rerun replaces what readers see, a run stopped part-way stays invisible,
and no earlier files are removed (retention is left to the storage).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    """A sortable, unique run id: UTC time to the microsecond plus a random suffix."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def write_new(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Write to a path that must not exist yet (never overwrites)."""
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)


def version_path(root: str, name: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{name}/run={run_id}"


def commit(spark: SparkSession, root: str, run_id: str, outputs: dict[str, str]) -> None:
    """Record the run's finished outputs; written last, so it marks the run complete."""
    rows = [(name, path) for name, path in outputs.items()]
    manifest = spark.createDataFrame(rows, "name string, path string").coalesce(1)
    write_new(manifest, f"{root.rstrip('/')}/_manifest/run={run_id}")


def latest(spark: SparkSession, root: str) -> dict[str, str]:
    """Output paths of the newest committed run under ``root`` (a handful of rows)."""
    manifests = spark.read.parquet(f"{root.rstrip('/')}/_manifest")
    newest = manifests.agg(F.max("run").alias("run"))
    rows = manifests.join(newest, "run", "left_semi").select("name", "path").collect()
    return {r["name"]: r["path"] for r in rows}
