"""Exact duplicates by progressive refinement: length, then prefix, then full text.

Most texts are told apart by their length or their first characters.  Only rows
that still share both with another row have their whole text hashed, and only
the small signature rows are grouped, so a text copied millions of times becomes
one partial count per task before any shuffle.

Defined cases: a null text is an empty text; texts are equal when identical
after lower-casing A-Z; of equal texts the row with the largest id stays (a null
id sorts lowest); rows that repeat both id and text count separately and share
one fate; an empty table gives an empty result.  Only the id and text columns are
read, so other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.text import fold_ascii, keep_rows, whole_text
from revscope.sources.tables import run_dir, stage

PREFIX_CHARS = 256


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """One row per document: ``id``, ``keep_id``, ``group_size``, ``kept``."""
    spark = docs.sparkSession
    text = whole_text(F.col(text_col))
    length = F.octet_length(text)
    prefix = F.xxhash64(fold_ascii(F.substring(text, 1, prefix_chars)))
    signatures = stage(
        docs.select(F.col(id_col).alias("id"), length.alias("length"), prefix.alias("prefix")),
        run_dir(spark, "exact-signatures"),
    )
    # Stored, so that the rows are not dealt by length: a common length would fill one task.
    crowded_lengths = stage(
        signatures.groupBy("length").count().filter("count > 1").select("length"), run_dir(spark, "exact-lengths")
    )
    crowded = stage(
        signatures.join(crowded_lengths, "length", "left_semi")
        .groupBy("length", "prefix")
        .count()
        .filter("count > 1")
        .select("length", "prefix"),
        run_dir(spark, "exact-crowded"),
    )
    open_rows = docs.select(
        F.col(id_col).alias("id"), length.alias("length"), prefix.alias("prefix"), text.alias("text")
    ).join(crowded, ["length", "prefix"], "left_semi")
    hashed = stage(
        open_rows.select("id", F.unhex(F.sha2(fold_ascii(F.col("text")), 256)).alias("digest")),
        run_dir(spark, "exact-digests"),
    )
    groups = hashed.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    # Stored, so that the rows of one text need not meet in one task to learn their group.
    groups = stage(groups.filter("group_size > 1"), run_dir(spark, "exact-copies"))
    compared = hashed.join(groups, "digest", "left").select(
        "id", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
    )
    alone = signatures.join(crowded, ["length", "prefix"], "left_anti").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    return compared.unionByName(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")))


def drop_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without their exact copies, all columns unchanged.

    One row of every text stays, also where ids are null or repeated.
    """
    key = F.xxhash64(fold_ascii(whole_text(F.col(text_col))))
    rows = docs.select(F.struct(F.col(id_col).alias("id"), key.alias("key")).alias("row"), F.col(text_col).alias("text"))
    return keep_rows(docs, id_col, key, exact_groups(rows, "row", "text").select("id.id", "id.key", "kept"))
