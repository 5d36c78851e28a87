"""Column helpers shared by the document operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.sources.tables import run_dir, stage


def whole_text(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    ``lower`` does exactly that on text without multi-byte characters, and is
    much faster than ``translate``.
    """
    only_ascii = F.octet_length(text) == F.char_length(text)
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(only_ascii, F.lower(text)).otherwise(folded)


def fold_of(key: Column) -> Column:
    """Fold 0, 1 or 2 of an id; fold 1 is held out from every fitted model."""
    return F.crc32(key.cast("string").cast("binary")) % 3


def _id_place(key: Column) -> tuple[Column, Column]:
    """Block and bit of a whole-number id; null has a place of its own."""
    none = F.lit(-(1 << 62))
    return F.coalesce(F.bitmap_bucket_number(key), none), F.coalesce(F.bitmap_bit_position(key), F.lit(0))


def match_ids(docs: DataFrame, id_col: str, ids: DataFrame, how: str) -> DataFrame:
    """Rows whose id is (``left_semi``) or is not (``left_anti``) in the ``id`` column of ``ids``.

    All columns stay unchanged.  Whole-number ids are staged as one bit each, in
    blocks of 32,768: so small that Spark can broadcast the ids of very many
    documents and leaves the texts in place.  Beyond its limit it joins by block.
    """
    spark = docs.sparkSession
    ids = ids.select("id")
    if ids.schema["id"].dataType.simpleString() not in ("tinyint", "smallint", "int", "bigint"):
        ids = stage(ids, run_dir(spark, "ids"))
        return docs.join(ids, docs[id_col].eqNullSafe(ids["id"]), how)
    block, bit = _id_place(F.col("id"))
    ids = ids.select(block.alias("block"), bit.alias("bit"))
    blocks = stage(ids.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")), run_dir(spark, "id-blocks"))
    block, bit = _id_place(docs[id_col])
    byte = F.conv(F.hex(F.substring(blocks["bits"], F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0
    return docs.join(blocks, (block == blocks["block"]) & is_set, how)


def keep_rows(docs: DataFrame, id_col: str, text_key: Column, decided: DataFrame) -> DataFrame:
    """The rows that ``decided`` keeps, each pair of id and text once, all columns unchanged.

    ``decided`` has ``id``, ``key`` (the value of ``text_key``) and ``kept`` for every
    row.  An id of one row decides alone, so its text stays in place.  Only rows that
    share an id, or have none, are matched by id and text.
    """
    spark = docs.sparkSession
    decided = stage(decided.select("id", "key", "kept"), run_dir(spark, "decided"))
    ids = decided.groupBy("id").agg(F.count("*").alias("rows"), F.max("kept").alias("any_kept"))
    ids = stage(ids.filter("rows > 1 or not any_kept"), run_dir(spark, "decided-ids"))
    single = match_ids(docs, id_col, ids, "left_anti")
    shared = ids.filter("rows > 1 and any_kept")
    if shared.isEmpty():
        return single
    wanted = match_ids(decided.filter("kept"), "id", shared, "left_semi").select("id", "key").distinct()
    wanted = stage(wanted, run_dir(spark, "decided-rows"))
    rows = match_ids(docs, id_col, shared, "left_semi").select(
        F.col(id_col).alias("row_id"), text_key.alias("row_key"), F.struct("*").alias("row")
    )
    rows = rows.join(wanted, rows["row_id"].eqNullSafe(wanted["id"]) & (rows["row_key"] == wanted["key"]), "left_semi")
    # Of rows that differ in other columns only, the same one stays on every run.
    once = rows.groupBy("row_id", "row_key").agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    return single.unionByName(once.select("row.*"))
