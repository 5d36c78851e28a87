"""SimHash near-duplicates by exact tiled comparison of fingerprints.

A document's fingerprint has a bit set where more than half of its word-shingle
hashes have it.  Distinct fingerprints are laid out in tiles by the population
counts of their four 16-bit parts.  Two fingerprints differ in at least as many
bits as those counts differ in sum, so tile pairs beyond the radius are never
formed; all others are compared exactly with numpy exclusive-or and bit counts.
A comparison returns links that join what it found linked, at most one per
fingerprint, never all pairs of a dense group.

The comparisons left over still grow with the square of the number of distinct
fingerprints (about a twentieth of all pairs); tiles over ``tile_rows`` are cut,
so each comparison stays small and they spread over any number of tasks.

Defined cases: a null or wordless text has fingerprint zero and is linked like
any other; equal fingerprints are linked; repeated ids are kept; an empty table
gives an empty result; only the id and text columns are read.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.llm.components import component_labels
from revscope.llm.text import keep_rows, whole_text
from revscope.sources.tables import run_dir, stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_ROWS = 2048
PARTS = 4
PART_BITS = 64 // PARTS


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles (A-Z lower-cased, repeats included)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), 42)]
    else:
        runs = zip(*(itertools.islice(words, i, None) for i in range(shingle_words)))
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in map(b" ".join, runs)]
    votes = np.zeros(64, dtype=np.int64)
    packed = np.array(hashes, dtype="<u8")
    for start in range(0, len(packed), 65536):
        part = packed[start : start + 65536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > len(packed), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """``id`` and ``print``, the fingerprint as a signed 64-bit integer, per document."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            signed = np.array(prints, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], ["id", "print"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, print long")


def join_up(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Smallest index reachable from each of ``size`` indexes over the given pairs."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        np.minimum.at(new, root[left], least)
        np.minimum.at(new, root[right], least)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def links_between(a: np.ndarray, b: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles lying within the distance."""
    found = []
    for start in range(0, len(a), 128):
        apart = np.bitwise_count(a[start : start + 128, None] ^ b[None, :])
        i, j = np.nonzero(apart <= max_distance)
        found.append((i + start, j))
    i = np.concatenate([f[0] for f in found])
    j = np.concatenate([f[1] for f in found])
    values = np.concatenate([a, b])
    unique, place = np.unique(values, return_inverse=True)
    left, right = place[i], place[j + len(a)]
    different = left != right
    root = join_up(left[different], right[different], len(unique))
    moved = np.nonzero(root != np.arange(len(unique)))[0]
    return unique[moved], unique[root[moved]]


def _part_counts(value: Column) -> list[Column]:
    mask = (1 << PART_BITS) - 1
    return [
        F.bit_count(F.shiftrightunsigned(value, PART_BITS * i).bitwiseAND(F.lit(mask)))
        for i in range(PARTS)
    ]


def _steps(max_distance: int) -> Iterable[tuple[int, ...]]:
    """Differences of part counts that a pair within the distance can have, one of each sign."""
    span = range(-max_distance, max_distance + 1)
    for step in itertools.product(span, repeat=PARTS):
        if sum(map(abs, step)) <= max_distance and step >= (0,) * PARTS:
            yield step


def _tile_key(counts: list[Column]) -> Column:
    base = PART_BITS + 1
    key = F.lit(0)
    for count in counts:
        key = key * base + count
    return key


def fingerprint_links(
    prints: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within the distance."""
    spark = prints.sparkSession
    counts = _part_counts(F.col("print"))
    tiles = prints.select("print", F.array(*counts).alias("counts")).withColumn(
        "tile", _tile_key([F.col("counts")[i] for i in range(PARTS)])
    )
    # At most 17^4 tiles exist, so the table of their sizes is bounded.
    sizes = tiles.groupBy("tile").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("cuts"))
    sizes = stage(sizes, run_dir(spark, "simhash-tiles"))
    blocks = stage(
        tiles.join(F.broadcast(sizes), "tile")
        .withColumn("cut", F.pmod(F.xxhash64("print"), F.col("cuts")).cast("int"))
        .groupBy("tile", "cut")
        .agg(F.first("counts").alias("counts"), F.collect_list("print").alias("prints")),
        run_dir(spark, "simhash-blocks"),
    )
    steps = F.array(*(F.array(*map(F.lit, step)) for step in _steps(max_distance)))
    beside = [F.col("counts")[i] + F.col("step")[i] for i in range(PARTS)]
    inside = F.lit(True)
    for count in beside:
        inside = inside & count.between(0, PART_BITS)
    pairs = (
        blocks.select("tile", "cut", "counts", F.explode(steps).alias("step"))
        .filter(inside)
        .select("tile", "cut", _tile_key(beside).alias("other"))
        .join(F.broadcast(sizes.withColumnRenamed("tile", "other")), "other")
        .select("tile", "cut", "other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("other_cut"))
        .filter("tile <> other or cut <= other_cut")
    )
    right = blocks.select(
        F.col("tile").alias("other"), F.col("cut").alias("other_cut"), F.col("prints").alias("right")
    )
    left = blocks.select("tile", "cut", F.col("prints").alias("left"))
    compared = pairs.join(left, ["tile", "cut"]).join(right, ["other", "other_cut"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for one, two in zip(batch.column(0), batch.column(1)):
                found = links_between(
                    one.values.to_numpy(zero_copy_only=False),
                    two.values.to_numpy(zero_copy_only=False),
                    max_distance,
                )
                a.append(found[0])
                b.append(found[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"]
            )

    return compared.select("left", "right").mapInArrow(run, "a long, b long")


def near_duplicate_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``id``, ``print`` and ``component_id``, the smallest id reachable over links."""
    spark = docs.sparkSession
    prints = stage(fingerprints(docs, id_col, text_col, shingle_words), run_dir(spark, "simhash"))
    distinct = stage(
        prints.groupBy("print").agg(F.min("id").alias("least_id")), run_dir(spark, "simhash-distinct")
    )
    roots = component_labels(fingerprint_links(distinct, max_distance))
    labelled = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "least_id", F.coalesce("root", "print").alias("root")
    )
    smallest = labelled.groupBy("root").agg(F.min("least_id").alias("component_id"))
    classes = labelled.join(smallest, "root").select("print", "component_id")
    return prints.join(classes, "print").select("id", "print", "component_id")


def keep_one_per_component(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with only the smallest id of each near-duplicate group, columns unchanged.

    One row of every group stays, also where ids are null (they come last) or repeated.
    """
    key = F.xxhash64(whole_text(F.col(text_col)))
    own = F.col(id_col)
    row = F.struct(own.isNull().alias("unnamed"), own.alias("id"), key.alias("key"))
    found = near_duplicate_components(docs.select(row.alias("row"), F.col(text_col).alias("text")), "row", "text")
    kept = (F.col("id") == F.col("component_id")).alias("kept")
    return keep_rows(docs, id_col, key, found.select("id.id", "id.key", kept))
