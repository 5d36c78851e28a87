"""Text quality as perplexity under an n-gram model of trusted text.

The model is a bigram model with interpolated modified Kneser-Ney smoothing:
three discounts set by the counts of counts, backing off to how many different
words a word follows.  Every word of trusted text counts, under a 64-bit hash.
Unknown words share what the last discount frees.  They are taken to be
``UNKNOWN_PER_KNOWN`` times as many as the known ones, so that an invented word costs
more than a rare real one in a new place.

All counts are tables joined by key and grow with the trusted text.  A document's
log-probability is that of as many unknown words, plus a gain for every word and
every bigram that trusted text has.  The gains of those that it has more than once and
that make up more than ``FREQUENT_SHARE`` of it travel to the tasks, which keeps the
hot keys out of the shuffle.  Shares sum to 1, so there are fewer than
``2 / FREQUENT_SHARE`` of them at any size, and far fewer in natural text.  So does a bit
table (32 MB) that rules out most words and bigrams that trusted text does not have;
what it lets through by chance finds no gain in the join.

The other keys are looked up in shards of the key range.  They travel as sorted blocks,
one for each shard and slice of documents, since a row for each key would take several
times the space.

A document is kept if its perplexity is at most the ``QUANTILE`` of trusted texts
of its language that did not train the model (of all languages together where a
language has none).  Defined cases: null, empty and blank texts have no
perplexity and are not kept; without trusted text every document has perplexity 1
and is kept; repeated ids must not occur, as words are summed per id; other columns
are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.sources.tables import run_dir, stage

FREQUENT_SHARE = 1 / 10_000_000
HOT_WORD_SHARE = 1 / 10_000_000
QUANTILE = 0.99
TOKEN = regex.compile(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+")
EDGE = 0x9E3779B97F4A7C15
UNKNOWN_PER_KNOWN = 10
CACHED_WORDS = 300_000
SEEN_BITS = 28
SLICE_ROWS = 4000
LEAST_SHARDS = 8
SHARD_PAIRS = 2_000_000
BLOCK = pa.schema({"shard": pa.int32(), "slice": pa.int64(), "keys": pa.binary(), "values": pa.binary()})


class _Words(dict):
    """64-bit key of every word, computed once per distinct word and kept bounded."""

    def __missing__(self, token: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        key = self[token] = xxhash.xxh64_intdigest(token.encode("utf-8", "surrogatepass"))
        return key

    def keys_of(self, text: str | None) -> np.ndarray:
        """Keys of the text's words in order, between two edges; nothing for a text without words."""
        tokens = TOKEN.findall(text or "")
        return np.array([EDGE, *map(self.__getitem__, tokens), EDGE] if tokens else [], dtype=np.uint64)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """64-bit key of every bigram.  The keys of words are hashes, so turning one by a bit is enough to mix them."""
    return first ^ (second << np.uint64(1) | second >> np.uint64(63))


def _pair_key() -> Column:
    """``pair_keys`` of the columns ``first`` and ``second``."""
    turned = F.shiftleft("second", 1).bitwiseOR(F.shiftrightunsigned("second", 63))
    return F.col("first").bitwiseXOR(turned)


@dataclass(frozen=True)
class NgramModel:
    """What travels to every task, and the tables by key: ``words``, and ``gains`` for the join.

    ``gains`` are worked out from ``pairs`` when read; these are held by Spark until ``release``.
    """

    unknown: float
    frequent: np.ndarray
    frequent_gain: np.ndarray
    seen: np.ndarray
    words: DataFrame
    gains: DataFrame
    pairs: DataFrame
    shards: int

    def release(self) -> None:
        """Let go of the counts once all results are stored."""
        self.pairs.unpersist()


def _pair_counts(texts: DataFrame) -> DataFrame:
    """``first`` and ``second`` word of every bigram, and ``n`` over all texts; every task sums its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for batch in batches:
            for start in range(0, len(batch), 2000):
                found = [known.keys_of(t.as_py()) for t in batch.column(0).slice(start, 2000)]
                first = np.concatenate([f[:-1] for f in found])
                second = np.concatenate([f[1:] for f in found])
                _, at, n = np.unique(pair_keys(first, second), return_index=True, return_counts=True)
                columns = [first[at].view(np.int64), second[at].view(np.int64), n.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["first", "second", "n"])

    found = texts.select("text").mapInArrow(run, "first long, second long, n long")
    return found.groupBy("first", "second").agg(F.sum("n").alias("n"))


def _discounts(counts: dict[int, int]) -> list[float]:
    """Discounts of counts 1, 2 and 3 or more, from how many bigrams have counts 1 to 4."""
    one, two, three, four = (counts.get(i, 0) for i in range(1, 5))
    if not (one and two and three):
        return [0.5, 0.75, 0.9]
    base = one / (one + 2 * two)
    raw = [1 - 2 * base * two / one, 2 - 3 * base * three / two, 3 - 4 * base * four / three]
    return [min(max(d, 0.05), i + 0.95) for i, d in enumerate(raw)]


def _seen_bits(keys: DataFrame) -> np.ndarray:
    """One bit per leading ``SEEN_BITS`` bits of a key, set for the keys in the table."""
    place = F.shiftrightunsigned("key", 64 - SEEN_BITS) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    seen = np.zeros(((1 << SEEN_BITS) // 32768, 4096), dtype=np.uint8)
    for row in parts.toLocalIterator():
        seen[row["part"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return seen.reshape(-1)


def _is_seen(keys: np.ndarray, seen: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - SEEN_BITS)
    return (seen[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _join_words(pairs: DataFrame, words: DataFrame, is_hot: Column, key: str) -> DataFrame:
    """Add the columns of ``words`` by ``key``; pairs of hot words stay where they are."""
    hot, rare = (words.filter(of).drop("is_hot") for of in (is_hot, ~is_hot))
    of_hot = pairs.join(F.broadcast(hot), key)
    return of_hot.unionByName(pairs.join(F.broadcast(hot), key, "left_anti").join(rare, key))


def fit_ngram_model(texts: DataFrame) -> NgramModel:
    """Fit on the ``text`` column of trusted texts, all of them."""
    spark = texts.sparkSession
    pairs = _pair_counts(texts).persist()
    steps = _discounts({r["n"]: r["count"] for r in pairs.filter("n <= 4").groupBy("n").count().collect()})
    cut = F.when(F.col("n") == 1, steps[0]).when(F.col("n") == 2, steps[1]).otherwise(steps[2])
    starts = pairs.groupBy(F.col("first").alias("word")).agg(
        F.sum("n").alias("total"), (F.sum(cut) / F.sum("n")).alias("backoff")
    )
    ends = pairs.groupBy(F.col("second").alias("word")).agg(F.count("*").alias("kinds"))
    # Every word, and the edge, both starts and ends a bigram.
    words = stage(starts.join(ends, "word"), run_dir(spark, "ngram-words"))
    tokens, kinds = words.agg(F.sum("total"), F.sum("kinds")).first()
    unknown = 0.5 / kinds / UNKNOWN_PER_KNOWN if kinds else 1.0
    words = words.withColumn("follow", (F.col("kinds") - 0.5) / F.lit(kinds or 1))
    is_hot = (F.col("total") > HOT_WORD_SHARE * (tokens or 0)).alias("is_hot")
    joined = _join_words(pairs, words.select(F.col("word").alias("first"), "total", "backoff", is_hot), F.col("is_hot"), "first")
    joined = _join_words(joined, words.select(F.col("word").alias("second"), "follow", is_hot), F.col("is_hot"), "second")
    seen = F.greatest((F.col("n") - cut) / F.col("total"), F.lit(0.0))
    of_pairs = joined.select(
        _pair_key().alias("key"), "n", F.log1p(seen / (F.col("backoff") * F.col("follow"))).alias("gain")
    )
    of_words = words.select(
        F.col("word").alias("key"), F.col("total").alias("n"), F.log(F.col("backoff") * F.col("follow") / unknown).alias("gain")
    )
    gains = of_pairs.unionByName(of_words)
    is_frequent = (F.col("n") > 1) & (F.col("n") > FREQUENT_SHARE * (tokens or 0))
    top = gains.filter(is_frequent).select("key", "gain").toArrow()
    keys, gain = top["key"].to_numpy().view(np.uint64), top["gain"].to_numpy()
    order = np.argsort(keys)
    bits = _seen_bits(pairs.select(_pair_key().alias("key")).unionByName(words.select(F.col("word").alias("key"))))
    shards = LEAST_SHARDS + (kinds or 0) // SHARD_PAIRS
    return NgramModel(
        math.log(unknown), keys[order].view(np.int64), gain[order], bits, words, gains.filter(~is_frequent), pairs, shards
    )


def packed(keys: np.ndarray) -> bytes:
    """Sorted keys as the gaps between them, with bytes of the same rank together: the leading ones compress to nothing."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(block: bytes) -> np.ndarray:
    """The keys that ``packed`` was given."""
    return np.cumsum(np.frombuffer(block, np.uint8).reshape(8, -1).T.copy().view(np.uint64).reshape(-1), dtype=np.uint64)


def _shard_blocks(keys: np.ndarray, values: np.ndarray, shards: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Shard, keys and values of every part of the key range that has any of the sorted keys."""
    shard = (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    ends = np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))
    for i in np.flatnonzero(np.diff(ends)):
        part = slice(ends[i], ends[i + 1])
        yield int(i), packed(keys[part]), values[part].tobytes()


def _gain_blocks(model: NgramModel) -> DataFrame:
    """The gains for the join: ``shard``, ``slice`` (-1), ``keys`` and ``values``."""
    shards = model.shards

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, gain = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            order = np.argsort(keys)
            rows = [(i, -1, k, v) for i, k, v in _shard_blocks(keys[order], gain[order], shards)]
            yield pa.RecordBatch.from_pylist([dict(zip(BLOCK.names, row)) for row in rows], BLOCK)

    return model.gains.select("key", "gain").mapInArrow(run, "shard int, slice long, keys binary, values binary")


def document_blocks(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Slices of documents, with the keys to look up.

    A slice has one row with the ``ids``, ``tokens`` and ``logs`` (as far as known) of its
    documents, and one for each ``shard`` with sorted ``keys`` and, as ``values``, the place of
    the document that has them.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast((model.unknown, model.frequent, model.frequent_gain, model.seen))
    shards = model.shards

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unknown, frequent, gain, seen = shared.value
        frequent = frequent.view(np.uint64)
        known = _Words()
        number = TaskContext.get().partitionId() << 32
        parts = (batch.slice(start, SLICE_ROWS) for batch in batches for start in range(0, len(batch), SLICE_ROWS))
        for number, part in enumerate(parts, number):
            words = [known.keys_of(text.as_py()) for text in part.column(1)]
            tokens = np.array([max(len(w) - 1, 0) for w in words])
            first, second = np.concatenate([w[:-1] for w in words]), np.concatenate([w[1:] for w in words])
            keys = np.concatenate([second, pair_keys(first, second)])
            at = np.tile(np.repeat(np.arange(len(words), dtype=np.uint16), tokens), 2)
            found = _is_seen(keys, seen)
            keys, at = keys[found], at[found]
            order = np.argsort(keys)
            keys, at = keys[order], at[order]
            logs = unknown * tokens
            if len(frequent):
                place = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
                hit = frequent[place] == keys
                logs = logs + np.bincount(at[hit], gain[place[hit]], minlength=len(words))
                keys, at = keys[~hit], at[~hit]
            rows = [(i, k, v) for i, k, v in _shard_blocks(keys, at, shards)]
            none = [None] * len(rows)
            ids = pa.ListArray.from_arrays([0, len(part)], part.column(0))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number % shards, *(r[0] for r in rows)], pa.int32()),
                    pa.array([number] * (len(rows) + 1), pa.int64()),
                    pa.array([None, *(r[1] for r in rows)], pa.binary()),
                    pa.array([None, *(r[2] for r in rows)], pa.binary()),
                    pa.concat_arrays([ids, pa.array(none, ids.type)]),
                    pa.array([tokens, *none], pa.list_(pa.int64())),
                    pa.array([logs, *none], pa.list_(pa.float64())),
                ],
                ["shard", "slice", "keys", "values", "ids", "tokens", "logs"],
            )

    columns = f"shard int, slice long, keys binary, values binary, ids array<{kind}>, tokens array<long>, logs array<double>"
    return source.mapInArrow(run, columns)


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the keys of every slice into ``logs`` by the gains of their shard, which come first."""
    shard, blocks, table, gain = None, [], np.array([], np.uint64), np.array([])
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            of, number, keys, values = (row.column(k)[0].as_py() for k in range(4))
            if of != shard:
                shard, blocks, table, gain = of, [], table[:0], gain[:0]
            if number < 0:
                blocks.append((unpacked(keys), np.frombuffer(values)))
                continue
            if blocks:
                table, gain = (np.concatenate(c) for c in zip(*blocks))
                order = np.argsort(table)
                blocks, table, gain = [], table[order], gain[order]
            if keys is not None:
                keys, at = unpacked(keys), np.frombuffer(values, np.uint16)
                place = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
                hit = table[place] == keys if len(table) else np.zeros(len(keys), bool)
                logs = pa.array([np.bincount(at[hit], gain[place[hit]])], pa.list_(pa.float64()))
                row = row.set_column(6, "logs", logs)
            yield row.select(["slice", "ids", "tokens", "logs"])


def _sum_slice(rows: pa.Table) -> pa.Table:
    """``id``, ``tokens`` and ``log`` of every document of one slice."""
    own = rows.filter(pa.compute.is_valid(rows["ids"])).combine_chunks()
    log = np.zeros(len(own["ids"][0]))
    for part in rows["logs"]:
        log[: len(part)] += part.values.to_numpy()
    return pa.table({"id": own["ids"][0].values, "tokens": own["tokens"][0].values, "log": log})


def perplexities(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``tokens`` and ``perplexity`` (null without tokens) of every document."""
    kind = docs.schema[id_col].dataType.simpleString()
    blocks = document_blocks(docs, model, id_col, text_col).unionByName(_gain_blocks(model), allowMissingColumns=True)
    # The gains grow with the trusted text, so they are always looked up in shards.
    found = blocks.repartition(model.shards, "shard").sortWithinPartitions("shard", "slice").mapInArrow(
        _look_up, f"slice long, ids array<{kind}>, tokens array<long>, logs array<double>"
    )
    rows = found.groupBy("slice").applyInArrow(_sum_slice, f"id {kind}, tokens long, log double")
    summed = rows.groupBy("id").agg(F.sum("tokens").alias("tokens"), F.sum("log").alias("log"))
    return summed.select("id", "tokens", F.exp(-F.try_divide("log", "tokens")).alias("perplexity"))


def keep_fluent(scored: DataFrame, lang_col: str, trusted_col: str, quantile: float = QUANTILE) -> DataFrame:
    """Add ``limit`` and ``kept`` by the quantile of trusted perplexities in each language."""
    trusted = scored.filter(F.col(trusted_col))
    point = F.percentile_approx("perplexity", F.lit(quantile), F.lit(1000))
    own = trusted.groupBy(F.col(lang_col).alias("of_lang")).agg(point.alias("own_limit"))
    overall = trusted.agg(point.alias("any_limit"))
    joined = scored.join(own, scored[lang_col].eqNullSafe(own["of_lang"]), "left").join(F.broadcast(overall))
    limit = F.coalesce("own_limit", "any_limit", F.lit(math.inf))
    kept = F.coalesce(F.col("perplexity") <= limit, F.lit(False))
    return joined.select(*scored.columns, limit.alias("limit"), kept.alias("kept"))
