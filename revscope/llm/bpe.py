"""Byte-pair encoding and decoding with a word-end vocabulary.

Whole words of the vocabulary, the frequent ones, are compiled with their ids
into a minimal acyclic transducer that every worker maps into memory; any other
word is merged exactly, lowest rank first.  Ids are packed as little-endian
unsigned 32-bit integers, four bytes a token.

The vocabulary file is a tokenizer definition in JSON with byte-level symbols, a
``</w>`` word end, lower-casing and NFC.  Special tokens written out in a text
are encoded as themselves.  Defined cases: null, empty and blank texts have no
ids and decode to an empty text; repeated ids are encoded separately; only the
id and text columns are read.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
import uuid
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm.lexicon import Lexicon, compile_lexicon
from revscope.sources.tables import run_dir

CACHED_WORDS = 300_000
WORD_END = "</w>"
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    symbol = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [symbol[b] for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """Merge ranks by id pair, the ids of single bytes, and every token's text."""

    merges: dict[tuple[int, int], tuple[int, int]]
    inner: list[int | None]
    last: list[int | None]
    tokens: list[str]
    special: dict[str, int]

    @staticmethod
    def load(path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = [""] * (1 + max(*ids.values(), *special.values()))
        for token, i in (ids | special).items():
            tokens[i] = token
        merges = {
            (ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(spec["model"]["merges"])
        }
        symbols = byte_symbols()
        return Vocabulary(
            merges, [ids.get(s) for s in symbols], [ids.get(s + WORD_END) for s in symbols], tokens, special
        )

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word, by applying the lowest-ranked merge, leftmost first, until none is left."""
        ids = [self.inner[b] for b in word[:-1]] + [self.last[word[-1]]]
        ids = [i for i in ids if i is not None]
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        found = self.merges.get
        queue = [(*m, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (m := found((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            rank, new, i, one, two = heapq.heappop(queue)
            j = after[i]
            if j >= len(ids) or ids[i] != one or ids[j] != two:
                continue
            ids[i], ids[j] = new, -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
                if m := found((new, ids[after[i]])):
                    heapq.heappush(queue, (*m, i, new, ids[after[i]]))
            if before[i] >= 0 and (m := found((ids[before[i]], new))):
                heapq.heappush(queue, (*m, before[i], ids[before[i]], new))
        return [i for i in ids if i >= 0]

    def frequent_words(self) -> Iterator[tuple[bytes, list[int]]]:
        """Every whole word of the vocabulary with its ids."""
        byte_of = {s: b for b, s in enumerate(byte_symbols())}
        for token in self.tokens:
            if token.endswith(WORD_END) and len(token) > len(WORD_END) and token not in self.special:
                word = bytes(byte_of[c] for c in token[: -len(WORD_END)])
                yield word, self.merge(word)


class _Encoder(dict):
    """Packed ids by word: remembered, else from the lexicon, else merged."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon) -> None:
        super().__init__()
        self.vocabulary, self.lexicon = vocabulary, lexicon
        special = "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self.split = regex.compile(f"({special})") if special else None

    def __missing__(self, word: str) -> bytes:
        raw = word.encode("utf-8", "replace")
        packed = self.lexicon.ids(raw)
        if packed is None:
            packed = array("I", self.vocabulary.merge(raw)).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = packed
        return packed

    def plain(self, text: str) -> bytes:
        # Each capital sigma is lower-cased alone, whatever follows it.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.__getitem__, PIECE.findall(text)))

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.split is None or not any(s in text for s in self.vocabulary.special):
            return self.plain(text)
        special = self.vocabulary.special
        return b"".join(
            array("I", [special[part]]).tobytes() if part in special else self.plain(part)
            for part in self.split.split(text)
        )


def _ship(spark: SparkSession, content: bytes) -> str:
    """Put a file into the shared folder and have Spark bring it to every executor."""
    name = f"lexicon-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{run_dir(spark, 'bpe')}/{name}")
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = system.create(path)
    stream.write(bytearray(content))
    stream.close()
    spark.sparkContext.addFile(system.makeQualified(path).toString())
    return name


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id`` and packed token ``ids`` of every document."""
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    name = _ship(spark, compile_lexicon(vocabulary.frequent_words()))
    shared = spark.sparkContext.broadcast(vocabulary)
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(shared.value, Lexicon(SparkFiles.get(name)))
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                ids = [encoder.encode(t.as_py()) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["id", "ids"])

    return source.mapInArrow(run, f"id {kind}, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``id``, ``ids`` and the decoded ``text``: token texts joined by single spaces."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    kind = encoded.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [" ".join(map(token, memoryview(i.as_py()).cast("I"))) for i in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])

    return encoded.select("id", "ids").mapInArrow(run, f"id {kind}, ids binary, text string")
