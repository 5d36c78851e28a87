"""Token counts of texts, without encoding the words that are tokens themselves.

Before any text is read, every word of the vocabulary is encoded alone; those that
come out as one token are proven whole.  A piece of text that is such a word counts
as one.  Only other pieces are merged.  No token spans a blank, so each worker splits
texts at blanks and remembers the counts of what stands between them.

Words with characters that Python's Unicode tables do not know are left to the
tokenizers library, which may class them otherwise.

Defined cases: null, empty and blank texts have no tokens; a null text has no bytes;
repeated ids are counted separately; texts of any length are read whole; only the id
and text columns are read.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revscope.llm.bpe import PIECE, Vocabulary

REMEMBERED = 300_000
LONGEST_REMEMBERED = 100
SHORT = 40
NO_MERGE = (1 << 62, 0)


def has_unassigned(text: str) -> bool:
    """True if Python's Unicode tables lack a character of the text."""
    return not text.isascii() and "Cn" in map(unicodedata.category, set(text))


def whole_tokens(vocabulary: Vocabulary) -> set[bytes]:
    """The words that encode as a single token."""
    return {word for word, ids in vocabulary.frequent_words() if len(ids) == 1}


def merged_length(vocabulary: Vocabulary, piece: bytes) -> int:
    """Number of tokens of one piece, by merging the pair of lowest rank until none is left."""
    if len(piece) > SHORT:
        return len(vocabulary.merge(piece))
    ids = [vocabulary.inner[b] for b in piece[:-1]] + [vocabulary.last[piece[-1]]]
    ids = [i for i in ids if i is not None]
    found = vocabulary.merges.get
    ranks = [found(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
    while ranks and (best := min(ranks)) is not NO_MERGE:
        i = ranks.index(best)
        ids[i] = best[1]
        del ids[i + 1], ranks[i]
        if i < len(ranks):
            ranks[i] = found((ids[i], ids[i + 1]), NO_MERGE)
        if i:
            ranks[i - 1] = found((ids[i - 1], ids[i]), NO_MERGE)
    return len(ids)


class TokenCounter(dict):
    """Token counts of words as they stand between blanks, counted when first seen."""

    def __init__(self, vocabulary: Vocabulary, whole: set[bytes], definition: str) -> None:
        super().__init__()
        self.vocabulary, self.whole, self.definition = vocabulary, whole, definition
        special = "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self.special = regex.compile(f"({special})") if special else None
        self.library: Tokenizer | None = None

    def __missing__(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace")
        if has_unassigned(text):
            count = self.by_library(text)
        elif self.special is None or not self.special.search(text):
            count = self.plain(text)
        else:
            parts = self.special.split(text)
            count = len(parts) // 2 + sum(map(self.plain, parts[::2]))
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count

    def by_library(self, text: str) -> int:
        if self.library is None:
            self.library = Tokenizer.from_str(self.definition)
            self.library.no_truncation()
            self.library.no_padding()
        return len(self.library.encode(text, add_special_tokens=False).ids)

    def plain(self, text: str) -> int:
        if not text.isascii():
            # Each capital sigma is lower-cased alone, whatever follows it.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        count = 0
        for piece in PIECE.findall(text.lower()):
            piece = piece.encode()
            count += 1 if piece in self.whole else merged_length(self.vocabulary, piece)
        return count

    def count(self, text: bytes | None) -> int:
        return sum(map(self.__getitem__, text.split())) if text else 0


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text under a word-end vocabulary."""
    context = docs.sparkSession.sparkContext
    vocabulary = Vocabulary.load(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = context.broadcast((vocabulary, whole_tokens(vocabulary), file.read()))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for batch in batches:
            ids, texts = batch.columns
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            n_tokens = pa.array((counter.count(t.as_py()) for t in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([ids, n_bytes, n_tokens], ["id", "n_bytes", "n_tokens"])

    return source.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
