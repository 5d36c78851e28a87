"""Language identification by words first, then shorter and shorter character runs.

A known word scores by its log frequency in each language.  An unseen word backs
off to its longest character runs that training knows: five characters, else
four, down to one.  A document's score adds the evidence of all its words; the
reported probability is averaged over its square-root word count, so that long
texts do not all read as certain.

Word counts come from a bounded sample (``per_language`` labelled texts of each
language), of which every word and run that occurs twice is kept, however many
languages there are.  A word is a letter with the letters and combining marks after
it.  Whole texts are predicted.  Defined cases: a text that is null or has
no letter is ``und`` with score 0; ties go to the alphabetically first language;
texts without a language do not train; without any training text all is ``und``;
repeated ids are predicted separately; only the columns named are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.sampling import stratified_sample
from revscope.sources.tables import run_dir, stage

PER_LANGUAGE = 1000
LONGEST_RUN = 5
CACHED_WORDS = 300_000
UNKNOWN = "und"
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"
WORD = regex.compile(WORD_PATTERN)


@dataclass(frozen=True)
class FrequencyTable:
    """Smoothed log-frequencies per language; an entry stores only the languages that have it."""

    place: dict[str, int]
    start: np.ndarray
    language: np.ndarray
    value: np.ndarray
    unseen: np.ndarray

    @classmethod
    def of_counts(cls, entries: pa.Array, language: np.ndarray, n: np.ndarray, n_languages: int) -> FrequencyTable:
        """The table of all entries counted more than once, from one count per entry and language."""
        coded = entries.dictionary_encode()
        codes = coded.indices.to_numpy()
        repeated = np.bincount(codes, n, len(coded.dictionary)) > 1
        rows = np.nonzero(repeated[codes])[0]
        rows = rows[np.argsort(codes[rows], kind="stable")]
        _, start = np.unique(codes[rows], return_index=True)
        totals = np.bincount(language[rows], n[rows], n_languages) + 0.5 * (len(start) + 1)
        names = coded.dictionary.filter(pa.array(repeated)).to_pylist()
        value = np.log((n[rows] + 0.5) / totals[language[rows]])
        return cls(
            {name: i for i, name in enumerate(names)}, np.append(start, len(rows)), language[rows], value,
            np.log(0.5 / totals),
        )

    def get(self, entry: str) -> np.ndarray | None:
        """Log-frequency of the entry in every language, if the table has it."""
        i = self.place.get(entry)
        if i is None:
            return None
        row, own = self.unseen.copy(), slice(self.start[i], self.start[i + 1])
        row[self.language[own]] = self.value[own]
        return row


@dataclass(frozen=True)
class LanguageModel:
    """Log-frequencies, with languages numbered as in ``languages``, of words and of runs by length."""

    languages: list[str]
    words: FrequencyTable
    runs: dict[int, FrequencyTable]


def _runs(word: str, length: int) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + length] for i in range(len(padded) - length + 1)]


def _run_counts(words: DataFrame, length: int) -> DataFrame:
    """How often each language has each run of ``length`` characters, word edges included."""
    padded = F.concat(F.lit(" "), "entry", F.lit(" "))
    last = F.char_length(padded) - length + 1
    runs = F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(padded, i, F.lit(length)))
    found = words.filter(last >= 1).select("lang", "n", F.explode(runs).alias("entry"))
    return found.groupBy("lang", "entry").agg(F.sum("n").alias("n")).withColumn("length", F.lit(length))


def fit_language_model(
    texts: DataFrame, lang_col: str, key_col: str, text_col: str = "text", per_language: int = PER_LANGUAGE
) -> LanguageModel:
    """Count the words of a bounded sample of labelled texts, per language."""
    usable = texts.select(
        F.col(lang_col).alias("lang"), F.col(key_col).alias("key"), F.col(text_col).alias("text")
    ).dropna()
    found = F.regexp_extract_all(F.lower("text"), F.lit(f"({WORD_PATTERN})"))
    words = stratified_sample(usable, "lang", "key", per_language).select("lang", F.explode(found).alias("entry"))
    words = words.groupBy("lang", "entry").agg(F.count("*").alias("n")).withColumn("length", F.lit(0))
    words = stage(words, run_dir(texts.sparkSession, "language-words"))
    counts = words
    for length in range(1, LONGEST_RUN + 1):
        counts = counts.unionByName(_run_counts(words, length))
    counted = counts.toArrow().combine_chunks()
    languages = sorted(counted["lang"].unique().to_pylist())
    number = {lang: i for i, lang in enumerate(languages)}
    tables = []
    for length in range(LONGEST_RUN + 1):
        part = counted.filter(pa.array(counted["length"].to_numpy() == length, pa.bool_())).combine_chunks()
        language = np.array([number[lang] for lang in part["lang"].to_pylist()], dtype=np.int64)
        entries = pa.array(part["entry"].to_pylist(), pa.string())
        tables.append(FrequencyTable.of_counts(entries, language, part["n"].to_numpy(), len(languages)))
    return LanguageModel(languages, tables[0], dict(enumerate(tables[1:], 1)))


class _WordEvidence(dict):
    """Log-evidence of a word for each language, computed once per distinct word."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__()
        self.model = model
        self.rows: list[np.ndarray] = []
        self._table = np.empty((0, len(model.languages)))

    def __missing__(self, word: str) -> int:
        low = word.lower()
        evidence = self.model.words.get(low)
        for length in range(LONGEST_RUN, 0, -1):
            if evidence is not None:
                break
            known = [row for r in _runs(low, length) if (row := self.model.runs[length].get(r)) is not None]
            if known:
                evidence = sum(known) / len(known)
        if evidence is None:
            evidence = np.zeros(len(self.model.languages))
        self.rows.append(evidence)
        self[word] = len(self)
        return self[word]

    def table(self) -> np.ndarray:
        """Evidence of all words so far; only those new since the last call are copied."""
        start = len(self) - len(self.rows)
        if len(self) > len(self._table):
            grown = np.empty((2 * len(self), len(self.model.languages)))
            grown[:start] = self._table[:start]
            self._table = grown
        if self.rows:
            self._table[start : len(self)] = self.rows
            self.rows.clear()
        return self._table


def predict(model: LanguageModel, texts: list[str | None], known: _WordEvidence | None = None):
    """Language and probability of each text."""
    known = _WordEvidence(model) if known is None else known
    if len(known) >= CACHED_WORDS:
        known.clear()
    places = [[known[w] for w in WORD.findall(t or "")] for t in texts]
    table = known.table()
    langs, scores = [], []
    for words in places:
        if not words or not model.languages:
            langs.append(UNKNOWN)
            scores.append(0.0)
            continue
        total = table[words].sum(axis=0)
        best = int(total.argmax())
        langs.append(model.languages[best])
        scores.append(float(1 / np.exp((total - total[best]) / math.sqrt(len(words))).sum()))
    return langs, scores


def predict_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``lang_pred`` and ``score`` (0 to 1) for every document."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordEvidence(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                langs, scores = predict(shared.value, part.column(1).to_pylist(), known)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                    ["id", "lang_pred", "score"],
                )

    return source.mapInArrow(run, f"id {kind}, lang_pred string, score double")
