"""Stretches of text that repeat one passage over and over, and the text without them.

A run is a longest stretch of words in which words one period apart are identical,
at least three periods and 24 words long; its period is the smallest that fits.  All
runs of a text are found:

* Periods up to 8 words: each lag is scanned directly.
* Longer periods, in bands from ``low + 1`` to ``k``, a half wider each time: every
  position is named by a hash of the next ``k`` words, and the smallest name of every
  window is kept.  Within a run these minima repeat at period distance, and no name
  repeats sooner.  So neighbouring minima of one name give a place and a period, which
  are then extended both ways as far as the words agree.

Words are told apart exactly, stretches of words by 64-bit hashes.  Short texts are
searched together, with a word of its own after each.  The memory needed grows with
the longest single text.

Defined cases: null, empty and blank texts have no runs and stay empty; repeated ids
are searched separately; only the id and text columns are read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 24
LEAST_PERIODS = 3
SCANNED_PERIODS = LEAST_WORDS // LEAST_PERIODS
WORDS_AT_ONCE = 100_000


def _mix(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring stretches from their hashes."""
    mixed = one * np.uint64(0x9E3779B97F4A7C15) + two
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _over_windows(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """The smallest or largest value of every window."""
    span, best = 1, values
    while 2 * span <= width:
        best = pick(best[:-span], best[span:])
        span *= 2
    rest = width - span
    return pick(best[:-rest], best[rest:]) if rest else best


def _window_minima(names: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest name of some window."""
    least = _over_windows(names, width, np.minimum)
    edge = np.zeros(width - 1, names.dtype)
    return np.flatnonzero(_over_windows(np.concatenate([edge, least, edge]), width, np.maximum) == names)


def _agreement(stretches: list[np.ndarray], one: np.ndarray, two: np.ndarray, back: bool) -> np.ndarray:
    """How many words agree from two places on, forwards or backwards; ``one`` is before ``two``."""
    length = np.zeros_like(one)
    for level in range(len(stretches) - 1, -1, -1):
        names, step = stretches[level], 1 << level
        active = np.arange(len(one))
        while len(active):
            ahead = length[active]
            left = one[active] - ahead - step if back else one[active] + ahead
            right = two[active] - ahead - step if back else two[active] + ahead
            inside = left >= 0 if back else right < len(names)
            active, left, right = active[inside], left[inside], right[inside]
            active = active[names[left] == names[right]]
            length[active] += step
    return length


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """``start``, ``length`` and ``period`` of every run in a sequence of word numbers, by start and period.

    ``longest`` bounds the length of a run.
    """
    found = []
    for period in range(1, min(SCANNED_PERIODS, len(words) - 1) + 1):
        same = np.concatenate([[False], words[:-period] == words[period:], [False]])
        starts, ends = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
        found.append((starts, ends + period, np.full(len(starts), period)))

    stretches = [_mix(words.astype(np.uint64), np.uint64(1))]
    while 2 << len(stretches) <= longest:
        step = 1 << (len(stretches) - 1)
        stretches.append(_mix(stretches[-1][:-step], stretches[-1][step:]))
    low = SCANNED_PERIODS
    while low < longest // LEAST_PERIODS:
        high = min(low + low // 2, longest // LEAST_PERIODS)
        level = high.bit_length() - 1
        names, rest = stretches[level], high - (1 << level)
        names = _mix(names[: len(names) - rest], names[rest:])
        # A run has room for two such windows one period apart, whatever its period in this band.
        minima = _window_minima(names, 2 * (low + 1) - high + 1)
        minima = minima[np.argsort(names[minima], kind="stable")]
        one, two = minima[:-1], minima[1:]
        near = (names[one] == names[two]) & (two - one > low) & (two - one <= high)
        one, two = one[near], two[near]
        starts = one - _agreement(stretches, one, two, back=True)
        found.append((starts, two + _agreement(stretches, one, two, back=False), two - one))
        low = high

    starts, ends, periods = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    enough = ends - starts >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
    starts, ends, periods = starts[enough], ends[enough], periods[enough]
    order = np.lexsort((periods, ends, starts))
    starts, ends, periods = starts[order], ends[order], periods[order]
    # Multiples of a period give the same stretch: the smallest comes first.
    new = np.ones(len(starts), bool)
    new[1:] = (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1])
    runs = np.stack([starts, ends - starts, periods], axis=1)[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
    """Runs and shortened texts of a few documents, given as lists of words."""
    number = defaultdict(count().__next__)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.concatenate([[0], np.cumsum(sizes + 1)])
    words = np.empty(first[-1], np.int64)
    for at, text in zip(first, texts):
        words[at : at + len(text)] = np.fromiter(map(number.__getitem__, text), np.int64, len(text))
    words[first[1:] - 1] = -1 - np.arange(len(texts))
    runs = find_runs(words, int(sizes.max(initial=0)))

    extra = np.zeros(len(words) + 1, np.int64)
    np.add.at(extra, runs[:, 0] + runs[:, 2], 1)
    np.add.at(extra, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(extra) == 0
    short = [b" ".join(compress(text, kept[at : at + len(text)].tolist())) for at, text in zip(first, texts)]

    offsets = np.searchsorted(runs[:, 0], first)
    runs[:, 0] -= np.repeat(first[:-1], np.diff(offsets))
    fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), fields)
    return pa.RecordBatch.from_arrays([ids, lists, pa.array(short, pa.binary()).cast(pa.string())], ["id", "runs", "text"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, the ``runs`` of every text and its ``text`` with only the first period of each run.

    Words are separated by blanks, tabs and line breaks, and joined by single blanks.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, held, texts = 0, 0, []
            for row, text in enumerate(batch.column(1), 1):
                texts.append((text.as_py() or b"").split())
                held += len(texts[-1])
                if held >= WORDS_AT_ONCE or row == len(batch):
                    yield _search(batch.column(0).slice(begin, row - begin), texts)
                    begin, held, texts = row, 0, []

    return source.mapInArrow(run, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, text string")
