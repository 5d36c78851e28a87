"""Toxic spans tagged by a linear-chain conditional random field.

Training texts carry one label each, so token labels come first: a word, or a
word beginning, is taken as toxic when it occurs in many different contexts of
toxic texts and practically never in clean ones.  Counting contexts instead of
occurrences keeps a passage that is copied many times from looking toxic.  The
field learns emissions from word shape features and a transition matrix from
those labels by gradient ascent on the exact likelihood.  Scoring runs the
forward-backward recursion over every token; tokens whose marginal passes one
half are offending, and the document score is the chance that any of them is
toxic (the largest marginal if there are none).

The model is fitted on a bounded sample (``per_class`` texts of each label, none
longer than ``max_chars``); whole texts are scored.  Defined cases: null, empty
and wordless texts score like a text with no toxic word (0); rows with a null
label or text do not train; without a toxic and a clean training text nothing is
toxic; repeated ids are scored separately; other columns are not read.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.sampling import stratified_sample
from revscope.sources.tables import run_dir, stage

PER_CLASS = 1200
MAX_CHARS = 3000
THRESHOLD = 0.7
OFFENDING = 0.5
LEAST_WEIGHT = 0.02
CACHED_WORDS = 300_000
WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicTagger:
    """Weights of the field: emission log-odds by word or word beginning, and transitions."""

    weights: dict[str, float]
    bias: float
    transition: np.ndarray


def _patterns(word: str) -> list[str]:
    word = word.lower()
    return [word, *(word[:n] + "*" for n in (3, 4, 5, 6) if len(word) > n)]


def toxic_patterns(
    toxic: list[list[str]], clean: list[list[str]], least_gain: float = 15.0
) -> set[str]:
    """Words and word beginnings (``abc*``) that mark toxic texts, by distinct contexts.

    A pattern needs evidence that chance does not explain, and at least a
    twentieth of the contexts of the most frequent one: rarer ones come from
    families of near copies.
    """
    seen: tuple[dict, dict] = (defaultdict(set), defaultdict(set))
    total = [1, 1]
    for side, texts in enumerate((clean, toxic)):
        for words in texts:
            total[side] += len(words)
            for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                context = hash((before, after))
                for pattern in _patterns(word):
                    seen[side][pattern].add(context)
    share = total[1] / (total[0] + total[1])
    marks = {
        pattern: len(contexts)
        for pattern, contexts in seen[1].items()
        if len(seen[0].get(pattern, ())) * 50 <= len(contexts)
    }
    least = max(-least_gain / (2 * math.log(share)), max(marks.values(), default=0) / 20)
    return {pattern for pattern, contexts in marks.items() if contexts >= least}


def _recursion(odds: np.ndarray, real: np.ndarray, transition: np.ndarray):
    """Scaled forward-backward over a padded batch of texts.

    ``odds`` has the emission log-odds by (text, position), ``real`` marks true
    positions.  Returns marginals of the toxic tag, the expected count of each
    tag pair, and the log-likelihood normaliser.
    """
    texts, steps = odds.shape
    emit = np.ones((steps, 2, texts))
    emit[:, 1] = np.exp(np.clip(odds, -40, 40)).T
    moves = np.exp(transition)
    forward = np.empty((steps, 2, texts))
    scale = np.ones((steps, texts))
    state = emit[0] / emit[0].sum(axis=0)
    scale[0] = emit[0].sum(axis=0)
    forward[0] = state
    on = real.T
    for t in range(1, steps):
        nxt = (moves.T @ state) * emit[t]
        scale[t] = np.where(on[t], nxt.sum(axis=0), 1.0)
        state = np.where(on[t], nxt / scale[t], state)
        forward[t] = state
    pairs = np.zeros((2, 2))
    marginal = np.empty((steps, texts))
    after = np.ones((2, texts))
    for t in range(steps - 1, -1, -1):
        joint = forward[t] * after
        marginal[t] = joint[1] / joint.sum(axis=0)
        if t:
            message = np.where(on[t], emit[t] * after / scale[t], 0.0)
            pairs += moves * (forward[t - 1] @ message.T)
            after = np.where(on[t], moves @ message, after)
    return np.where(on, marginal, 0.0).T, pairs, np.log(scale).sum()


def _batches(lengths: np.ndarray, cells: int = 2_000_000) -> Iterator[np.ndarray]:
    """Indexes of texts grouped by similar length, so padding stays small."""
    order = np.argsort(lengths, kind="stable")
    start = 0
    while start < len(order):
        stop = start + 1
        while (
            stop < len(order)
            and stop - start < 4096
            and (stop - start + 1) * lengths[order[stop]] <= cells
            and lengths[order[stop]] <= 1.3 * lengths[order[start]] + 16
        ):
            stop += 1
        yield order[start:stop]
        start = stop


def fit_tagger(
    toxic: list[str], clean: list[str], rounds: int = 25, penalty: float = 1e-3
) -> ToxicTagger:
    """Fit the field on texts labelled as a whole."""
    texts = [[WORD.findall(t) for t in side] for side in (toxic, clean)]
    texts = [[words for words in side if words] for side in texts]
    transition = np.zeros((2, 2))
    patterns = toxic_patterns(*texts) if all(texts) else set()
    if not patterns:
        return ToxicTagger({}, -12.0, transition)
    place: dict[str, int] = {}
    rows = [[place.setdefault(w, len(place)) for w in words] for side in texts for words in side]
    marked = np.array([any(p in patterns for p in _patterns(w)) for w in place])
    features: dict[str, int] = {}
    own = [[features.setdefault(p, len(features)) for p in _patterns(w)] for w in place]
    word_of = np.repeat(np.arange(len(own)), [len(f) for f in own])
    feature_of = np.concatenate(own)
    lengths = np.array([len(r) for r in rows])
    groups = []
    seen_tags = np.zeros(len(place))
    seen_pairs = np.zeros((2, 2))
    for group in _batches(lengths):
        words = np.zeros((len(group), lengths[group].max()), dtype=np.int64)
        real = np.arange(words.shape[1]) < lengths[group][:, None]
        words[real] = np.concatenate([rows[i] for i in group])
        tags = (marked[words] & real & (group < len(texts[0]))[:, None]).astype(int)
        np.add.at(seen_tags, words[real], tags[real])
        both = real[:, 1:]
        np.add.at(seen_pairs, (tags[:, :-1][both], tags[:, 1:][both]), 1)
        groups.append((words, real))
    weights, bias = np.zeros(len(features)), -4.0
    step = [np.zeros(len(features)), 0.0, np.zeros((2, 2))]
    for _ in range(rounds):
        odds = bias + np.bincount(word_of, weights[feature_of], len(place))
        expected = np.zeros(len(place))
        pairs = np.zeros((2, 2))
        for words, real in groups:
            marginal, moved, _ = _recursion(odds[words], real, transition)
            expected += np.bincount(words[real], marginal[real], len(place))
            pairs += moved
        gap = seen_tags - expected
        ascent = [
            np.bincount(feature_of, gap[word_of], len(features)) - penalty * weights,
            gap.sum(),
            seen_pairs - pairs - penalty * transition,
        ]
        step = [s + g * g for s, g in zip(step, ascent)]
        weights, bias, transition = (
            value + 0.8 * g / np.sqrt(s + 1e-8)
            for value, g, s in zip((weights, bias, transition), ascent, step)
        )
    kept = {p: float(w) for p, w in zip(features, weights) if abs(w) >= LEAST_WEIGHT}
    return ToxicTagger(kept, float(bias), transition)


def fit_on_labels(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    per_class: int = PER_CLASS, max_chars: int = MAX_CHARS,
) -> ToxicTagger:
    """Fit on a bounded sample of labelled texts.

    ``labels`` has the id column and ``label`` (1 is toxic, 0 clean).  The sample is
    drawn from ids and lengths alone; only its own texts are moved.
    """
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    usable = (
        texts.select("key", F.char_length("text").alias("chars"))
        .join(labels.select(F.col(id_col).alias("key"), "label"), "key")
        .filter(F.col("label").isin(0, 1) & F.col("chars").between(1, max_chars))
    )
    chosen = stratified_sample(usable.select("key", "label"), "label", "key", per_class)
    chosen = stage(chosen, run_dir(docs.sparkSession, "toxicity-sample"))
    rows = texts.join(chosen, "key").collect()
    rows.sort(key=lambda r: (str(r["key"]), r["text"]))
    return fit_tagger(
        [r["text"] for r in rows if r["label"] == 1], [r["text"] for r in rows if r["label"] == 0]
    )


class _WordOdds(dict):
    """Emission log-odds by word, computed once per distinct word and kept bounded."""

    def __init__(self, tagger: ToxicTagger):
        super().__init__()
        self.weight_of, self.bias = tagger.weights.get, tagger.bias

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        odds = self.bias + sum(self.weight_of(p, 0.0) for p in _patterns(word))
        self[word] = odds
        return odds


def tag_texts(tagger: ToxicTagger, texts: list[str | None], known: _WordOdds | None = None):
    """Score and offending ``(start, end)`` offsets in code points of each text."""
    known = _WordOdds(tagger) if known is None else known
    odds = [np.array([known[w] for w in WORD.findall(t or "")]) for t in texts]
    lengths = np.array([len(o) for o in odds], dtype=np.int64)
    scores: list[float] = [0.0] * len(texts)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for group in _batches(lengths, 500_000):
        if not lengths[group].max():
            continue
        padded = np.zeros((len(group), lengths[group].max()))
        real = np.arange(padded.shape[1]) < lengths[group][:, None]
        padded[real] = np.concatenate([odds[i] for i in group])
        marginal, _, _ = _recursion(padded, real, tagger.transition)
        for i, own in zip(group, marginal):
            bad = np.nonzero(own >= OFFENDING)[0]
            if len(bad):
                scores[i] = float(1 - np.prod(1 - own[bad]))
                where = [m.span() for m in WORD.finditer(texts[i])]
                spans[i] = [where[k] for k in bad]
            else:
                scores[i] = float(own.max())
    return scores, spans


def score_toxicity(
    docs: DataFrame, tagger: ToxicTagger, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``score`` (0 to 1) and ``spans`` of offending words for every document."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordOdds(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                scores, spans = tag_texts(shared.value, part.column(1).to_pylist(), known)
                offsets = [[{"start": a, "end": b} for a, b in own] for own in spans]
                span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(scores, pa.float64()), pa.array(offsets, pa.list_(span))],
                    ["id", "score", "spans"],
                )

    return source.mapInArrow(run, f"id {kind}, score double, spans array<struct<start:int,end:int>>")


def drop_toxic(
    docs: DataFrame, tagger: ToxicTagger, threshold: float = THRESHOLD,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The documents that score below the threshold, all columns unchanged.

    Every row is judged by its own text, so null and repeated ids make no difference.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordOdds(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                scores, _ = tag_texts(shared.value, part.column(place).to_pylist(), known)
                yield part.filter(pa.array([score < threshold for score in scores], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
