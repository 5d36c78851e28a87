"""Token counts, periodic runs and the filter audit on small invented rows.

The rows include null, empty, blank and very long texts, repeated ids and rows,
missing ids, and columns whose names the operators use themselves.
"""

import os
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revscope.llm import filter_audit, periodic_runs, token_counts

TEXTS = [
    "The end of the END, isn't it?", "Élan vital, élan", "", None, " \t\n ", "one", "word " * 30_000,
    "unseen zyxwvut-qqq ΟΔΟΣ İstanbul 2024", "cut <|endoftext|>here<|startoftext|>", "a\x1cb ͸͸ \U0001fae9 日本語の文",
    "buy $5 now " * 9, "BUY NOW " * 60, " ".join(f"w{i}" for i in range(150)), "x" * 5000, "one",
]
ROWS = [(i, t, "x", 1, 2, ["de", "en", None][i % 3]) for i, t in enumerate(TEXTS)]
COLUMNS = "doc_id long, text string, id string, key int, part int, lang string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS + [ROWS[5], (None, "one", "y", 1, 2, "de"), (3, "one", "y", 1, 2, "")], COLUMNS)


def test_token_counts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    size = lambda text: (len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids))
    want = [(r.doc_id, *size(r.text)) for r in docs.collect()]
    assert sorted(map(tuple, token_counts.count_tokens(docs, path).collect()), key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def every_run(words):
    """All runs by trying every lag at every place."""
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - lag:
            end = i
            while end < len(words) - lag and words[end] == words[end + lag]:
                end += 1
            if end + lag - i >= max(24, 3 * lag):
                found.setdefault((i, end + lag - i), lag)
            i = end + 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


def test_runs_match_trying_every_lag():
    draw = random.Random(3)
    for _ in range(300):
        words = []
        while len(words) < draw.choice([30, 120, 400]):
            unit = [draw.randrange(draw.choice([1, 2, 5, 60])) for _ in range(draw.choice([1, 2, 8, 9, 13, 30, 60]))]
            words += (unit * draw.choice([1, 3, 5]))[: draw.randrange(1, 6 * len(unit))]
        found = periodic_runs.find_runs(np.array(words), len(words))
        by_period = sorted(every_run(words), key=lambda r: (r[0], r[2]))
        assert [tuple(r) for r in found.tolist()] == by_period


def test_collapsed_texts_keep_one_period(docs):
    for row, found in zip(docs.collect(), periodic_runs.collapse_runs(docs).collect()):
        words = (row.text or "").encode().split()
        if len(words) < 1000:
            runs = every_run(words)
            gone = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert sorted(map(tuple, found.runs)) == runs
            assert found.text.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
    by_id = {r.id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert by_id[6].text == "word" and tuple(by_id[6].runs[0]) == (0, 30_000, 1)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_filter_audit_matches_reference_sql(spark, docs):
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, 15, 2)] + [(1, None, 1)],
                                   "doc_id long, quality int, toxic int")
    con = duckdb.connect()
    for name, table in (("documents", docs), ("labels", labels)):
        con.register(name, table.toArrow())
    audited = filter_audit.audit_orders(filter_audit.failure_counts(docs, labels))
    want = con.execute(filter_audit.FILTER_AUDIT_SQL).fetchall()
    assert sorted(map(tuple, audited.collect())) == sorted(want)
    assert audited.filter("removed < 0 or redundant < 0").count() == 0
    nothing = filter_audit.audit_orders(filter_audit.failure_counts(docs.limit(0), labels))
    assert nothing.count() == 0


def test_only_possible_repeats_are_compared(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("key")).unionByName(
        spark.range(7).select(F.xxhash64("id").alias("key")))
    shared = filter_audit._shared_slots(rows, 20_007)
    assert 7 <= filter_audit._possible_repeats(rows, shared, 20_007).distinct().count() < 200
