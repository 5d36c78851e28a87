"""How text filters interact: what each removes, alone and in every order.

Five filters are audited, each named by the letter of ``FILTERS`` or ``REPEATED``.
Four look at one text.  The fifth fails a text that a smaller id has too, and needs
the whole table:

1. A counting Bloom filter: every text uses three slots of one 64-slot word,
   counted per task and then added up.  A text with a slot of its own is unique.
2. Only the other texts are shuffled, to find the smallest id of each exact text.

What follows is additive: documents are counted by part and set of failed filters, at
most 32 sets a part, and the figures of all 120 orders are sums of these counts.

Defined cases: a null text is empty; a null part is the empty string; a document
without an id is never a repeat; each row counts, also under a repeated id, but rows
that share id and text do not make each other repeats; an empty table gives no rows;
other columns are not read.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.llm.text import whole_text
from revscope.sources.tables import run_dir, stage

FILTERS = {
    "A": "fewer than 100 words",
    "B": "fewer than 80 % of the words are distinct",
    "C": "more than 10 % of the characters are capitals A to Z",
    "D": "holds one of # $ % & * |",
}
REPEATED = "E"
SLOTS = 64
SLOTS_PER_TEXT = 3


def failed_filters(text: Column) -> Column:
    """Letters of the filters that a text fails by itself."""
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    fails = {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    return F.concat_ws("", *(F.when(fails[letter], letter) for letter in FILTERS))


def _place(key: Column, n_words: int) -> tuple[Column, list[Column]]:
    """The word of the Bloom filter that a text belongs to, and its distinct slots there."""
    other = F.pmod(F.xxhash64(key), F.lit(SLOTS * SLOTS)).cast("int")
    start, odd_step = other % SLOTS, F.shiftright(other, 6).bitwiseOR(F.lit(1))
    slots = [(start + i * odd_step) % SLOTS for i in range(SLOTS_PER_TEXT)]
    return F.pmod(key, F.lit(n_words)), slots


def _shared_slots(keys: DataFrame, n_words: int) -> DataFrame:
    """``word`` and ``bits``: the slots that more than one text uses, where there are enough for a repeat."""
    word, slots = _place(F.col("key"), n_words)
    counts = keys.select(word.alias("word"), F.explode(F.array(*slots)).alias("slot")).groupBy("word", "slot").count()
    bit = F.expr("shiftleft(1L, slot)")
    shared = counts.filter("count > 1").groupBy("word").agg(F.bit_or(bit).alias("bits"))
    return shared.filter(F.bit_count("bits") >= SLOTS_PER_TEXT)


def _possible_repeats(rows: DataFrame, shared: DataFrame, n_words: int) -> DataFrame:
    """Rows whose ``key`` has no slot of its own."""
    word, slots = _place(rows["key"], n_words)
    free = [F.getbit(shared["bits"], slot) == 0 for slot in slots]
    return rows.join(shared, (word == shared["word"]) & ~(free[0] | free[1] | free[2]), "left_semi")


def failure_counts(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """Documents by ``part`` and ``fails`` (letters of the failed filters): all, rated good, and toxic."""
    spark = docs.sparkSession
    text = whole_text(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
        failed_filters(text).alias("fails"), F.xxhash64(text).alias("key"),
    )
    rows = stage(rows, run_dir(spark, "filter-failures"))
    n_words = max(1, rows.count())
    shared = stage(_shared_slots(rows, n_words), run_dir(spark, "shared-slots"))
    first = _possible_repeats(texts, shared, n_words).groupBy("text", "key").agg(F.min("id").alias("id"))
    first = first.select("id", "key")
    possible = _possible_repeats(rows.filter("id is not null"), shared, n_words)
    repeats = possible.join(first, ["id", "key"], "left_anti").select("id", "part", "fails")

    # A repeat leaves the count of its other failures and joins the count with one more.
    changes = rows.select("id", "part", "fails", F.lit(1).alias("n")).unionByName(
        repeats.select("id", "part", F.explode(F.array(
            F.struct("fails", F.lit(-1).alias("n")),
            F.struct(F.concat("fails", F.lit(REPEATED)).alias("fails"), F.lit(1).alias("n")),
        )).alias("change")).select("id", "part", "change.*")
    )
    rated = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    return changes.join(rated, "id", "left").groupBy("part", "fails").agg(
        F.sum("n").alias("documents"),
        F.sum(F.when(F.col("good") == 1, F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
    )


def audit_orders(counts: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, per part, from ``failure_counts``."""
    letters = "".join(FILTERS) + REPEATED
    orders = F.array(*(F.lit("".join(order)) for order in permutations(letters)))
    steps = counts.withColumn("filter_order", F.explode(orders)).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step")
    )
    steps = steps.withColumns({
        "letter": F.expr("substring(filter_order, step, 1)"),
        "gone": F.expr("translate(fails, substring(filter_order, 1, step - 1), '') != fails"),
    }).withColumn("hit", F.contains("fails", "letter"))

    def total(of: str, where: str) -> Column:
        return F.sum(F.when(F.expr(where), F.col(of)).otherwise(0))

    audited = steps.groupBy("part", "filter_order", "step", "letter").agg(
        total("documents", "not gone and not hit").alias("kept"),
        total("documents", "hit and not gone").alias("removed"),
        total("documents", "hit and gone").alias("redundant"),
        total("documents", "fails = letter").alias("unique_fails"),
        total("good", "hit and not gone").alias("good_lost"),
        total("toxic", "hit and not gone").alias("toxic_lost"),
    )
    # 600 rows a part, however many documents there are.
    same_filter = Window.partitionBy("part", "letter")
    return audited.withColumn("shapley", F.sum("removed").over(same_filter)).drop("letter")


# Reference SQL (DuckDB, over ``documents`` and ``labels`` as views) stating the result.
FILTER_AUDIT_SQL = r"""
WITH words AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS txt,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS ws
    FROM documents
),
failed AS (
    SELECT w.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic, {
        'A': len(ws) < 100,
        'B': 100 * len(list_distinct(ws)) < 80 * len(ws),
        'C': 100 * length(regexp_replace(txt, '[^A-Z]', '', 'g')) > 10 * length(txt),
        'D': regexp_matches(txt, '[#$%&*|]'),
        'E': w.doc_id > min(w.doc_id) OVER (PARTITION BY txt)
    } AS f
    FROM words w LEFT JOIN labels l ON l.doc_id = w.doc_id
),
marked AS (
    SELECT part, good, toxic, concat(CASE WHEN f.A THEN 'A' END, CASE WHEN f.B THEN 'B' END,
        CASE WHEN f.C THEN 'C' END, CASE WHEN f.D THEN 'D' END, CASE WHEN f.E THEN 'E' END) AS fails
    FROM failed
),
letter AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS c),
orders AS (
    SELECT a.c || b.c || c.c || d.c || e.c AS filter_order
    FROM letter a, letter b, letter c, letter d, letter e
    WHERE len(list_distinct([a.c, b.c, c.c, d.c, e.c])) = 5
),
steps AS (SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM orders),
placed AS (
    SELECT part, filter_order, step, good, toxic, fails, filter_order[step] AS c,
        contains(fails, filter_order[step]) AS hit,
        translate(fails, filter_order[1:step - 1], '') <> fails AS gone
    FROM marked, steps
),
sums AS (
    SELECT part, filter_order, step, c,
        count(*) FILTER (NOT gone AND NOT hit) AS kept,
        count(*) FILTER (hit AND NOT gone) AS removed,
        count(*) FILTER (hit AND gone) AS redundant,
        count(*) FILTER (fails = c) AS unique_fails,
        count(*) FILTER (hit AND NOT gone AND good) AS good_lost,
        count(*) FILTER (hit AND NOT gone AND toxic) AS toxic_lost
    FROM placed GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    CAST(sum(removed) OVER (PARTITION BY part, c) AS BIGINT) AS shapley
FROM sums"""
