"""Searching many patterns at once through a stored index of three-letter sequences.

The index says which texts hold which sequence of three characters, 64 texts to a
number.  A regular expression is reduced to the sequences that every match must
contain.  Texts that lack one of them are never matched against the pattern.  A
pattern without such a sequence is matched against every text, so no match is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.operators.cleaning import CLEAN_REVIEWS_CTE
from revscope.operators.explore import contains_pattern
from revscope.sources.tables import sent_if_few, stage

SEQUENCE = 3
TEXTS_PER_WORD = 64

# Characters that a case-insensitive search takes for s, k and i.
SPECIAL_CASES = {"ſ": "s", "K": "k", "İ": "i", "ı": "i"}

ZERO_WIDTH_OR_CLASS = set("bBdDwWsSAzZGhHvVRtnrfae")


def folded(text: Column) -> Column:
    """Text with the case of indexed characters removed."""
    special = F.translate(text, "".join(SPECIAL_CASES), "".join(SPECIAL_CASES.values()))
    return F.lower(special)


def _indexed(char: str) -> bool:
    """True if ``folded`` maps all that a search takes for this character to its lower case."""
    return char.isascii() or "à" <= char <= "þ" or char.lower() == char.upper()


def required_texts(pattern: str) -> list[str]:
    """Pieces of text, in lower case, that every match of a regular expression contains.

    Only plain characters outside groups, choices and repeats count.  Anything else
    ends a piece, and syntax that could change the meaning of plain characters gives none.
    """
    pieces, piece, depth, i = [], "", 0, 0

    def end() -> str:
        if depth == 0:
            pieces.append(piece)
        return ""

    while i < len(pattern):
        char, following = pattern[i], pattern[i + 1 : i + 2]
        i += 1
        if char == "\\":
            i += 1
            if not following or (following.isalnum() and following not in ZERO_WIDTH_OR_CLASS):
                return []
            if following.isalnum():
                piece = end()
                continue
            char = following
        elif char == "[":
            piece = end()
            if following == "]" or pattern[i : i + 2] == "^]":
                return []
            nested = 1
            while nested and i < len(pattern):
                nested += {"[": 1, "]": -1}.get(pattern[i], 0)
                i += 2 if pattern[i] == "\\" else 1
            continue
        elif char == "(":
            if following == "?" and pattern[i + 1 : i + 2] not in (":", "=", "!", "<", ">"):
                return []
            piece = end()
            depth += 1
            continue
        elif char == ")":
            depth -= 1
            piece = ""
            continue
        elif char == "|":
            if depth == 0:
                return []
            continue
        elif char in "*?{":
            piece = piece[:-1]
            piece = end()
            if char == "{":
                i = pattern.find("}", i) + 1 or len(pattern)
            continue
        elif char in "+.^$":
            piece = end()
            continue
        if depth == 0 and _indexed(char):
            piece += char.lower()
        else:
            piece = end()
    end()
    return [p for p in pieces if p]


def required_sequences(pattern: str) -> list[str]:
    """Three-character sequences that every match of a regular expression contains."""
    return sorted({p[i : i + SEQUENCE] for p in required_texts(pattern) for i in range(len(p) - SEQUENCE + 1)})


def _word_and_bit() -> tuple[Column, Column]:
    return F.floor(F.col("text_no") / TEXTS_PER_WORD), (F.col("text_no") % TEXTS_PER_WORD).cast("int")


def build_text_index(texts: DataFrame, root: str, text: str = "reviewText") -> None:
    """Store ``texts`` and their index under the new folder ``root``."""
    texts = stage(texts.where(F.col(text).isNotNull()).withColumn("text_no", F.monotonically_increasing_id()), f"{root}/texts")
    sequences = F.regexp_extract_all(folded(F.col(text)), F.lit(f"(?s)(?=({'.' * SEQUENCE}))"), 1)
    word, bit = _word_and_bit()
    found = texts.select(word.alias("word"), bit.alias("bit"), F.explode(F.array_distinct(sequences)).alias("sequence"))
    index = found.groupBy("sequence", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    # In order of the sequences within each file, so that a search skips the pages without its own.
    index = index.sortWithinPartitions("sequence", "word")
    index.write.mode("errorifexists").parquet(f"{root}/index")


def _candidates(spark: SparkSession, root: str, needed: dict[int, list[str]]) -> DataFrame:
    """Per pattern number and word of the index: the texts that hold all needed sequences."""
    rows = [(number, s, len(of)) for number, of in needed.items() for s in of]
    wanted = spark.createDataFrame(rows, "number int, sequence string, needed int")
    index = spark.read.parquet(f"{root}/index").where(F.col("sequence").isin(sorted({r[1] for r in rows})))
    found = index.join(F.broadcast(wanted), "sequence").groupBy("number", "needed", "word").agg(
        F.bit_and("bits").alias("bits"), F.count("*").alias("held")
    )
    return found.where("held = needed and bits != 0").select("number", "word", "bits")


def _needed(patterns: list[str]) -> dict[int, list[str]]:
    return {number: of for number, p in enumerate(patterns) if (of := required_sequences(p))}


def search_patterns(spark: SparkSession, root: str, patterns: list[str], text: str = "reviewText") -> DataFrame:
    """One row per pattern and stored text with a match anywhere, ignoring case; all columns of the text."""
    patterns = list(dict.fromkeys(patterns))
    needed = _needed(patterns)
    entry = F.struct("number", "bits")
    candidates = _candidates(spark, root, needed).groupBy("word").agg(
        F.map_from_entries(F.collect_list(entry)).alias("candidates")
    )
    word, bit = _word_and_bit()
    texts = spark.read.parquet(f"{root}/texts")
    # The candidates take about 3 bytes a text, so the texts stay in place.
    candidates = sent_if_few(candidates, texts.count() // TEXTS_PER_WORD)
    texts = texts.withColumn("word", word).join(candidates, "word", "inner" if len(needed) == len(patterns) else "left")

    def match(number: int, pattern: str) -> Column:
        matches = contains_pattern(text, pattern)
        if number in needed:
            held = F.getbit(F.try_element_at("candidates", F.lit(number)), bit) == 1
            matches = F.coalesce(held, F.lit(False)) & matches
        return F.when(matches, F.lit(pattern))

    found = F.array_compact(F.array(*(match(number, p) for number, p in enumerate(patterns))))
    return texts.select(F.explode(found).alias("pattern"), "*").drop("word", "candidates", "text_no")


def texts_read(spark: SparkSession, root: str, patterns: list[str]) -> DataFrame:
    """How many of the stored texts a search matches against each pattern."""
    patterns = list(dict.fromkeys(patterns))
    needed = _needed(patterns)
    total = spark.read.parquet(f"{root}/texts").agg(F.count("*").alias("n_texts"))
    counts = _candidates(spark, root, needed).groupBy("number").agg(F.sum(F.bit_count("bits")).alias("read"))
    rows = [(number, p, number in needed) for number, p in enumerate(patterns)]
    listed = spark.createDataFrame(rows, "number int, pattern string, helped boolean").join(counts, "number", "left")
    read = F.when(F.col("helped"), F.coalesce("read", F.lit(0))).otherwise(F.col("n_texts"))
    return listed.join(F.broadcast(total)).select("pattern", read.alias("texts_read"), "n_texts")


# Saved searches of the review team, and reference SQL (DuckDB) for their matches.
SAVED_PATTERNS = [
    "hdmi", "not good", "very poor", "cord-free", "wasn't", "edit:", "&quot;", "naïve", "tv", "é", '12"', "refund",
    "日本", "love (it|this)", "(great|good) sound", "never.*again", "ca(ble|mera) is", "b.d", "^not", "gr..t",
]

SAVED_PATTERNS_SQL = "WITH" + CLEAN_REVIEWS_CTE + f""",
patterns AS (SELECT unnest([{', '.join("'" + p.replace("'", "''") + "'" for p in SAVED_PATTERNS)}]) AS pattern)
SELECT pattern, review_id, asin FROM patterns, clean_reviews
WHERE regexp_matches(reviewText, replace(pattern, '.', '[^\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]'), 'i')"""
