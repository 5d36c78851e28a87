"""Text tokens and the word-weight sentiment scorer, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from revscope.functions.columns import NEGATIVE, POSITIVE, UNKNOWN, col

# A token is a maximal run of letters (any script), ASCII digits and the ASCII
# apostrophe, taken from the lower-cased text.
TOKEN_PATTERN = r"[\p{L}0-9']+"

# Up to this many terms are inlined into the plan as literal lists, which are shipped with
# each task and looked up by hash.  Planning slows with the length of these lists, so the
# terms of a larger lexicon are joined by word.
INLINE_TERMS = 2_000


def tokens(text: str | Column = "reviewText") -> Column:
    """Lower-case word tokens in text order; null text gives null."""
    return F.regexp_extract_all(F.lower(col(text)), F.lit(TOKEN_PATTERN), 0)


def split_words(text: str | Column) -> Column:
    """Words split on the single space character, empty words kept."""
    return F.split(col(text), " ", -1)


def label_for_score(score: str | Column) -> Column:
    """``Unknown`` for a null score, ``negative`` below zero, else ``positive``."""
    s = col(score)
    return F.when(s.isNull(), F.lit(UNKNOWN)).when(s < 0, F.lit(NEGATIVE)).otherwise(F.lit(POSITIVE))


class LexiconScorer:
    """Rule-based scorer: sum of term weights, flipped after a negator.

    Each token equal to a lexicon term scores the term's weight, other tokens
    score 0, and a token right after a negator term scores the opposite.  Text
    with no tokens has a null score and the label ``Unknown``; otherwise a
    score below zero is ``negative`` and anything else ``positive``.
    """

    def __init__(self, lexicon: DataFrame):
        self.lexicon = lexicon.select("term", "weight", "is_negator")
        self._terms: list[Row] | None = None

    def _first_terms(self) -> list[Row]:
        """The terms, read once; of a larger lexicon only one more than can be inlined."""
        if self._terms is None:
            self._terms = self.lexicon.where(F.col("term").isNotNull()).limit(INLINE_TERMS + 1).collect()
        return self._terms

    def score_tokens(self, toks: Column) -> Column:
        """Score of a token-array column.

        All weights are summed, then those of negated terms are taken off twice.  Only
        tokens that are terms get as far as a sum.
        """
        by_weight: dict[int, list[str]] = {}
        for row in self._first_terms():
            if row["weight"]:
                by_weight.setdefault(int(row["weight"]), []).append(row["term"])
        negators = [row["term"] for row in self._first_terms() if row["is_negator"]]
        weighted = [t for ts in by_weight.values() for t in ts]

        def weight(t: Column) -> Column:
            w = F.lit(0)
            for value, ts in sorted(by_weight.items()):
                w = F.when(t.isin(*ts), F.lit(value)).otherwise(w)
            return w

        def total(terms: Column) -> Column:
            return F.aggregate(terms, F.lit(0), lambda acc, t: acc + weight(t))

        def is_negated(t: Column, i: Column) -> Column:
            return t.isin(*weighted) & F.coalesce(F.get(toks, i - 1).isin(*negators), F.lit(False))

        score = total(F.filter(toks, lambda t: t.isin(*weighted))) if weighted else F.lit(0)
        if weighted and negators:
            score = score - 2 * total(F.filter(toks, is_negated))
        return F.when(F.size(toks) > 0, score).cast("int")

    def text_scores(self, texts: DataFrame) -> DataFrame:
        """``scored_text`` and ``joined_score`` of each distinct text with tokens, with the lexicon joined by word.

        Only words and digests of texts move to the lexicon; words that are no terms end there.
        """
        lexicon = self.lexicon.where(F.col("term").isNotNull()).groupBy("term").agg(
            F.max(F.when(F.col("weight") != 0, F.col("weight").cast("int"))).alias("weight"),
            F.max("is_negator").alias("is_negator"),
        )
        weights = lexicon.where(F.col("weight").isNotNull()).select(F.col("term").alias("word"), "weight")
        negators = lexicon.where("is_negator").select(F.col("term").alias("before"), F.lit(-1).alias("sign"))
        texts = texts.toDF("scored_text").distinct().withColumn("words", tokens("scored_text")).where(F.size("words") > 0)
        key = F.sha2("scored_text", 256).alias("text_key")
        words = texts.select(key, "words", F.posexplode("words").alias("place", "word")).select(
            "text_key", "word", F.get("words", F.col("place") - 1).alias("before")
        )
        counted = words.join(weights, "word").groupBy("text_key", "before").agg(F.sum("weight").alias("weight"))
        signed = F.col("weight") * F.coalesce("sign", F.lit(1))
        scores = counted.join(negators, "before", "left").groupBy("text_key").agg(F.sum(signed).alias("sum"))
        return texts.select("scored_text", key).join(scores, "text_key", "left").select(
            "scored_text", F.coalesce("sum", F.lit(0)).cast("int").alias("joined_score")
        )

    def add_score(self, df: DataFrame, text: str = "reviewText", score_col: str = "score",
                  label_col: str = "predicted_sentiment") -> DataFrame:
        """Append the score and label of ``text`` to every row of ``df``."""
        if len(self._first_terms()) > INLINE_TERMS:
            scores = self.text_scores(df.select(text))
            joined = df.join(scores, df[text] == scores["scored_text"], "left").drop("scored_text")
            scored = joined.withColumnRenamed("joined_score", score_col)
        else:
            with_tokens = df.withColumn("_tokens", tokens(text))
            scored = with_tokens.withColumn(score_col, self.score_tokens(F.col("_tokens"))).drop("_tokens")
        return scored.withColumn(label_col, label_for_score(score_col))
