"""Mix sources, languages and topics to target token shares by raking.

Tokens are summed per cell (source, language, topic) in one pass.  Iterative
proportional fitting then scales the cells until every marginal meets its
target, and a document stays with a probability proportional to its cell's
weight.  The choice is a hash of the id: a retried task or a rerun picks the same
documents.

Target shares are given per value, or default to tempered shares (observed share to a
power below 1, which lifts small values).  Cells that do not exist cannot be filled, so
contradictory targets end after ``max_rounds`` at the closest mix reached;
``mix_report`` sets the reached shares beside the targets.

No document can stay more than once.  The heaviest cells, as long as they make up
at most ``SPARE_SHARE`` of the raked mix, therefore stay whole instead of thinning
out all others; the expected token mix is the raked one up to that share.  So a few
stray documents, which tempering lifts most, do not cost many others.

Defined cases: null source, language or topic is a value like any other, named
``NONE``; null and empty texts have no tokens and follow their cell, or weight 1 where a
whole cell has none; documents without an id are drawn one by one; rows that repeat an
id, or a text without an id, share their draw; values without a target keep their weight; an empty table
gives an empty result; other columns are kept and may have any name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.llm.text import whole_text
from revscope.sources.tables import run_dir, stage

DIMENSIONS = ("source", "lang", "topic")
TEMPERING = {"source": 0.7, "lang": 0.7, "topic": 0.9}
MAX_ROUNDS = 25
TOLERANCE = 0.001
SPARE_SHARE = 0.01
NONE = "(none)"


def topic_of(text: Column) -> Column:
    """Topic by what a text carries: terms of use, links, contact details, listings, or prose."""
    text = whole_text(text)
    licence = text.contains("icense") | text.contains("opyright")
    return (
        F.when(licence, "terms")
        .when(text.contains("://"), "links")
        .when(text.contains("@"), "contacts")
        .when(text.contains(" | "), "listings")
        .otherwise("prose")
    )


def tempered_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares of one dimension, in sum 1: observed token shares to a power."""
    seen = cells.groupBy(F.col(dimension).alias("value")).agg(F.sum("tokens").cast("double").alias("tokens"))
    lifted = seen.select("value", F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(power))).otherwise(0.0).alias("lifted"))
    total = lifted.agg(F.sum("lifted").alias("all_lifted"))
    return lifted.join(F.broadcast(total)).select("value", F.try_divide("lifted", "all_lifted").alias("share"))


def rake(
    cells: DataFrame, targets: dict[str, DataFrame],
    max_rounds: int = MAX_ROUNDS, tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add ``weight`` to the cells so that weighted token shares meet all targets.

    ``cells`` has one row per cell with ``tokens`` and a column per target.
    """
    spark = cells.sparkSession
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    fixed = {
        name: stage(target.select("value", "share"), run_dir(spark, "mix-target"))
        for name, target in targets.items()
    }
    current = cells.withColumn("weight", F.lit(1.0))
    for _ in range(max_rounds):
        moved = F.lit(0.0)
        for name, target in fixed.items():
            now = current.groupBy(F.col(name).alias("value")).agg(
                F.sum(F.col("tokens") * F.col("weight")).alias("held")
            )
            factor = F.coalesce(F.try_divide(F.col("share") * F.lit(float(total)), F.col("held")), F.lit(1.0))
            factors = now.join(target, "value").select(F.col("value").alias(name), factor.alias("factor"))
            current = current.join(factors, name, "left").withColumn(
                "factor", F.coalesce("factor", F.lit(1.0))
            )
            current = current.withColumn("weight", F.col("weight") * F.col("factor"))
            current = current.withColumnRenamed("factor", f"factor_{name}")
            moved = F.greatest(moved, F.abs(F.col(f"factor_{name}") - 1))
        current = stage(current.withColumn("moved", moved), run_dir(spark, "mix-weights"))
        largest = current.agg(F.max("moved")).first()[0]
        current = current.select(*cells.columns, "weight")
        if largest is None or largest <= tolerance:
            break
    return current


def _keys(source: str, lang: str, topic: Column) -> dict[str, Column]:
    named = {"source": F.col(source), "lang": F.col(lang), "topic": topic}
    return {name: F.coalesce(value.cast("string"), F.lit(NONE)) for name, value in named.items()}


def _draw(key: Column, text: Column) -> Column:
    """A uniform number in [0, 1) that depends on the id, and on the text where there is no id."""
    own = F.coalesce(key.cast("string"), text)
    return F.pmod(F.xxhash64(own, F.lit("mix")), F.lit(1 << 52)) / F.lit(float(1 << 52))


def mixing_weights(
    docs: DataFrame, text_col: str = "text", source_col: str = "source", lang_col: str = "lang",
    topic: Column | None = None, targets: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Raked cells: source, lang, topic, documents, tokens, weight and sampling probability.

    ``targets`` holds a table of ``value`` and ``share`` for any of ``DIMENSIONS``; the
    others are tempered.
    """
    topic = topic_of(F.col(text_col)) if topic is None else topic
    keys = _keys(source_col, lang_col, topic)
    tokens = F.regexp_count(whole_text(F.col(text_col)), F.lit(r"\S+"))
    cells = stage(
        docs.select(*(value.alias(name) for name, value in keys.items()), tokens.alias("tokens"))
        .groupBy(*DIMENSIONS)
        .agg(F.count("*").alias("documents"), F.sum("tokens").alias("tokens")),
        run_dir(docs.sparkSession, "mix-cells"),
    )
    given = targets or {}
    raked = rake(cells, {
        name: given[name] if name in given else tempered_targets(cells, name, TEMPERING[name]) for name in DIMENSIONS
    })
    # Every cell counts with its tokens in the raked mix.
    mixed = F.ceil(F.col("tokens") * F.col("weight")).cast("long")
    whole = F.percentile("weight", F.lit(1 - SPARE_SHARE), mixed)
    top = raked.agg(F.coalesce(whole, F.max("weight")).alias("whole_weight"))
    return raked.join(F.broadcast(top)).select(
        *DIMENSIONS, "documents", "tokens", "weight",
        F.least(F.col("weight") / F.col("whole_weight"), F.lit(1.0)).alias("probability"),
    )


def mix_report(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Per dimension and value of ``targets``: the target share and the expected share of sampled tokens."""
    parts = []
    for name, target in targets.items():
        held = cells.groupBy(F.col(name).alias("value")).agg(
            F.sum(F.col("tokens") * F.col("probability")).alias("held"), F.sum("tokens").alias("tokens")
        )
        total = cells.agg(F.sum(F.col("tokens") * F.col("probability")).alias("all_held"))
        found = target.join(held, "value", "left").join(F.broadcast(total))
        parts.append(found.select(
            F.lit(name).alias("dimension"), "value", F.col("share").alias("target_share"),
            F.coalesce(F.try_divide("held", "all_held"), F.lit(0.0)).alias("reached_share"),
        ))
    return reduce(DataFrame.unionByName, parts)


def mixing_plan(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", lang_col: str = "lang", topic: Column | None = None,
    targets: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Per document: ``id``, its cell, ``weight``, ``probability`` and whether it is ``sampled``."""
    topic = topic_of(F.col(text_col)) if topic is None else topic
    cells = mixing_weights(docs, text_col, source_col, lang_col, topic, targets)
    keys = _keys(source_col, lang_col, topic)
    rows = docs.select(
        F.col(id_col).alias("id"), _draw(F.col(id_col), whole_text(F.col(text_col))).alias("draw"),
        *(value.alias(name) for name, value in keys.items()),
    )
    return rows.join(cells, list(DIMENSIONS)).select(
        "id", *DIMENSIONS, "weight", "probability", (F.col("draw") < F.col("probability")).alias("sampled")
    )


def sample_to_mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", lang_col: str = "lang", topic: Column | None = None,
    targets: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """The sampled documents, all columns unchanged."""
    topic = topic_of(F.col(text_col)) if topic is None else topic
    cells = mixing_weights(docs, text_col, source_col, lang_col, topic, targets).select(
        F.struct(*DIMENSIONS).alias("mix_cell"), F.col("probability").alias("mix_probability")
    )
    # Staged, so that Spark knows the cells are few and leaves the documents where they are.
    cells = stage(cells, run_dir(docs.sparkSession, "mix-sample"))
    keys = _keys(source_col, lang_col, topic)
    draw = _draw(F.col(id_col), whole_text(F.col(text_col)))
    met = [value == cells["mix_cell"][name] for name, value in keys.items()]
    return docs.join(cells, [*met, draw < cells["mix_probability"]], "left_semi")
