"""Keeping the published tables current, delivery by delivery.

A delivery is a batch of new review records.  Only its own reviews are cleaned and
scored.  What earlier deliveries left is kept in two forms next to the tables:

* the fact table and the monthly and yearly tables are a snapshot plus the rows that
  each later delivery added or replaced; a reader takes the newest row of every key;
* sums per product and month, to which every delivery adds its own.  The small reports
  are formed from these sums, never from earlier reviews.

Everything a delivery writes goes to new folders, and one manifest, written last,
switches all tables at once.  Readers see the tables of one delivery, never a mix.  A
delivery that stopped half-way left no manifest, so it is simply run again; one that
is already in the newest manifest is not applied twice.  ``fold_changes`` merges the
changes into new snapshots under the same rule: until its manifest is written, readers
and later deliveries use the old snapshot and changes.

One process at a time may write to a folder; any number may read.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revscope.functions.columns import safe_ratio
from revscope.functions.text import LexiconScorer
from revscope.operators import cleaning, reports, sentiment
from revscope.plans.publish import (
    CHANGED_TABLE_KEYS, PUBLISHED_TABLES, latest_manifest, newest_rows, read_manifests, write_manifest,
)
from revscope.sources.tables import load_table, sent_if_few
from revscope.sources.versions import new_run_id, version_path, write_new

MAX_CHANGES = 10
PARALLEL_WRITES = 4
SAME = 1e-9

# Sums that deliveries add to, by key and measures.
PERIOD_SUMS, FACT_SUMS = "_review_sums", "_fact_sums"
# Scored rows of a delivery, before they are compared with those held.
SCORED = "_scored"
SUMS = {
    PERIOD_SUMS: (["asin", "period"], ["n", "s", "c"]),
    FACT_SUMS: (
        ["asin", "length_category"], ["n", "sum_overall", "n_overall", "sum_index", "sum_votes", "n_votes"],
    ),
}

# Keys of the tables that are written anew by every delivery; they have few rows.
SMALL_TABLE_KEYS = {
    "df_price_rating": ["price_tier"],
    "review_length_summary": ["length_category"],
    "df_recommend_sentiment": ["Recommendation"],
    "brand_stats": ["brand"],
    "category_stats": ["category"],
}


@dataclass
class Stored:
    """A stored table: the folder of its snapshot and those of later changes, oldest first."""

    path: str
    changes: list[str] = field(default_factory=list)
    row_count: int = 0
    n_added: int = 0
    n_changed: int = 0


def stored_tables(spark: SparkSession, root: str) -> tuple[int, dict[str, Stored]]:
    """Number of the last applied delivery, and the tables as it left them (a handful of rows)."""
    try:
        rows = latest_manifest(spark, root, internal=True).collect()
    except FileNotFoundError:
        return 0, {}
    if any(row["delivery"] is None for row in rows):
        raise ValueError(f"{root} holds a full batch run; refresh needs a folder of its own")
    tables = {
        row["table_name"]: Stored(row["path"], row["changes"] or [], row["row_count"], row["n_added"], row["n_changed"])
        for row in rows
    }
    return rows[0]["delivery"], tables


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda one, two: one & two, conditions)


def _same_keys(one: DataFrame, two: DataFrame, keys: list[str]) -> Column:
    return _all([one[k].eqNullSafe(two[k]) for k in keys])


def _same_value(kind: T.DataType, one: Column, two: Column) -> Column:
    equal = one.eqNullSafe(two)
    if isinstance(kind, T.DoubleType):
        near = F.abs(one - two) <= SAME * F.greatest(F.abs(one), F.abs(two))
        return equal | F.coalesce(near, F.lit(False))
    return equal


def changed_rows(before: DataFrame | None, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks, or holds with other values (then ``replaces`` is true)."""
    if before is None:
        return after.withColumn("replaces", F.lit(False))
    values = [f for f in after.schema.fields if f.name not in keys]
    old = before.select(*keys, *(F.col(f.name).alias(f"old_{f.name}") for f in values), F.lit(True).alias("held"))
    joined = after.join(old, _same_keys(after, old, keys), "left")
    same = _all([F.col("held")] + [_same_value(f.dataType, after[f.name], old[f"old_{f.name}"]) for f in values])
    changed = joined.where(~F.coalesce(same, F.lit(False)))
    return changed.select(*(after[c] for c in after.columns), F.coalesce("held", F.lit(False)).alias("replaces"))


def _count_changes(rows: DataFrame) -> tuple[int, int]:
    """Added and replaced rows."""
    counts = rows.agg(F.count(F.when(~F.col("replaces"), 1)).alias("a"), F.count(F.when(F.col("replaces"), 1)).alias("c"))
    return tuple(counts.first())


class _Delivery:
    """The tables under construction while one delivery is applied."""

    def __init__(self, spark: SparkSession, root: str, number: int, before: dict[str, Stored]) -> None:
        self.spark, self.root, self.number, self.before = spark, root, number, before
        self.run_id = new_run_id()
        self.after: dict[str, Stored] = {}

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        path = version_path(self.root, name, self.run_id)
        write_new(rows, path)
        return self.spark.read.parquet(path)

    def current(self, name: str) -> DataFrame | None:
        """A changing table as the last delivery left it."""
        held = self.before.get(name)
        return held and newest_rows(self.spark, held.path, held.changes, CHANGED_TABLE_KEYS[name])

    def _append(self, name: str, added: int, changed: int) -> None:
        held, path = self.before.get(name), version_path(self.root, name, self.run_id)
        rows = (held.row_count if held else 0) + added
        self.after[name] = Stored(held.path if held else path, held.changes + [path] if held else [], rows, added, changed)

    def add_changes(self, name: str, rows: DataFrame, counts: Callable = _count_changes) -> DataFrame:
        """Store the rows that this delivery adds or replaces."""
        written = self.write(name, rows.withColumn("delivery", F.lit(self.number)))
        self._append(name, *counts(written))
        return written

    def add_sums(self, name: str, sums: DataFrame) -> DataFrame:
        """Add this delivery's sums and return the sums over all deliveries."""
        self.write(name, sums)
        self._append(name, 0, 0)
        return total_sums(self.spark, name, self.after[name])

    def replace(self, name: str, rows: DataFrame) -> None:
        """Write a small table anew."""
        held = self.before.get(name)
        written = self.write(name, rows)
        before = self.spark.read.parquet(held.path) if held else None
        added, changed = _count_changes(changed_rows(before, written, SMALL_TABLE_KEYS[name]))
        path = version_path(self.root, name, self.run_id)
        self.after[name] = Stored(path, [], (held.row_count if held else 0) + added, added, changed)


def total_sums(spark: SparkSession, name: str, stored: Stored) -> DataFrame:
    keys, measures = SUMS[name]
    parts = spark.read.parquet(stored.path, *stored.changes)
    return parts.groupBy(*keys).agg(*(F.sum(m).alias(m) for m in measures))


def _fact_changes(incoming: DataFrame, held: DataFrame | None) -> DataFrame:
    """Fact rows that are new, or come from a review with a lower id than the one held.

    Texts are matched by their SHA-256, so the stored texts are neither read nor moved.
    """
    keys = CHANGED_TABLE_KEYS["review_sentiment"]
    measures = {"old_id": "review_id", "old_votes": "vote_count", "old_overall": "overall"}
    if held is None:
        empty = [F.lit(None).cast(incoming.schema[c].dataType).alias(old) for old, c in measures.items()]
        return incoming.select("*", *empty).withColumn("replaces", F.lit(False))
    held = held.select(*keys, *(F.col(c).alias(old) for old, c in measures.items()))
    # Of the rows held, only those that the delivery brings again take part in the join.
    held = held.join(sent_if_few(incoming.select(*keys), incoming.count()), keys, "left_semi")
    found = incoming.join(held, keys, "left").where("old_id is null or review_id < old_id")
    return found.withColumn("replaces", F.col("old_id").isNotNull())


def _count_fact_changes(rows: DataFrame) -> tuple[int, int]:
    """Added rows, and replaced ones whose published values differ."""
    differs = ~(F.col("vote_count").eqNullSafe(F.col("old_votes")) & F.col("overall").eqNullSafe(F.col("old_overall")))
    return tuple(rows.agg(
        F.count(F.when(~F.col("replaces"), 1)), F.count(F.when(F.col("replaces") & differs, 1))
    ).first())


def _fact_sums(changes: DataFrame) -> DataFrame:
    """What the changed fact rows add to the sums: new values in, replaced values out."""
    measures = ["asin", reports.length_category().alias("length_category"), "sentiment_index"]
    rows_in = changes.select(*measures, "overall", "vote_count", F.lit(1).alias("sign"))
    rows_out = changes.where("replaces").select(
        *measures, F.col("old_overall").alias("overall"), F.col("old_votes").alias("vote_count"), F.lit(-1).alias("sign")
    )
    sign = F.col("sign")
    return rows_in.unionByName(rows_out).groupBy("asin", "length_category").agg(
        F.sum(sign).alias("n"),
        F.sum(sign * F.col("overall")).alias("sum_overall"),
        F.sum(F.when(F.col("overall").isNotNull(), sign)).alias("n_overall"),
        F.sum(sign * F.col("sentiment_index")).alias("sum_index"),
        F.sum(sign * F.col("vote_count")).alias("sum_votes"),
        F.sum(F.when(F.col("vote_count").isNotNull(), sign)).alias("n_votes"),
    )


def _length_summary(sums: DataFrame) -> DataFrame:
    return sums.groupBy("length_category").agg(
        safe_ratio(F.sum("sum_votes"), F.sum("n_votes")).alias("avg_votes"), F.sum("n").alias("review_count")
    ).where("review_count > 0")


def _per_year(sums: DataFrame) -> DataFrame:
    year = F.substring("period", 1, 4)
    return sums.groupBy("asin", year.alias("period")).agg(*(F.sum(m).alias(m) for m in ("n", "s", "c")))


def refresh_published_tables(
    spark: SparkSession, base_dir: str, delivered: DataFrame, number: int, root: str, max_changes: int = MAX_CHANGES
) -> DataFrame:
    """Apply delivery ``number`` of review records to the eight tables under ``root``.

    Deliveries are numbered from 1 and come in order.  ``base_dir`` holds the catalogue,
    the retailer feed and the lexicon, which stay the same.  Returns, for every delivery
    and table so far, its row count and how many rows the delivery added and changed.
    Once ``max_changes`` deliveries lie on top of a snapshot they are folded into it.
    """
    last, before = stored_tables(spark, root)
    if number > last + 1:
        raise ValueError(f"delivery {last + 1} is missing")
    if number == last + 1:
        _apply(_Delivery(spark, root, number, before), base_dir, delivered)
    if len(stored_tables(spark, root)[1]["review_sentiment"].changes) >= max_changes:
        fold_changes(spark, root)
    return delivery_report(spark, root)


def _apply(delivery: _Delivery, base_dir: str, delivered: DataFrame) -> None:
    spark = delivery.spark
    products, feed = load_table(spark, base_dir, "products"), load_table(spark, base_dir, "retailer_reviews")
    catalogue = cleaning.clean_products(products, cleaning.PRICE_INPUT_COLUMNS)

    clean = cleaning.clean_reviews(delivered, cleaning.FACT_INPUT_COLUMNS)
    scorer = LexiconScorer(load_table(spark, base_dir, "sentiment_lexicon"))
    incoming = sentiment.review_sentiment(clean, catalogue, scorer, extra=("review_id",))
    incoming = incoming.withColumn("text_key", F.unhex(F.sha2("reviewText", 256)))
    held = delivery.current("review_sentiment")
    if held is not None:
        incoming = delivery.write(SCORED, incoming)
    changes = _fact_changes(incoming, held)
    changes = delivery.add_changes("review_sentiment", changes, _count_fact_changes)

    fact_sums = delivery.add_sums(FACT_SUMS, _fact_sums(changes))
    per_product = fact_sums.groupBy("asin").agg(*(F.sum(m).alias(m) for m in SUMS[FACT_SUMS][1]))
    prices, flags = cleaning.clean_prices(catalogue), cleaning.expand_recommendations(feed)

    sums = delivery.add_sums(PERIOD_SUMS, reports.reviews_per_period(delivered))
    per_asin = sums.groupBy("asin").agg(
        F.sum("n").alias("n_rows"), F.sum("s").alias("sum_overall"), F.sum("c").alias("n_overall")
    )
    # Only periods that this delivery has reviews of can change.
    months = spark.read.parquet(version_path(delivery.root, PERIOD_SUMS, delivery.run_id)).select("asin", "period")
    years = months.select("asin", F.substring("period", 1, 4).alias("period"))

    def add_periods(name: str, grain: str, totals: DataFrame, touched: DataFrame) -> None:
        touched = touched.distinct()
        totals = totals.join(touched, _same_keys(totals, touched, ["asin", "period"]), "left_semi")
        after = reports.period_reviews_of_sums(products, totals, grain)
        delivery.add_changes(name, changed_rows(delivery.current(name), after, CHANGED_TABLE_KEYS[name]))

    # These tables do not depend on each other, so their jobs may overlap.
    pending = [
        lambda: delivery.replace("review_length_summary", _length_summary(fact_sums)),
        lambda: delivery.replace("df_price_rating", reports.price_tier_ratings_of_sums(per_product, prices)),
        lambda: delivery.replace("df_recommend_sentiment", reports.recommendation_sentiment_of_sums(per_product, flags)),
        lambda: delivery.replace("brand_stats", reports.brand_stats_of_sums(products, per_asin)),
        lambda: delivery.replace("category_stats", reports.category_stats_of_sums(products, per_asin)),
        lambda: add_periods("monthly_reviews", "month", sums, months),
        lambda: add_periods("yearly_reviews", "year", _per_year(sums), years),
    ]
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        for done in [pool.submit(job) for job in pending]:
            done.result()
    _commit(delivery.spark, delivery.root, delivery.run_id, delivery.number, delivery.after, folded=False)


def _commit(spark: SparkSession, root: str, run_id: str, number: int, tables: dict[str, Stored], folded: bool) -> None:
    rows = [
        (name, PUBLISHED_TABLES.get(name), t.path, t.row_count, t.changes, number, t.n_added, t.n_changed, folded)
        for name, t in tables.items()
    ]
    write_manifest(spark, root, run_id, rows)


def fold_changes(spark: SparkSession, root: str) -> None:
    """Merge the changes of all tables into new snapshots; what readers see stays the same."""
    number, before = stored_tables(spark, root)
    run_id, after = new_run_id(), {}
    for name, held in before.items():
        if not held.changes:
            after[name] = held
            continue
        path = version_path(root, name, run_id)
        if name in SUMS:
            write_new(total_sums(spark, name, held), path)
        else:
            write_new(newest_rows(spark, held.path, held.changes, CHANGED_TABLE_KEYS[name]), path)
        after[name] = Stored(path, [], held.row_count, held.n_added, held.n_changed)
    _commit(spark, root, run_id, number, after, folded=True)


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Row count, added and changed rows per delivery and published table, from the manifests."""
    runs = read_manifests(spark, root).where("description is not null and not folded")
    return runs.select("delivery", "table_name", "row_count", "n_added", "n_changed")
