"""Jobs over whole document and page tables, one function per result.

Each takes the session and the folder of the input tables (``documents``,
``labels``, ``pages``) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm import (
    bpe, exact_dedup, filter_audit, html_text, language, mixing, ngram_quality, simhash, token_counts, toxicity, warc,
)
from revscope.llm.text import fold_ascii, fold_of, match_ids, whole_text
from revscope.sources.tables import load_table, run_dir, stage


def held_out() -> Column:
    """True for the third of all documents that no model is fitted on."""
    return fold_of(F.col("doc_id")) == 1


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicate_components(load_table(spark, sf_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def tokenizer_file() -> str:
    """The word-end vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def vocabulary(path: str | None = None) -> bpe.Vocabulary:
    """The word-end vocabulary, by default from the folder named by ``TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(path or tokenizer_file())


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; token count and digests of ids and decoded text."""
    words = vocabulary()
    encoded = bpe.encode_documents(load_table(spark, sf_dir, "documents"), words)
    return bpe.decode_documents(encoded, words).select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def toxic_tagger(spark: SparkSession, docs: DataFrame, sf_dir: str) -> toxicity.ToxicTagger:
    """A tagger fitted on the labelled documents that are not held out."""
    labels = load_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit_on_labels(docs, labels.filter(~held_out()))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score, decision and offending offsets of every document."""
    docs = load_table(spark, sf_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxic_tagger(spark, docs, sf_dir))
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "spans",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to web archives, read them back, and report each record."""
    files = warc.write_archives(load_table(spark, sf_dir, "pages"), run_dir(spark, "archives"))
    return warc.read_archives(files).filter("is_last").select(
        F.col("record_id").try_cast("long").alias("page_id"), "payload_bytes",
        F.col("digest_so_far").alias("payload_digest"), "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity of every document under trusted text, and whether it reads as well.

    One third of the documents rated good trains the model, another sets the limits.
    """
    docs = load_table(spark, sf_dir, "documents")
    good = load_table(spark, sf_dir, "labels").filter("quality = 1").select("doc_id").distinct()
    training = good.filter(fold_of(F.col("doc_id")) == 0).withColumnRenamed("doc_id", "id")
    model = ngram_quality.fit_ngram_model(match_ids(docs.select("doc_id", "text"), "doc_id", training, "left_semi"))
    scored = ngram_quality.perplexities(docs, model).withColumnRenamed("id", "doc_id")
    scored = stage(scored, run_dir(spark, "perplexities"))
    model.release()
    limits = good.filter(fold_of(F.col("doc_id")) == 2).withColumn("sets_limit", F.lit(True))
    scored = (
        docs.select("doc_id", "lang").join(scored, "doc_id").join(limits, "doc_id", "left")
        .withColumn("sets_limit", F.coalesce("sets_limit", F.lit(False)))
    )
    return ngram_quality.keep_fluent(scored, "lang", "sets_limit")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raked weight, sampling probability and decision for every document."""
    plan = mixing.mixing_plan(load_table(spark, sf_dir, "documents"))
    return plan.withColumnRenamed("id", "doc_id")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact-copy group of every document, with the digest of its normalised text."""
    digest = F.unhex(F.sha2(fold_ascii(whole_text(F.col("text"))), 256)).alias("digest")
    # The digest travels with the id, so rows without an id or with the same one keep their own.
    rows = load_table(spark, sf_dir, "documents").select(F.struct("doc_id", digest).alias("row"), "text")
    return exact_dedup.exact_groups(rows, "row").select(
        "id.doc_id", F.col("keep_id.doc_id").alias("keep_id"), "group_size", "kept",
        F.lower(F.hex("id.digest")).alias("text_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, from a model of those not held out."""
    docs = load_table(spark, sf_dir, "documents")
    model = language.fit_language_model(docs.filter(~held_out()), "lang", "doc_id")
    found = language.predict_languages(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Visible text of every page."""
    return html_text.extract_text(load_table(spark, sf_dir, "pages")).select(
        F.col("id").alias("page_id"), "text", F.char_length("text").cast("long").alias("n_chars")
    )


def filter_audit_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five text filters removes at every step of every order, per language."""
    docs, labels = load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels")
    return filter_audit.audit_orders(filter_audit.failure_counts(docs, labels))


def token_budget(spark: SparkSession, sf_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than ``limit``."""
    counted = token_counts.count_tokens(load_table(spark, sf_dir, "documents"), tokenizer_file())
    return counted.withColumnRenamed("id", "doc_id").withColumn("over_limit", F.col("n_tokens") > limit)
