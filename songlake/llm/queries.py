"""The corpus operators applied to the lake's tables.

Each function takes the session and the lake folder, runs one operator over a
whole table with the parameters used in production, and returns one row per
input row with digests that make two runs comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.llm import exact_dedup, html_text, language_id, mixing, packing, quality_model, quality_rules, repeats, secret_strings, simhash, whitening
from songlake.sources.tables import read_table


def secret_scan(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, and where they and the random strings lie."""
    found = secret_strings.find_secrets(read_table(spark, lake_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.sort_array(F.concat("known", "random"))).alias("spans"),
    )


def source_mix(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Words to take of every document when the sources are mixed to their target weights."""
    return mixing.mix_sources(read_table(spark, lake_dir, "documents"))


def quality_verdicts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Measures of every document's text, and whether the quality rules keep it."""
    docs = read_table(spark, lake_dir, "documents")
    ordered = quality_rules.order_rules(docs, quality_rules.RULES)
    parts = quality_rules.with_parts(docs)
    measured = parts.select(
        "doc_id",
        quality_rules.n_words().cast("long").alias("n_words"),
        quality_rules.word_chars().cast("long").alias("word_chars"),
        quality_rules.n_symbols().cast("long").alias("n_symbols"),
        quality_rules.n_dup_lines().cast("long").alias("n_dup_lines"),
        quality_rules.n_repeat_words().cast("long").alias("n_repeat_words"),
        quality_rules.first_failure(ordered).alias("failed_rule"),
    )
    base_failed = (F.col("n_words") < quality_rules.LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > quality_rules.MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("failed_rule").isNull()).alias("kept"),
        "failed_rule",
    )


def exact_copies(spark: SparkSession, lake_dir: str) -> DataFrame:
    """For every document, the one that stands for its text."""
    return exact_dedup.find_copies(read_table(spark, lake_dir, "documents"))


def near_copies(spark: SparkSession, lake_dir: str) -> DataFrame:
    """For every document, its fingerprint and its group of near-duplicates."""
    groups = simhash.near_groups(read_table(spark, lake_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def held_out() -> Column:
    """True for the fifth of all documents whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the labels of those that are not held out."""
    docs = read_table(spark, lake_dir, "documents")
    samples = language_id.language_samples(docs.where(~held_out()))
    return language_id.identify(docs, samples).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of 2048 tokens."""
    return packing.pack(read_table(spark, lake_dir, "documents"), vocabulary(), sequence=2048)


def page_texts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, lake_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What remains of every document without the passages that earlier text holds."""
    cut = repeats.remove_repeats(read_table(spark, lake_dir, "documents"))
    size = F.octet_length("kept") + F.col("n_removed")
    return cut.select("doc_id", size.cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


#: Documents with at least this score count as good. Few documents are bad, so only clearly bad ones go.
GOOD_FROM = 0.3


def document_quality(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of those that are not held out."""
    docs = read_table(spark, lake_dir, "documents")
    labels = read_table(spark, lake_dir, "labels").where(~held_out())
    scored = quality_model.score_quality(docs, labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding."""
    return whitening.whiten_embeddings(read_table(spark, lake_dir, "embeddings"))
