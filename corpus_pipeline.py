"""Prepare the documents table for training: one stage after another, each over all that the last one kept.

Every stage is a function (spark, docs, lake_dir) -> DataFrame. Its result is
written and read again as the next stage's documents, so a failed run can be
resumed at a stage and no stage repeats the work of another. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.llm import exact_dedup, language_id, mixing, packing, simhash
from songlake.llm.common import WORD, stored
from songlake.llm.queries import vocabulary
from songlake.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Drop documents without a language; the others get the language found in their text."""
    samples = language_id.language_samples(docs)
    found = language_id.identify(docs, samples, keep=docs.columns, names=("_lang", "_score"))
    known = found.where(F.col("_lang") != language_id.UNKNOWN)
    return known.withColumn("lang", F.col("_lang")).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return docs.join(exact_dedup.find_copies(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = simhash.near_groups(docs, shingle_words=3, max_bits=2)
    return docs.join(groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id"), "doc_id", "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Repeat, keep or drop documents so that each source has its target number of words.

    The n-th further copy of a document has the id ``doc_id + n * (largest id + 1)``.
    A document in which the budget of its source ends is taken whole or not at all, whichever is nearer to the
    budget. Only further copies, of texts that are there in full, end with the budget.
    """
    nearest = F.when(2 * F.col("taken") >= F.col("size"), F.col("size")).otherwise(0)
    taken = F.when(F.col("taken") < F.col("size"), nearest).otherwise(F.col("taken")).alias("taken")
    taken = mixing.mix_sources(docs).select("doc_id", "size", taken).where("taken > 0")
    step = (docs.agg(F.max("doc_id")).first()[0] or 0) + 1
    copy = F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1))
    copies = taken.select("doc_id", copy.alias("_copy"), F.col("size").alias("_size"), (F.col("taken") - F.col("_copy") * F.col("size")).alias("_words"))
    mixed = docs.join(copies, "doc_id")
    # White space goes with the word after it.
    words = F.regexp_extract_all("text", F.lit(f"[\\x20\\x09-\\x0D]*{WORD}"), F.lit(0))
    text = F.when(F.col("_words") >= F.col("_size"), F.col("text")).otherwise(F.array_join(F.slice(words, F.lit(1), F.col("_words").cast("int")), ""))
    changed = {"text": text, "doc_id": F.col("doc_id") + F.col("_copy") * step}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast("long")
    return mixed.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packing.pack(docs, vocabulary(), sequence=2048, keep_ids=True)


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Apply all stages to the lake's documents; returns the packed sequences."""
    docs = read_table(spark, lake_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, lake_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, lake_dir)
