"""Prepares a corpus for training: from raw documents to packed sequences.

Each stage reads what the one before it kept, as a written table, and all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm import language, packing, privacy, repeats, similar
from postlake.llm.common import tokenizer_file
from postlake.runtime import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in."""
    return language.keep_identified(docs, language.train(docs, F.lit(True)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents alike in their word shingles, the one with the smallest id.
    Of rows that repeat an id and its text, one stays. Rows without an id go by
    a hash of their text, above the ids in use, so known ids come first."""
    unnamed = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    key = F.coalesce(docs["doc_id"], unnamed)
    groups = similar.group_similar(docs.select(key.alias("doc_id"), "text"))
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    # Texts are dealt by the key once: the join and the removal of repeats share it.
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), F.sha2("text", 256).alias("digest"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key", "digest"]).select("row.*")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that an earlier document has. Characters of which
    a cut leaves only some bytes go as well."""
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\N{REPLACEMENT CHARACTER}", "")
    left = repeats.drop_repeats(docs).select("row", text.alias("text"))
    made = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*(made.get(c, F.col("row")[c] if c != "text" else None).alias(c) for c in docs.columns))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with personal data masked."""
    return privacy.mask(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("similar", one_of_each_group),
    ("repeats", without_repeats),
    ("privacy", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
