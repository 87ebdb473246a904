"""The corpus operators as jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm import (backoff, fingerprints, infilling, language, licenses, maxscore, packing, pieces, privacy, repeats,
                          similar, token_store, whitening)
from postlake.llm.common import read_table, tokenizer_file
from postlake.runtime import new_work_dir


def compare_edited_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document, its edited form and its successor."""
    return fingerprints.compare_edits(read_table(spark, sf_dir, "documents"))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with the SentencePiece vocabulary."""
    return pieces.digest_pieces(read_table(spark, sf_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document, as counts and spans."""
    return privacy.summarize(privacy.find(read_table(spark, sf_dir, "documents")))


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.scan(read_table(spark, sf_dir, "documents"))


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, sf_dir, "documents")
    found = language.identify(docs, language.train(docs, ~language.held_out()))
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score", "rejected")


def search_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten vectors most alike to every hundredth one, among all others."""
    vectors = maxscore.quantize(read_table(spark, sf_dir, "embeddings"))
    return maxscore.search(vectors, vectors.filter(F.col("vec_id") % 100 == 0), 10)


def score_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is under the word runs of all others."""
    return backoff.score_documents(read_table(spark, sf_dir, "documents"))


def remove_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return repeats.drop_repeats(read_table(spark, sf_dir, "documents")).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    return similar.group_similar(read_table(spark, sf_dir, "documents"))


def rearrange_for_infilling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and restored."""
    filled = infilling.fill_in_middle(read_table(spark, sf_dir, "documents"))
    return filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                         F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def whiten_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 16 strongest whitened components of every vector."""
    return whitening.whiten(whitening.quantize(read_table(spark, sf_dir, "embeddings")))


def store_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and read them back."""
    path = new_work_dir(spark, "token-ids")
    token_store.write(read_table(spark, sf_dir, "documents"), path, tokenizer_file("byte_bpe_50k.tiktoken"), end_id=2)
    return token_store.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
