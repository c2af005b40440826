"""One job for each operator, over the tables of a folder."""

from __future__ import annotations

import secrets
import uuid
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm import byte_pairs, decontamination, packing, pseudonyms, quality, quality_rules, sharding, simhash, token_files, toxicity
from lakeprep.llm.shared import shared_folder
from lakeprep.sources.tables import read_table

PSEUDONYM_KEY_CONF = "spark.lakeprep.pseudonymKey"


@lru_cache
def _random_key(application: str) -> str:
    return secrets.token_hex(32)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of pseudonyms, from ``spark.lakeprep.pseudonymKey``.

    Without one, each application makes a random key: its pseudonyms can't be
    traced back, and agree only with each other.
    """
    return spark.conf.get(PSEUDONYM_KEY_CONF, None) or _random_key(spark.sparkContext.applicationId)


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest can judge it."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = toxicity.learn(docs, labels.where(~_held_out(5, 0)))
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels; the rest can judge it."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = quality.learn(docs, labels.where(~_held_out(4, 2)))
    scores = quality.score(docs, model)
    return scores.select("doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files in the shared folder, and list what the files hold."""
    folder = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules of their language and source, and the counts behind it."""
    judged = quality_rules.judge(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of even size in which equal texts lie together."""
    found = sharding.assign_shards(read_table(spark, tables_dir, "documents"), 8)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymize(read_table(spark, tables_dir, "documents"), pseudonym_key(spark)).select("doc_id", "text", "n_replaced")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, reworded ones included, and where."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document by byte pairs and decode it again, with a digest of the ids and of the decoded bytes."""
    encoded = byte_pairs.encode(read_table(spark, tables_dir, "documents"))
    return byte_pairs.decode(encoded).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
