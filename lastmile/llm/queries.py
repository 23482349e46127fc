"""The corpus operators applied to a folder of tables.

Each query reads whole tables (``documents``, ``labels``, ``benchmark``) from
``data_dir`` and returns one operator's full result with its production settings.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm import decontamination, exact_dedup, language_model, licenses, packing, passages
from lastmile.llm import personal_data, secrets, simhash, token_counts, toxicity, vector_codes
from lastmile.llm.frames import flagged, saved, spread_join


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """A third of the ids, chosen by checksum, that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select(F.col("id").alias("doc_id"), fingerprint.alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels outside the held-out third."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out()))
    scored = toxicity.score_toxicity(docs, model).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    counted = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), limit=4096
    )
    return counted.withColumnRenamed("id", "doc_id")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place and the digest of its text."""
    found = exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"), digest_all=True)
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", digest)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases, labels and restriction of every document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, with a digest of the addresses and numbers."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [f"n_{kind}" for kind in personal_data.BASE_KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and other secrets, with a digest of those of known form."""
    docs = read_table(spark, data_dir, "documents")
    found = secrets.find_secrets(docs, secrets.fit_randomness(secrets.labelled_samples(docs)))
    counts = [f"n_{kind}" for kind in secrets.BASE_KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or paraphrased."""
    found = decontamination.benchmark_leaks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return found.withColumnRenamed("id", "doc_id")


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much closer every document is to the texts labelled good than to the whole corpus."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    # Only texts that are probably good move to meet their labels; the bitmap lets few others through.
    marked = flagged(docs.select("doc_id", "text"), good, ["doc_id"], "likely")
    likely = marked.where("likely").join(good.withColumn("good", F.lit(True)).hint("merge"), "doc_id", "left")
    targets = likely.select("text", F.coalesce("good", F.lit(False)).alias("target"))
    others = marked.where("NOT likely").select("text", F.lit(False).alias("target"))
    models = language_model.fit_losses(targets.unionByName(others))
    return language_model.score_documents(docs, models).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2,048 tokens."""
    packed = packing.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), size=2048, end_id=0
    )
    return packed.withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that several documents share, and which occurrence of each stays."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, their errors and a digest of the codebooks."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = vector_codes.fit_codebooks(vectors, parts=4, entries=256, rounds=4)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = saved(vector_codes.encode_vectors(vectors, codebooks, keep=("label",)).withColumn("labels", F.struct("label")))
    totals = coded.groupBy("labels").agg(F.sum(F.col("error").cast("decimal(38,0)")).try_cast("long").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    return spread_join(coded, totals, "labels").select(
        F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
