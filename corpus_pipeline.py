"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
its predecessor kept and the folder of the other tables, and returns a
DataFrame; all but the last return documents with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm import decontamination, exact_dedup, packing, simhash, toxicity
from lastmile.llm.frames import keep_rows, row_key, stored
from lastmile.llm.queries import held_out, read_table, tokenizer_file


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(row_key().alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject, repeated rows included."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    model = toxicity.fit_toxicity(read_table(spark, sf_dir, "documents"), labels)
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < 0.7)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    found = exact_dedup.exact_duplicates(_keyed(docs), id_col="row")
    return keep_rows(docs, found.select(F.col("id").alias("row"), "kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    found = simhash.near_duplicates(_keyed(docs), id_col="row", shingle_words=3, max_bits=2)
    return keep_rows(docs, found.select(F.col("id").alias("row"), (F.col("id") == F.col("component_id")).alias("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    leaks = decontamination.benchmark_leaks(_keyed(docs), read_table(spark, sf_dir, "benchmark"), id_col="row")
    return keep_rows(docs, leaks.select(F.col("id").alias("row"), F.lit(False).alias("kept")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of 2,048 tokens."""
    packed = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), size=2048, end_id=0)
    return packed.withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
