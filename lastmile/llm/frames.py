"""Helpers shared by the corpus operators: batch maps, row selection and spread joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lastmile.session import checkpoint_root, work_folder

# A key that holds a large share of all rows is dealt over this many parts in a join.
SPREAD = 16

# Bits of the bitmap that marks keys before a shuffle.
FILTER_BITS = 1 << 23
# Text that one call of a batch function gets, so that its arrays stay small.
BATCH_BYTES = 8 << 20

# Every ASCII character that is neither digit nor letter parts words; A-Z become a-z.
_WORD_BYTES = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in bytes(range(256)).lower())

Step = Callable[[pa.RecordBatch], dict[str, object]]


def map_batches(frame: DataFrame, start: Callable[[], Step], schema: T.StructType) -> DataFrame:
    """Map Arrow batches to columns of ``schema``.

    ``start`` runs once per task and returns the function for one batch, so
    tokenizers, automata and caches are built once and never outlive a task.
    """
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            rows = max(1, batch.num_rows * BATCH_BYTES // max(batch.nbytes, BATCH_BYTES))
            for at in range(0, batch.num_rows, rows):
                columns = step(batch.slice(at, rows))
                yield pa.RecordBatch.from_arrays(
                    [_column(columns[field.name], field.type) for field in arrow_schema],
                    schema=arrow_schema,
                )

    return frame.mapInArrow(run, schema)


def _column(values: object, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, type=kind)


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The batch's texts, NULL as the empty text."""
    return [text or "" for text in batch.column(name).to_pylist()]


def words_of(text: str) -> list[bytes]:
    """The text's lower-case words: runs of ASCII digits and letters and of all other characters beyond ASCII."""
    return text.encode().translate(_WORD_BYTES).split()


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator needs, under fixed names."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))


def schema_with_id(frame: DataFrame, fields: str, name: str = "id") -> T.StructType:
    """``fields`` (DDL) after the frame's own id column."""
    kind = frame.schema["id"].dataType
    return T.StructType([T.StructField(name, kind), *T.StructType.fromDDL(fields).fields])


def saved(frame: DataFrame) -> DataFrame:
    """The frame computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, so lost executors cost no recomputation
    and generated values such as row numbers stay the same.
    """
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Like :func:`saved` for wide or long tables: written as compressed columns to the shared folder."""
    path = work_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def flagged(rows: DataFrame, keys: DataFrame, columns: list[str], flag: str) -> DataFrame:
    """Adds the boolean ``flag``: true for all rows whose ``columns`` are among ``keys``, and for few others.

    The keys are broadcast as a bitmap of fixed size, 1 MB at any number of
    keys, so that rows can be told apart before a shuffle.
    """
    slot = F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS))
    bitmap = (
        keys.select(slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("bucket_"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits_"))
    )
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits_", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumn("bucket_", F.bitmap_bucket_number(slot))
        .join(F.broadcast(bitmap), "bucket_", "left")
        .withColumn(flag, F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False)))
        .drop("bucket_", "bits_")
    )


def spread_join(rows: DataFrame, groups: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join many rows to one row per key, dealing each key over ``SPREAD`` tasks."""
    part = F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).cast("int")
    copies = groups.withColumn("part_", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.withColumn("part_", part).join(copies, [key, "part_"], how).drop("part_")


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Identifies a document row by id and text, so that a repeated id does no harm."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return F.struct(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"))


def keep_rows(docs: DataFrame, verdicts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``verdicts`` keeps, with the columns of ``docs``.

    ``verdicts`` has one row per document: ``row`` (see :func:`row_key`) and
    ``kept``. Of identical rows, as many stay as were kept: one or none. Only
    the keys of dropped and repeated rows are joined, so a corpus that loses
    few documents is filtered without moving its texts.
    """
    tally = verdicts.groupBy("row").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.col("kept").cast("int")).alias("kept")
    )
    touched = saved(tally.where((F.col("kept") == 0) | (F.col("copies") > 1)))
    key = "row"
    while key in {name.lower() for name in docs.columns}:
        key += "_"
    keyed = docs.withColumn(key, row_key(id_col, text_col))
    single = keyed.join(touched.select(F.col("row").alias(key)), key, "left_anti").drop(key)
    again = touched.where("kept = 1 AND copies > 1").select(F.col("row").alias(key))
    repeated = keyed.join(again, key, "left_semi").dropDuplicates([key]).drop(key)
    return single.unionByName(repeated)
