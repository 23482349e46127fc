"""Exact duplicate documents by progressive refinement, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.frames import flagged, id_and_text, saved, spread_join

PREFIX_CHARS = 256


def squeezed(text: Column) -> Column:
    """The text without ASCII white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", "")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest_all: bool = False
) -> DataFrame:
    """Per document row: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are equal when they are identical without ASCII white space; NULL is
    the empty text. Rows are grouped by length and by a hash of their first
    characters, and only rows of groups that hold several are hashed in full.
    Of equal texts the row with the most characters stays, then the smallest id
    (NULL first), then one of the identical rows. ``digest`` is the SHA-256 of
    the squeezed text, NULL for texts that were settled without reading them in
    full unless ``digest_all`` asks for every row's.
    """
    text = squeezed(F.col("text"))
    rows = id_and_text(docs, id_col, text_col).select(
        "id", "text", F.length(text).alias("size"), F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("prefix_hash")
    )
    groups = rows.groupBy("size", "prefix_hash").count().where("count > 1")
    digest = F.unhex(F.sha2(text, 256))
    marks = saved(
        flagged(rows, groups, ["size", "prefix_hash"], "contested").select(
            "id",
            F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
            "contested",
            (digest if digest_all else F.when(F.col("contested"), digest)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    first = F.min(F.struct((-F.col("n_chars")).alias("shorter"), "id", "row"))
    contested = marks.where("contested")
    groups = contested.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
    shared = spread_join(contested, groups, "digest").select(
        "id",
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "digest",
    )
    alone = marks.where("NOT contested").select(
        "id",
        F.col("id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "digest",
    )
    return shared.unionByName(alone)
