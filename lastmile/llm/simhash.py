"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy keys."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastmile.llm.components import connected_components
from lastmile.llm.frames import id_and_text, map_batches, saved, schema_with_id, spread_join, texts_of
from lastmile.llm.golay import nearby_codewords

HASH_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
# Fingerprints per key up to which all pairs of a key are compared.
PAIRWISE_LIMIT = 64
_CHUNK = 1 << 16


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are separated by ASCII white space and A-Z are lower-cased. A text of
    fewer words is one shingle; a text without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return _majority([b" ".join(words)], 1)
    shingles = map(b" ".join, zip(*(islice(words, start, None) for start in range(shingle_words))))
    return _majority(shingles, len(words) - shingle_words + 1)


def _majority(shingles, total: int) -> int:
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, _CHUNK):
        part = np.fromiter(islice(hashes, _CHUNK), dtype="<u8", count=min(_CHUNK, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys by which fingerprints that differ in at most two bits meet.

    Two differing bits leave one of three segments equal, and the segment after
    it with at most one difference for at least one choice of the equal one. A
    key joins the equal segment with a codeword index of the next. Returns the
    probing keys (18 per fingerprint, -1 for none) and the home keys (3).
    """
    words = prints.view(np.uint64)
    parts = [(words >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    probes = []
    for which in range(3):
        near = nearby_codewords(parts[(which + 1) % 3])
        exact = (which << 34) | (parts[which] << 12)
        probes.append(np.where(near < 0, -1, exact[:, None] | near))
    return np.hstack(probes), np.stack([probe[:, 0] for probe in probes], axis=1)


def close_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` within ``max_bits`` (at most 2).

    Keys held by few fingerprints are joined and each pair verified. Keys held by
    many are resolved without pairs: fingerprints within two bits of each other
    share a word that differs from both in at most one bit, so each is linked to
    the smallest fingerprint around such a word.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2: the keys guarantee no more")
    fields = T.StructType.fromDDL("fp long, probes array<long>, homes array<long>")

    def start():
        def step(batch: pa.RecordBatch) -> dict[str, object]:
            probes, homes = fuzzy_keys(batch.column("fp").to_numpy(zero_copy_only=False))
            return {"fp": batch.column("fp"), "probes": [row[row >= 0] for row in probes], "homes": list(homes)}

        return step

    keyed = saved(map_batches(prints.select("fp"), start, fields))
    homes = keyed.select(F.explode("homes").alias("key"), F.col("fp").alias("b"))
    probes = keyed.select(F.explode("probes").alias("key"), F.col("fp").alias("a"))
    crowded = saved(homes.groupBy("key").count().where(F.col("count") > PAIRWISE_LIMIT).select("key"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = (
        probes.join(homes.join(crowded, "key", "left_anti"), "key")
        .where((F.col("a") != F.col("b")) & (distance <= max_bits))
        .select("a", "b")
    )
    dense = homes.join(crowded, "key", "left_semi").select(F.col("b").alias("fp"))
    dense = dense.unionByName(probes.join(crowded, "key", "left_semi").select(F.col("a").alias("fp"))).distinct()
    return pairs.unionByName(_links_around_words(dense, max_bits))


def _links_around_words(prints: DataFrame, max_bits: int) -> DataFrame:
    if max_bits == 0:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)))
    around = prints.select("fp", F.explode(flips).alias("flip")).select(
        "fp", "flip", F.col("fp").bitwiseXOR(F.col("flip")).alias("word")
    )
    if max_bits == 1:  # the shared word must be one of the two fingerprints itself
        centres = prints.select(F.col("fp").alias("word"))
        return around.where("flip <> 0").join(centres, "word").select(F.col("fp").alias("a"), F.col("word").alias("b"))
    least = around.groupBy("word").agg(F.min("fp").alias("b"), F.max("fp").alias("last")).where("b <> last")
    return around.join(least, "word").where("fp <> b").select(F.col("fp").alias("a"), "b").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Per document its ``id``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id reachable over fingerprints that differ
    in at most ``max_bits`` bits, the document's own included. Empty and NULL
    texts have fingerprint zero and are linked like any other; repeated rows
    are returned as often as they occur; a NULL id is returned and never
    chosen while its component has another.
    """
    rows = id_and_text(docs, id_col, text_col)

    def start():
        def step(batch: pa.RecordBatch) -> dict[str, object]:
            prints = np.array([fingerprint(text, shingle_words) for text in texts_of(batch)], dtype=np.uint64)
            return {"id": batch.column("id"), "fp": prints.view(np.int64)}

        return step

    prints = saved(map_batches(rows, start, schema_with_id(rows, "fp long")))
    distinct = saved(prints.groupBy("fp").agg(F.min("id").alias("first_id")))
    roots = connected_components(close_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fp")
    linked = distinct.join(roots, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    components = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = linked.join(components, "root").select("fp", "component_id")
    return spread_join(prints, classes, "fp").select("id", F.col("fp").alias("fingerprint"), "component_id")
