"""Passages repeated across documents, by MinHash banding of paragraphs.

A repeated passage often stands in the middle of other text, so paragraphs are
not taken from line breaks. A text is cut where the hash of the next words is
the smallest around: the same passage is then cut alike wherever it stands.
"""

from __future__ import annotations

from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastmile.llm.components import connected_components
from lastmile.llm.frames import flagged, id_and_text, map_batches, saved, schema_with_id, stored, texts_of, words_of

SHINGLE_WORDS = 5
REACH = 6  # a cut is the smallest hash among this many words on either side
# Paragraphs per key up to which all pairs of a key are compared.
PAIRWISE_LIMIT = 64
_MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MIX[0])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_MIX[1])
    return values ^ (values >> np.uint64(31))


def bands_for(similarity: float, recall: float = 0.99, rows: int = 3) -> int:
    """How many bands of ``rows`` minima find a pair of that similarity with the given probability."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def paragraphs(word_lists: list[list[bytes]]) -> tuple[np.ndarray, ...]:
    """Cut texts into paragraphs: text number, first word, number of words, hash and shingle hashes of each."""
    sizes = np.fromiter(map(len, word_lists), np.int64, len(word_lists))
    total = int(sizes.sum())
    words = np.fromiter((code for text in word_lists for code in map(crc32, text)), np.uint64, total)
    text_start = np.repeat(np.cumsum(sizes) - sizes, sizes)
    text_end = text_start + np.repeat(sizes, sizes)
    place = np.arange(total)
    shingles = np.zeros(total, dtype=np.uint64)
    for step in range(SHINGLE_WORDS):
        later = np.minimum(place + step, total - 1)
        shingles = mixed(shingles + np.where(place + step < text_end, words[later], np.uint64(0)) + np.uint64(1))
    cut = place == text_start
    smallest = np.ones(total, dtype=bool)
    for step in range(1, REACH + 1):
        before, after = np.maximum(place - step, 0), np.minimum(place + step, total - 1)
        smallest &= (place - step >= text_start) & (shingles < shingles[before])
        smallest &= (place + step >= text_end) | (shingles <= shingles[after])
    starts = np.flatnonzero(cut | smallest)
    lengths = np.diff(np.r_[starts, total])
    texts = np.repeat(np.arange(len(sizes)), sizes)[starts]
    # Shingles that reach into the next paragraph depend on it, unless the paragraph is shorter than one.
    inside = (place - np.repeat(starts, lengths)) <= np.repeat(np.maximum(lengths - SHINGLE_WORDS, 0), lengths)
    within = place - np.repeat(starts, lengths)
    codes = mixed(words + (within.astype(np.uint64) << np.uint64(32)))
    hashes = mixed(np.add.reduceat(codes, starts)) if len(starts) else codes
    short = (shingles >> np.uint64(32)).astype("<u4")[inside]
    bounds = np.r_[0, np.cumsum(np.maximum(lengths - SHINGLE_WORDS, 0) + 1)] if len(starts) else np.zeros(1, np.int64)
    return texts, starts - text_start[starts], lengths, hashes.view(np.int64), short, bounds


def _paragraph_table(docs: DataFrame) -> DataFrame:
    """The paragraphs of all documents; ``number`` tells all texts apart, repeated rows and those without an id too."""
    docs = docs.withColumn("number", F.monotonically_increasing_id())
    schema = schema_with_id(docs, "number long, first_word int, n_words int, hash long, shingles binary")

    def start():
        def step(batch: pa.RecordBatch) -> dict[str, object]:
            texts, first, lengths, hashes, shingles, bounds = paragraphs(list(map(words_of, texts_of(batch))))
            data, cuts = shingles.tobytes(), (4 * bounds).tolist()
            return {
                "id": batch.column("id").take(pa.array(texts)),
                "number": batch.column("number").take(pa.array(texts)),
                "first_word": first.astype(np.int32),
                "n_words": lengths.astype(np.int32),
                "hash": hashes,
                "shingles": list(map(data.__getitem__, map(slice, cuts, cuts[1:]))),
            }

        return step

    return map_batches(docs, start, schema)


def _band_keys(table: DataFrame, similarity: float, rows: int = 3) -> DataFrame:
    """``key`` and ``hash``: paragraphs that share a key have the same smallest hashes in one band."""
    schema = T.StructType.fromDDL("keys array<long>, hash long")
    bands = bands_for(similarity, rows=rows)

    def start():
        def step(batch: pa.RecordBatch) -> dict[str, object]:
            # Copies within a batch are dropped here, so that a passage of many copies fills no key.
            hashes, rows_kept = np.unique(batch.column("hash").to_numpy(), return_index=True)
            data = batch.column("shingles").take(pa.array(rows_kept)).to_pylist()
            sizes = np.fromiter(map(len, data), np.int64, len(data)) // 4
            starts = np.cumsum(sizes) - sizes
            values = np.frombuffer(b"".join(data), dtype="<u4").astype(np.uint64)
            keys = np.empty((len(data), bands), dtype=np.uint64)
            for band in range(bands):
                key = np.full(len(data), band, dtype=np.uint64)
                for row in range(rows):
                    seed = np.uint64((band * rows + row + 1) << 32)
                    key = mixed(key + np.minimum.reduceat(mixed(values | seed), starts))
                keys[:, band] = key
            offsets = pa.array(np.arange(len(data) + 1, dtype=np.int32) * bands)
            return {
                "keys": pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64).ravel())),
                "hash": hashes,
            }

        return step

    # Fewer shingles than this are either all shared or too few to be similar.
    least = int(np.ceil(similarity / (1 - similarity) - 1e-9))
    long_enough = table.where(F.length("shingles") >= 4 * least).select("hash", "shingles")
    return map_batches(long_enough, start, schema).select(F.explode("keys").alias("key"), "hash")


def _similar_paragraphs(table: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that connect different paragraphs whose shingles have at least that Jaccard similarity.

    Paragraphs of a key that few share are compared with each other. A key that
    many share, such as that of a frequent passage's last words with different
    words after them, is left to :func:`_links_by_rare_shingles`.
    """
    whole = Window.partitionBy("key")
    keyed = _band_keys(table, similarity).select(
        "key", "hash", F.min("hash").over(whole).alias("least"), F.max("hash").over(whole).alias("last")
    )
    shared = saved(keyed.where("least <> last").select("key", "hash").distinct())
    wanted = shared.select("hash").distinct()
    near = flagged(table.select("hash", "shingles"), wanted, ["hash"], "wanted").where("wanted")
    sets = near.join(wanted, "hash", "left_semi").groupBy("hash").agg(F.first("shingles").alias("shingles"))
    sets = stored(sets, "shingle-sets")
    crowded = saved(shared.groupBy("key").count().where(F.col("count") > PAIRWISE_LIMIT).select("key"))
    few = shared.join(crowded, "key", "left_anti")
    pairs = few.toDF("key", "a").join(few.toDF("key", "b"), "key").where("a < b").select("a", "b").distinct()
    many = shared.join(crowded, "key", "left_semi").select("hash").distinct()
    dense = _links_by_rare_shingles(sets.join(many, "hash", "left_semi"), similarity)
    return _verified(pairs, sets, similarity).unionByName(dense)


def _links_by_rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """Like :func:`_similar_paragraphs` for the paragraphs in ``sets``, exact and without all pairs of a group.

    Similar sets share one of their rarest shingles: the larger set has it among
    the first ``1 - similarity`` of its shingles, the smaller among even fewer.
    Of the sets that meet in a shingle, each is compared with the smallest one;
    only those unlike it are compared with the others.
    """
    members = saved(_rare_shingles(sets, similarity))
    centres = members.where("home").groupBy("shingle").agg(F.min(F.struct("size", "hash"))["hash"].alias("centre"))
    met = saved(members.join(centres, "shingle"))
    spokes = met.where("hash <> centre").select(F.col("hash").alias("a"), F.col("centre").alias("b")).distinct()
    star = saved(_verified(spokes, sets, similarity))
    linked = star.select(F.col("a").alias("hash"), F.col("b").alias("centre"), F.lit(True).alias("found"))
    is_linked = F.col("found").isNotNull() | (F.col("hash") == F.col("centre"))
    placed = met.join(linked, ["hash", "centre"], "left").withColumn("linked", is_linked)
    placed = saved(placed.select("shingle", "hash", "size", "home", "linked"))
    larger = placed.select("shingle", F.col("hash").alias("a"), F.col("size").alias("size_a"), "linked")
    smaller = placed.where("home").select("shingle", F.col("hash").alias("b"), F.col("size").alias("size_b"), "linked")
    fits = (F.struct("size_b", "b") < F.struct("size_a", "a")) & (F.col("size_b") >= F.col("size_a") * similarity - 1e-9)
    unlike = larger.where("NOT linked").drop("linked").join(smaller.drop("linked"), "shingle")
    others = larger.where("linked").drop("linked").join(smaller.where("NOT linked").drop("linked"), "shingle")
    rest = unlike.unionByName(others).where(fits).select("a", "b").distinct()
    return star.unionByName(_verified(rest, sets, similarity))


def _rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """``shingle``, ``hash``, ``size`` and ``home``: the rarest shingles of each set, but for those no other set has.

    ``home`` marks the shingles by which a set meets those at least as large.
    """
    schema = T.StructType.fromDDL("hash long, size int, shingles array<int>")

    def start():
        def step(batch: pa.RecordBatch) -> dict[str, object]:
            found = [np.unique(np.frombuffer(data, dtype="<i4")) for data in batch.column("shingles").to_pylist()]
            return {"hash": batch.column("hash"), "size": list(map(len, found)), "shingles": found}

        return step

    single = stored(map_batches(sets.select("hash", "shingles"), start, schema), "shingles")
    single = single.select("hash", "size", F.explode("shingles").alias("shingle"))
    counts = single.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    ordered = (
        single.join(counts, "shingle")
        .groupBy("hash", "size")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("common"))
    )
    size, alone = F.col("size"), F.col("size") - F.size("common")
    meets_smaller = size - F.ceil(size * similarity - 1e-9) + 1 - alone
    meets_larger = size - F.ceil(size * (2 * similarity / (1 + similarity)) - 1e-9) + 1 - alone
    return (
        ordered.withColumn("homes", meets_larger)
        .withColumn("first", F.slice("common", F.lit(1), F.greatest(meets_smaller, F.lit(0)).cast("int")))
        .select("hash", "size", "homes", F.posexplode("first"))
        .select(F.col("col.shingle").alias("shingle"), "hash", "size", (F.col("pos") < F.col("homes")).alias("home"))
    )


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar."""
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    schema = T.StructType.fromDDL("a long, b long")

    def start():
        def step(batch: pa.RecordBatch) -> dict[str, object]:
            left, right = (batch.column(side).to_pylist() for side in ("left", "right"))
            keep = pa.array(map(_are_similar, left, right, repeat(similarity)), type=pa.bool_())
            return {name: batch.column(name).filter(keep) for name in ("a", "b")}

        return step

    return map_batches(both, start, schema)


def _are_similar(left: bytes, right: bytes, similarity: float) -> bool:
    first, second = (set(np.frombuffer(side, dtype="<u4").tolist()) for side in (left, right))
    return len(first & second) >= similarity * len(first | second)


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8, min_words: int = 12
) -> DataFrame:
    """Passages that stand in several documents, at least ``min_words`` words long.

    Returns one row per passage and document: ``id``, ``first_word`` (counted
    from 0), ``n_words``, ``component_id`` and ``kept``. Paragraphs are the same
    when they are identical or their five-word shingles have a Jaccard
    similarity of at least ``similarity``; paragraphs connected in this way
    form a component, which stays in the document with the smallest id. Each row
    without an id is a document of its own, after all those with one. Adjacent
    paragraphs of a text with the same verdict are one passage. NULL and empty
    texts have none; repeats within one document only, repeated rows included,
    do not count (a row that is stored twice has each of its passages twice), nor do runs of one repeated word, which offer no place to cut.
    """
    table = stored(_paragraph_table(id_and_text(docs, id_col, text_col)), "paragraphs")
    links = saved(_similar_paragraphs(table, similarity))
    roots = connected_components(links).withColumnRenamed("node", "hash")
    ends = ["least", "last", "least_row", "last_row"]
    row = F.when(F.col("id").isNull(), F.col("number"))
    found = table.groupBy("hash").agg(
        F.min("id").alias("least"), F.max("id").alias("last"), F.min(row).alias("least_row"), F.max(row).alias("last_row")
    )
    near = found.join(roots, "hash")
    merged = near.groupBy("root").agg(*((F.min if "least" in end else F.max)(end).alias(end) for end in ends))
    single = found.join(roots.select("hash"), "hash", "left_anti").withColumn("root", F.col("hash"))
    several = near.select("hash", "root").join(merged, "root")
    names = ["hash", "root", *ends]
    in_several = "least <> last OR least_row <> last_row OR (least IS NOT NULL AND least_row IS NOT NULL)"
    repeated = saved(single.select(names).unionByName(several.select(names)).where(in_several).drop("last", "last_row"))
    # Both sides are dealt out for this join alone, so that adaptive execution can split a frequent passage.
    places = flagged(table.select("id", "number", "first_word", "n_words", "hash"), repeated, ["hash"], "wanted").where("wanted")
    marked = places.join(repeated, "hash").select(
        "id", "number", "first_word", "n_words", "root", F.expr("id <=> least AND (id IS NOT NULL OR number = least_row)").alias("kept")
    )
    by_text = Window.partitionBy("number").orderBy("first_word")
    end_before = F.lag(F.col("first_word") + F.col("n_words")).over(by_text)
    goes_on = (end_before == F.col("first_word")) & (F.lag("kept").over(by_text) == F.col("kept"))
    opens = F.when(goes_on, 0).otherwise(1)
    runs = marked.withColumn("opens", opens).withColumn("run", F.sum("opens").over(by_text))
    return (
        runs.groupBy("id", "number", "run")
        .agg(
            F.min("first_word").alias("first_word"),
            F.sum("n_words").alias("n_words"),
            F.min_by("root", "first_word").alias("component_id"),
            F.first("kept").alias("kept"),
        )
        .where(F.col("n_words") >= min_words)
        .drop("number", "run")
    )
