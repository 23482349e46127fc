"""Cross-entropy difference between a target and a background language model.

Both models count the same n-grams of bytes of the lower-case UTF-8 texts: one
over the texts of a target set, one over all texts. A document whose loss under
the target model is lower than under the background model resembles the target set.

The counts stay in a distributed table that holds every n-gram seen. Only the
losses of the most frequent ones, at most ``FREQUENT``, are sent to all tasks;
documents meet those of their other n-grams in a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastmile.llm.frames import id_and_text, map_batches, saved, schema_with_id, stored

ORDER = 5
FREQUENT = 1 << 20
START = 0xFF  # stands before a text's first byte; UTF-8 never uses it
MODELS = ("target", "background")


@dataclass(frozen=True)
class FrequentLosses:
    """Frequent n-grams in ascending order, and the loss in nats of each under either model."""

    grams: np.ndarray
    target: np.ndarray
    background: np.ndarray


@dataclass(frozen=True)
class LanguageModels:
    """How often either model saw each n-gram (``gram``, ``target``, ``background``), and the losses of the frequent ones."""

    counts: DataFrame
    frequent: FrequentLosses


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in lower case (A-Z), and the length of each text."""
    texts = [(text or "").encode().lower() for text in column.to_pylist()]
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.fromiter(map(len, texts), np.int64, len(texts))


def ngrams(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each byte as a number, its last byte lowest; ``START`` fills up a text's first ones."""
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    grams = data.astype(np.int64)
    for back in range(1, ORDER):
        earlier = np.full(len(data), START, dtype=np.int64)
        earlier[back:] = data[:-back]
        grams |= np.where(place >= back, earlier, START) << (8 * back)
    return grams


def _distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams, and which of them stands at each place."""
    encoded = pa.array(grams).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def count_ngrams(docs: DataFrame) -> DataFrame:
    """Every n-gram of all texts with its places in the target set and in all texts."""
    schema = T.StructType.fromDDL("gram long, target long, background long")

    def start():
        def step(batch: pa.RecordBatch) -> dict[str, object]:
            data, lengths = _joined(batch.column("text"))
            grams, places = _distinct(ngrams(data, lengths))
            chosen = np.repeat(np.array(batch.column("target").to_pylist(), dtype=bool), lengths)
            target = np.bincount(places[chosen], minlength=len(grams))
            return {"gram": grams, "target": target, "background": np.bincount(places, minlength=len(grams))}

        return step

    counted = map_batches(docs.select("text", "target"), start, schema)
    return counted.groupBy("gram").agg(*[F.sum(name).alias(name) for name in MODELS])


def ngram_losses(grams: DataFrame, counts: DataFrame, strength: float = 5.0) -> DataFrame:
    """Negative log probability of each n-gram's last byte under either model, smoothed by the next shorter n-grams.

    ``grams`` holds different n-grams in the column ``gram``; they need not be among the counted ones.
    """
    shorter = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        ending = F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1)).alias("gram")
        shorter[order] = shorter[order + 1].groupBy(ending).agg(*[F.sum(name).alias(name) for name in MODELS])
    found = grams.select("gram", *[F.lit(1 / 256).alias(f"{name}_chance") for name in MODELS])
    for order in range(1, ORDER + 1):
        ending = F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1))
        seen = shorter[order].withColumnRenamed("gram", "ending_")
        before = seen.groupBy(F.shiftright("ending_", 8).alias("before_")).agg(
            *[F.sum(name).alias(f"{name}_before") for name in MODELS]
        )
        joined = (
            found.withColumns({"ending_": ending, "before_": F.shiftright(ending, 8)})
            .join(seen, "ending_", "left")
            .join(before, "before_", "left")
        )
        chances = [
            (F.coalesce(name, F.lit(0)) + strength * F.col(f"{name}_chance"))
            / (F.coalesce(f"{name}_before", F.lit(0)) + strength)
            for name in MODELS
        ]
        found = joined.select("gram", *[chance.alias(f"{name}_chance") for name, chance in zip(MODELS, chances)])
    return found.select("gram", *[(-F.log(f"{name}_chance")).alias(name) for name in MODELS])


def _least_frequency(counts: DataFrame, most: int) -> float:
    """The frequency from which on at most ``most`` n-grams are counted, from their numbers in classes of frequency."""
    frequency = F.floor(F.log2("background") * 8).cast("int").alias("class")
    least, held = float("inf"), 0
    for row in sorted(counts.groupBy(frequency).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        least = row["class"]
    return least


def fit_losses(docs: DataFrame, frequent: int = FREQUENT) -> LanguageModels:
    """Both models from ``text`` and the boolean ``target`` of all documents.

    Every n-gram of every text is counted. At most ``frequent`` of them reach the driver.
    """
    counts = saved(count_ngrams(docs))
    often = counts.where(F.floor(F.log2("background") * 8) >= F.lit(_least_frequency(counts, frequent)))
    losses = ngram_losses(often.select("gram"), counts).toArrow().sort_by("gram")
    # One more than any n-gram ends the list, so that each search in it finds a place.
    grams = np.append(losses.column("gram").to_numpy(), 1 << 8 * ORDER)
    tables = [np.append(losses.column(name).to_numpy(), 0.0).astype(np.float32) for name in MODELS]
    return LanguageModels(counts, FrequentLosses(grams, *tables))


def score_documents(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``id``, ``n_tokens`` (bytes), the mean losses and their difference ``score``.

    ``score`` is the target loss less the background loss per token: the lower,
    the closer to the target set. Empty and NULL texts have no tokens and score 0.
    """
    rows = id_and_text(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    shared = docs.sparkSession.sparkContext.broadcast(models.frequent)
    fields = "row long, n_tokens long, target double, background double, others array<long>"

    def start():
        tables = shared.value

        def step(batch: pa.RecordBatch) -> dict[str, object]:
            data, lengths = _joined(batch.column("text"))
            grams, places = _distinct(ngrams(data, lengths))
            at = np.searchsorted(tables.grams, grams)
            known = tables.grams[at] == grams
            ends = np.cumsum(lengths)
            sums = {}
            for name in MODELS:
                running = np.r_[0.0, np.cumsum(np.where(known, getattr(tables, name)[at], 0.0)[places])]
                sums[name] = running[ends] - running[ends - lengths]
            other = ~known[places]
            until = np.r_[0, np.cumsum(other)][np.r_[0, ends]]
            others = pa.ListArray.from_arrays(until.astype(np.int32), grams[places[other]])
            return {"id": batch.column("id"), "row": batch.column("row"), "n_tokens": lengths, "others": others, **sums}

        return step

    first = stored(map_batches(rows, start, schema_with_id(rows, fields)), "losses")
    open_grams = first.where(F.size("others") > 0).select("row", F.explode("others").alias("gram"))
    sums = {name: F.col(name) for name in MODELS}
    if not open_grams.isEmpty():
        losses = ngram_losses(open_grams.select("gram").distinct(), models.counts)
        rest = open_grams.join(losses, "gram").groupBy("row").agg(*[F.sum(name).alias(f"{name}_rest") for name in MODELS])
        first = first.join(rest, "row", "left")
        sums = {name: F.col(name) + F.coalesce(f"{name}_rest", F.lit(0.0)) for name in MODELS}
    target, background = (sums[name] / F.greatest("n_tokens", F.lit(1)) for name in MODELS)
    return first.select(
        "id",
        "n_tokens",
        target.alias("target_loss"),
        background.alias("background_loss"),
        (target - background).alias("score"),
    )
