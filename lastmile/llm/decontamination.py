"""Benchmark items in documents, by latent semantic retrieval.

Passages of all documents and the benchmark items become TF-IDF vectors over the
benchmark's words; no other word can bring a passage closer to an item. A
randomised singular value decomposition of all passages, summed up over the
cluster, gives the latent space. Windows of all documents are compared with the
items there, save those that lack too many of an item's words to match it in any
order. The longest common subsequence of words and a check of the item's answer
then tell copies and paraphrases from chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastmile.llm.frames import id_and_text, map_batches, saved, schema_with_id, texts_of, words_of

PASSAGE_WORDS = 32
RANK = 32
ITEMS_PER_BLOCK = 2_000
WORDS_AT_ONCE = 1 << 17  # bounds the arrays of a search
MARKS = 512  # bits that stand for the words of a window
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


@dataclass(frozen=True)
class Thresholds:
    """What makes a passage a leak: shares of an item's words found in order."""

    cosine: float = 0.0  # in the latent space, for a passage to be compared
    paraphrase: float = 0.6  # of the item, if the answer is found too
    answer: float = 0.8  # of the item's answer
    copy: float = 0.8  # of the item, whatever the answer


@dataclass
class Items:
    """A block of benchmark items as word numbers, with the latent space to find them in."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: dict[bytes, int]
    space: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))  # word number to weighted latent vector
    vectors: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, answer_col: str | None) -> Iterator[Items]:
    """The benchmark in blocks of bounded size.

    Unless a column gives it, an item's answer is its last sentence, or the last
    quarter of its words if it has no other sentence.
    """
    answer = F.col(answer_col) if answer_col else F.lit(None)
    rows = benchmark.select(
        F.col(item_col).alias("id"), F.col(text_col).alias("text"), answer.cast("string").alias("answer")
    ).toLocalIterator()
    while block := list(islice(rows, ITEMS_PER_BLOCK)):
        vocabulary: dict[bytes, int] = {}
        items = Items([], [], [], vocabulary)
        for row in block:
            words = words_of((row["text"] or "").lower())
            if words:
                *before, last = _SENTENCE_END.split(row["text"].strip())
                closing = words_of(last.lower()) if before else words[len(words) * 3 // 4 :]
                answer_words = words_of(row["answer"].lower()) if row["answer"] else closing
                for text, into in ((words, items.words), (answer_words, items.answers)):
                    into.append(np.array([vocabulary.setdefault(word, len(vocabulary)) for word in text], dtype=np.int32))
                items.ids.append(row["id"])
        if items.ids:
            yield items


def _coded(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document as its words' numbers, -1 for words that no item has."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = np.dtype("<i2" if len(vocabulary) < 1 << 15 else "<i4")

    def start():
        number = shared.value.get

        def step(batch: pa.RecordBatch) -> dict[str, object]:
            codes = []
            for text in texts_of(batch):
                words = words_of(text.lower())  # also letters beyond ASCII
                codes.append(np.fromiter(map(number, words, repeat(-1)), kind, len(words)).tobytes())
            return {"id": batch.column("id"), "codes": codes}

        return step

    return map_batches(docs, start, schema_with_id(docs, "codes binary"))


def _passage_terms(batch: pa.RecordBatch, kind: np.dtype, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage number, word number and count for the benchmark's words in consecutive passages."""
    data = batch.column("codes").to_pylist()
    lengths = np.fromiter(map(len, data), np.int64, len(data)) // kind.itemsize
    codes = np.frombuffer(b"".join(data), dtype=kind)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    passage = np.cumsum(place % PASSAGE_WORDS == 0) - 1
    known = codes >= 0
    entries, counts = np.unique(passage[known] * size + codes[known], return_counts=True)
    return entries // size, entries % size, counts


def _inverse_frequencies(coded: DataFrame, kind: np.dtype, size: int) -> np.ndarray:
    schema = T.StructType.fromDDL("word int, n long")

    def start():
        def step(batch: pa.RecordBatch) -> dict[str, object]:
            passages, words, _ = _passage_terms(batch, kind, size)
            counts = np.bincount(words, minlength=size)
            seen = np.flatnonzero(counts)
            total = len(np.unique(passages))
            return {"word": np.r_[seen, -1].astype(np.int32), "n": np.r_[counts[seen], total]}

        return step

    rows = map_batches(coded.select("codes"), start, schema).groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {row["word"]: row["n"] for row in rows}
    counts = np.array([found.get(word, 0) for word in range(size)])
    return np.log((1 + found.get(-1, 0)) / (1 + counts)) + 1


def latent_space(coded: DataFrame, kind: np.dtype, weights: np.ndarray, rank: int = RANK, seed: int = 7) -> np.ndarray:
    """Right singular vectors of the passages' TF-IDF matrix, by one pass over the passages.

    With random directions G, the cluster sums up A'AG for the matrix A of all
    passages; the decomposition follows from this sketch, which has one row per
    benchmark word, whatever the number of passages.
    """
    size = len(weights)
    directions = np.random.default_rng(seed).standard_normal((size, min(rank + 8, size)))
    columns = directions.shape[1]
    schema = T.StructType.fromDDL("word int, sketch array<double>")

    def start():
        def step(batch: pa.RecordBatch) -> dict[str, object]:
            passages, words, counts = _passage_terms(batch, kind, size)
            if not len(words):
                return {"word": [], "sketch": []}
            values = counts * weights[words]
            starts = np.flatnonzero(np.r_[True, passages[1:] != passages[:-1]])
            row = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(words)]))
            values /= np.sqrt(np.add.reduceat(values**2, starts))[row]
            sketch = np.zeros((size, columns))
            for column in range(columns):
                projected = np.add.reduceat(values * directions[words, column], starts)
                sketch[:, column] = np.bincount(words, weights=values * projected[row], minlength=size)
            seen = np.unique(words)
            return {"word": seen.astype(np.int32), "sketch": list(sketch[seen])}

        return step

    total = F.array(*(F.sum(F.col("sketch")[column]) for column in range(columns)))
    sketch = np.zeros((size, columns))
    for part in map_batches(coded.select("codes"), start, schema).groupBy("word").agg(total.alias("sketch")).collect():
        sketch[part["word"]] = part["sketch"]
    core = directions.T @ sketch
    scale, turn = np.linalg.eigh((core + core.T) / 2)
    useful = scale > max(scale.max(), 0) * 1e-9
    if not useful.any():
        return directions[:, :1] * 0
    vectors, _, _ = np.linalg.svd(sketch @ (turn[:, useful] / np.sqrt(scale[useful])), full_matrices=False)
    return vectors[:, :rank]


def common_subsequence(masks: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence of ``words`` and an item given as bit masks of its words' places."""
    full = (1 << length) - 1
    open_places = full
    for word in words:
        hits = open_places & masks.get(word, 0)
        if hits:
            open_places = ((open_places + hits) | (open_places - hits)) & full
    return length - open_places.bit_count()


def _masks(words: np.ndarray) -> dict[int, int]:
    masks: dict[int, int] = {}
    for place, word in enumerate(words.tolist()):
        masks[word] = masks.get(word, 0) | 1 << place
    return masks


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class Sized:
    """Items of about the same length: their numbers, the least words to find of each and its words by mark."""

    length: int
    numbers: np.ndarray
    least: np.ndarray
    marks: np.ndarray


def by_size(items: Items, share: float) -> list[Sized]:
    """The items grouped by length, each group up to 1.4 times as long as the one before."""
    sizes = np.array(list(map(len, items.words)))
    lengths = np.ceil(2 ** (np.ceil(2 * np.log2(np.maximum(sizes, 8))) / 2)).astype(np.int64)
    groups = []
    for length in np.unique(lengths).tolist():
        numbers = np.flatnonzero(lengths == length)
        marks = np.stack([np.bincount(items.words[number] % MARKS, minlength=MARKS) for number in numbers])
        least = share * sizes[numbers] - 1e-3
        groups.append(Sized(length, numbers, least, marks.astype(np.float32)))
    return groups


def possible_windows(codes: np.ndarray, lengths: np.ndarray, group: Sized) -> tuple[np.ndarray, ...]:
    """Text, first word and item of all windows that may hold enough of an item's words.

    Windows are three times as long as the items and begin at each multiple of
    their length. Words that share a mark may let a window in, but keep none out.
    """
    blocks = -(-lengths // group.length)
    texts = np.repeat(np.arange(len(lengths)), blocks)
    within = np.arange(len(texts)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = (np.cumsum(lengths) - lengths)[texts] + within * group.length
    block = np.repeat(np.arange(len(texts)), np.diff(np.r_[starts, len(codes)]))
    known = codes >= 0
    marks = np.zeros((len(texts), MARKS), dtype=bool)
    marks[block[known], codes[known] % MARKS] = True
    held = marks.copy()
    for step in (1, 2):
        inside = np.flatnonzero(within + step < blocks[texts])
        held[inside] |= marks[inside + step]
    whole = np.flatnonzero((within == 0) | (within + 2 < blocks[texts]))
    window, item = np.nonzero(held[whole].astype(np.float32) @ group.marks.T >= group.least)
    return texts[whole[window]], within[whole[window]] * group.length, group.numbers[item]


def _parts(texts: list[np.ndarray], overlap: int) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """Text number, first word and words of pieces, together about ``WORDS_AT_ONCE`` words; long texts overlap."""
    part, total = [], 0
    for number, text in enumerate(texts):
        for at in range(0, max(len(text) - overlap, 1), WORDS_AT_ONCE):
            piece = text[at : at + WORDS_AT_ONCE + overlap]
            if len(piece):
                part.append((number, at, piece))
                total += len(piece)
            if total >= WORDS_AT_ONCE:
                yield part
                part, total = [], 0
    if part:
        yield part


def _search(coded: DataFrame, items: Items, kind: np.dtype, limits: Thresholds) -> DataFrame:
    """Windows near an item in the latent space, verified; the best place per document and item."""
    schema = schema_with_id(coded, "item_number int, similarity double, overlap double, first_word int")
    shared = coded.sparkSession.sparkContext.broadcast(items)

    def start():
        items = shared.value
        masks = [(_masks(words), _masks(answer)) for words, answer in zip(items.words, items.answers, strict=True)]
        groups = by_size(items, min(limits.paraphrase, limits.copy))

        def leaks(texts: list[np.ndarray]) -> dict[tuple[int, int], tuple[float, float, int]]:
            best: dict[tuple[int, int], tuple[float, float, int]] = {}
            for part in _parts(texts, 3 * groups[-1].length):
                codes = np.concatenate([piece for _, _, piece in part])
                lengths = np.array([len(piece) for _, _, piece in part])
                for group in groups:
                    possible = possible_windows(codes, lengths, group)
                    for piece, first, item in zip(*(column.tolist() for column in possible), strict=True):
                        doc, at, text = part[piece]
                        window = text[first : first + 3 * group.length]
                        cosine = float(_unit(items.space[window].sum(axis=0)) @ items.vectors[item])
                        if cosine < limits.cosine:
                            continue
                        size, words = len(items.words[item]), window.tolist()
                        overlap = common_subsequence(masks[item][0], size, words) / size
                        if overlap < limits.paraphrase or overlap <= best.get((doc, item), (0, 0, 0))[1]:
                            continue
                        length = len(items.answers[item])
                        found = common_subsequence(masks[item][1], length, words) / length if length else 0.0
                        if overlap >= limits.copy or found >= limits.answer:
                            best[doc, item] = (cosine, overlap, at + first)
            return best

        def step(batch: pa.RecordBatch) -> dict[str, object]:
            texts = [np.frombuffer(data, dtype=kind) for data in batch.column("codes").to_pylist()]
            found = [(doc, item, *leak) for (doc, item), leak in leaks(texts).items()]
            rows, numbers, similarity, overlap, first = zip(*found, strict=True) if found else ([],) * 5
            return {
                "id": batch.column("id").take(pa.array(rows, type=pa.int64())),
                "item_number": list(numbers),
                "similarity": list(similarity),
                "overlap": list(overlap),
                "first_word": list(first),
            }

        return step

    return map_batches(coded, start, schema)


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """One row per document and benchmark item that it holds, as a copy or a paraphrase.

    Returns ``id``, ``item_id``, ``similarity`` (latent cosine), ``overlap`` (share
    of the item's words found in order) and ``first_word``, about where the passage begins.
    The items are searched for in blocks, each against all documents. Texts and
    items without words match nothing; repeated rows and items are reported as
    often as they occur.
    """
    rows = id_and_text(docs, id_col, text_col)
    kind = benchmark.schema[item_col].dataType
    results = []
    for items in _blocks(benchmark, item_col, item_text_col, answer_col):
        code_kind = np.dtype("<i2" if len(items.vocabulary) < 1 << 15 else "<i4")
        coded = saved(_coded(rows, items.vocabulary))
        weights = _inverse_frequencies(coded, code_kind, len(items.vocabulary))
        space = latent_space(coded, code_kind, weights) * weights[:, None]
        items.space = np.vstack([space, np.zeros((1, space.shape[1]))]).astype(np.float32)  # -1: no word
        items.vectors = _unit(np.stack([items.space[words].sum(axis=0) for words in items.words]))
        names = docs.sparkSession.createDataFrame(
            list(enumerate(items.ids)), T.StructType([T.StructField("item_number", T.IntegerType()), T.StructField("item_id", kind)])
        )
        found = _search(coded, items, code_kind, limits)
        results.append(found.join(F.broadcast(names), "item_number").drop("item_number"))
    if not results:
        empty = schema_with_id(rows, "item_id string, similarity double, overlap double, first_word int")
        empty["item_id"].dataType = kind
        return docs.sparkSession.createDataFrame([], empty)
    return reduce(DataFrame.unionByName, results).select("id", "item_id", "similarity", "overlap", "first_word")
