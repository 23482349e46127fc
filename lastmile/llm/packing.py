"""Best-fit packing of tokenised documents into sequences by minimum bin slack."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.llm.frames import id_and_text, map_batches, saved, schema_with_id, texts_of

# Rows of one length that one task numbers at a time.
ROWS_PER_PART = 20_000
_CACHED_WORDS = 400_000
# A lone space between two characters that are not white space always starts a new word.
_BREAK = re.compile(r"(?<=\S) (?=\S)")
_DOUBLE = re.compile(r"\s\s")
# Where a byte-level tokenizer cuts a text before it merges bytes.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary's tokens as bytes; byte-level vocabularies spell unprintable bytes as later characters."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + at): byte for at, byte in enumerate(others)}
    return {bytes(byte_of[char] for char in token): number for token, number in vocabulary.items()}


def word_encoder(tokenizer_path: str) -> Callable[[list[str]], list[bytes]]:
    """Token ids of texts as little-endian 32-bit integers, each different word encoded once.

    A byte-level tokenizer never joins characters across a lone space, so a
    text's ids are those of its words in order, each with the space before it.
    Words are encoded together by a faster encoder with the tokenizer's own
    vocabulary; texts that hold one of its special strings are left to the
    tokenizer itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    vocabulary = {token: at for token, at in tokenizer.get_vocab().items() if token not in special}
    encoder = tiktoken.Encoding(
        "words", pat_str=PRE_TOKENS, mergeable_ranks=_byte_ranks(vocabulary), special_tokens={}
    )
    opens_word = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    opens_word[[at for token, at in vocabulary.items() if token[0] == "Ġ"]] = True
    known: dict[str, bytes] = {}

    def ids(piece: str) -> bytes:
        return encoder.encode_to_numpy(piece).astype("<u4").tobytes()

    def learn(words: list[str]) -> None:
        known.update((word, ids(" " + word)) for word in words if " " in word)
        plain = [word for word in words if " " not in word]
        if plain:
            found = encoder.encode_to_numpy(" " + " ".join(plain)).astype("<u4")
            cuts = (4 * np.flatnonzero(opens_word[found])).tolist() + [4 * len(found)]
            data = found.tobytes()
            known.update(zip(plain, map(data.__getitem__, map(slice, cuts, cuts[1:])), strict=True))

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > _CACHED_WORDS:
            known.clear()
        split = [
            _BREAK.split(text) if text[:1] == " " or text[-1:] == " " or _DOUBLE.search(text) else text.split(" ")
            for text in texts
        ]
        firsts = [ids(words.pop(0)) for words in split]
        learn(list(set().union(*split) - known.keys()))
        coded = [first + b"".join(map(known.__getitem__, words)) for first, words in zip(firsts, split, strict=True)]
        for row, text in enumerate(texts):
            if any(string in text for string in special):
                coded[row] = np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return coded

    return encode


def _pieces(docs: DataFrame, tokenizer_path: str, size: int, end_id: int) -> DataFrame:
    """Each document's ids, ended by ``end_id``, cut so that all pieces but the first are full."""
    fields = "piece int, start long, length long, ids_crc32 long"
    end = np.array([end_id], dtype="<u4").tobytes()

    def start():
        encode = word_encoder(tokenizer_path)

        def step(batch: pa.RecordBatch) -> dict[str, object]:
            owner, piece, starts, lengths, sums = [], [], [], [], []
            for row, data in enumerate(encode(texts_of(batch))):
                data += end
                total = len(data) // 4
                at, stop, number = 0, (total - 1) % size + 1, 0
                while at < total:
                    owner.append(row)
                    piece.append(number)
                    starts.append(at)
                    lengths.append(stop - at)
                    sums.append(zlib.crc32(data[4 * at : 4 * stop]))
                    at, stop, number = stop, stop + size, number + 1
            ids = batch.column("id").take(pa.array(owner, type=pa.int64()))
            return {"id": ids, "piece": piece, "start": starts, "length": lengths, "ids_crc32": sums}

        return step

    return map_batches(docs, start, schema_with_id(docs, fields))


def fill_bins(counts: dict[int, int], size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Pack ``counts[length]`` items of each length; returns (times, [(length, items per bin)]).

    Each bin takes the largest remaining length and the combination of the
    other lengths that leaves the least slack, found by subset sums held as the
    bits of one integer. The combination is used as often as the items allow,
    so the work depends on the number of different lengths, not of items.
    """
    left = {length: count for length, count in counts.items() if count}
    bins = []
    while left:
        largest = max(left)
        chosen = {largest: 1}
        for length in _fullest(left, largest, size - largest):
            chosen[length] = chosen.get(length, 0) + 1
        times = min(left[length] // number for length, number in chosen.items())
        for length, number in chosen.items():
            left[length] -= times * number
            if not left[length]:
                del left[length]
        bins.append((times, sorted(chosen.items(), reverse=True)))
    return bins


def _fullest(left: dict[int, int], taken: int, room: int) -> list[int]:
    """Lengths, as often as available, whose sum comes closest to ``room`` without exceeding it."""
    reach = 1  # bit s: some combination sums to s
    within = (1 << (room + 1)) - 1
    steps: list[tuple[int, int]] = []
    for length in sorted((length for length in left if length <= room), reverse=True):
        for _ in range(min(left[length] - (length == taken), room // length)):
            steps.append((length, reach))
            wider = (reach | reach << length) & within
            if wider == reach:
                steps.pop()
                break
            reach = wider
            if reach >> room & 1:
                break
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` tokens as the method finds.

    A document is its token ids and ``end_id``; an empty or NULL text is just
    that. Longer documents are cut into full pieces, of which the first may be
    shorter. Returns per piece: ``id``, ``piece``, ``start`` (its document's
    tokens before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Repeated rows and ids are packed as often as they occur.

    Only the number of pieces per length, at most ``size`` figures, is needed to
    choose the combinations. Pieces of a length are interchangeable: they are
    numbered in bounded parts and take the places of their length in order.
    """
    rows = id_and_text(docs, id_col, text_col)
    pieces = saved(
        _pieces(rows, tokenizer_path, size, end_id).withColumn("row", F.monotonically_increasing_id())
    )
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = _places(fill_bins(counts, size))
    parts = 1 + max(counts.values(), default=0) // ROWS_PER_PART
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    offsets = dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "part", before.alias("before")
    )
    in_part = F.row_number().over(Window.partitionBy("length", "part").orderBy("row"))
    ranked = (
        dealt.withColumn("in_part", in_part)
        .join(offsets, ["length", "part"])
        .withColumn("rank", F.col("before") + F.col("in_part") - 1)
        .drop("part", "in_part", "before", "row")
    )
    shared = docs.sparkSession.sparkContext.broadcast(places)
    schema = schema_with_id(
        pieces, "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )

    def start():
        def step(batch: pa.RecordBatch) -> dict[str, object]:
            lengths = batch.column("length").to_numpy()
            ranks = batch.column("rank").to_numpy()
            sequence = np.empty(len(lengths), dtype=np.int64)
            offset = np.empty(len(lengths), dtype=np.int64)
            for length in np.unique(lengths):
                here = lengths == length
                firsts, ids, per_bin, at = shared.value[int(length)]
                run = np.searchsorted(firsts, ranks[here], side="right") - 1
                within = ranks[here] - firsts[run]
                sequence[here] = ids[run] + within // per_bin[run]
                offset[here] = at[run] + within % per_bin[run] * length
            kept = {name: batch.column(name) for name in ("id", "piece", "start", "length", "ids_crc32")}
            return {**kept, "sequence_id": sequence, "offset": offset}

        return step

    return map_batches(ranked, start, schema)


def _places(bins: list[tuple[int, list[tuple[int, int]]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length, for each run of equal bins: first rank, first sequence, items per bin and offset."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, items in bins:
        offset = 0
        for length, number in items:
            runs.setdefault(length, []).append((used.get(length, 0), sequence, number, offset))
            used[length] = used.get(length, 0) + times * number
            offset += length * number
        sequence += times
    return {length: tuple(np.array(column) for column in zip(*rows)) for length, rows in runs.items()}
