"""Token counts of whole texts by rank-synchronous merging of ragged arrays."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lastmile.llm.frames import id_and_text, map_batches, schema_with_id, texts_of

SPACE = "▁"  # stands for a space in the vocabulary
_CACHED_WORDS = 500_000
# Words from this length merge one pair at a time: steps over whole arrays would take time by the square of their length.
_LONG_WORD = 2_000
_NONE = np.iinfo(np.int64).max
_LONGER_FROM = np.array([0x80, 0x800, 0x10000])  # characters from which UTF-8 takes one more byte
_WORDS = re.compile(r" *[^ ]+| +")


class PairMerges:
    """The merges of a byte-pair vocabulary as sorted arrays of symbol pairs.

    ``pieces`` maps each piece to its score; the pair whose joined piece scores
    highest merges first, the leftmost of equals. Characters outside the
    vocabulary never merge and count as their UTF-8 bytes.
    """

    def __init__(self, pieces: dict[str, float]):
        levels = {score: rank for rank, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        self.ids = {piece: number for number, piece in enumerate(pieces)}
        self.width = len(self.ids) + 1  # the last id stands for characters outside the vocabulary
        self.chars = np.full(0x110000, self.width - 1, dtype=np.int32)
        single = {ord(piece): number for piece, number in self.ids.items() if len(piece) == 1}
        self.chars[list(single)] = list(single.values())
        rank = {piece: levels[score] for piece, score in pieces.items()}
        pairs: dict[int, tuple[int, int]] = {}
        alone = set()
        for piece in pieces:
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in rank and right in rank:
                    pairs[self.ids[left] * self.width + self.ids[right]] = (rank[piece], self.ids[piece])
                    alone.update(rank[part] for part in (left, right) if rank[piece] <= rank[part])
        ordered = sorted(pairs)
        self.keys = np.array(ordered, dtype=np.int64)
        self.ranks = np.array([pairs[key][0] for key in ordered], dtype=np.int64)
        self.merged = np.array([pairs[key][1] for key in ordered], dtype=np.int64)
        # Ranks whose merge may open an earlier or equal one, so that only the leftmost pair may merge at once.
        self.one_at_a_time = np.zeros(len(levels), dtype=bool)
        self.one_at_a_time[list(alone)] = True

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, all words merging their lowest-rank pair in the same step; very long ones by themselves."""
        if long_words := {at: self._count_long(word) for at, word in enumerate(words) if len(word) >= _LONG_WORD}:
            counts = self.count(["" if at in long_words else word for at, word in enumerate(words)])
            counts[list(long_words)] = list(long_words.values())
            return counts
        totals = np.zeros(len(words), dtype=np.int64)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        unknown = self.width - 1
        chars = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
        symbols = self.chars[chars].astype(np.int64)
        owner = np.repeat(np.arange(len(words)), lengths)
        outside = np.flatnonzero(symbols == unknown)
        np.add.at(totals, owner[outside], np.searchsorted(_LONGER_FROM, chars[outside], side="right"))
        joined = np.r_[owner[1:] == owner[:-1], False][: len(symbols)]
        where, rank = self._pair_ranks(symbols, np.r_[symbols[1:], 0][: len(symbols)], joined)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.r_[starts, len(symbols)])
            done = lowest == _NONE
            totals[owner[starts[done]]] += sizes[done]
            least = np.repeat(lowest, sizes)
            merge = self._chosen((rank == least) & (least < _NONE), least, owner)
            symbols[merge] = self.merged[where[merge]]
            keep = np.repeat(~done, sizes)
            keep[merge + 1] = False
            place = (np.cumsum(keep) - 1)[merge]
            symbols, owner, where, rank = symbols[keep], owner[keep], where[keep], rank[keep]
            # Only the pairs on either side of a merged symbol are new.
            fresh = np.r_[place, place[place > 0] - 1]
            after = np.minimum(fresh + 1, len(symbols) - 1)
            joined = (after > fresh) & (owner[after] == owner[fresh])
            where[fresh], rank[fresh] = self._pair_ranks(symbols[fresh], symbols[after], joined)
        return totals

    @cached_property
    def _merge_of(self) -> dict[int, tuple[int, int]]:
        """Rank and joined symbol of each pair."""
        return dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))

    def _count_long(self, word: str) -> int:
        """Tokens of one word: its pairs wait in a heap by rank and place, and a merge touches only its neighbours."""
        chars = np.frombuffer(word.encode("utf-32-le"), dtype="<u4")
        coded = self.chars[chars].astype(np.int64)
        size, none = len(coded), (_NONE, 0)
        tokens = size + int(np.searchsorted(_LONGER_FROM, chars[coded == self.width - 1], side="right").sum())
        symbols, merge_of, width = coded.tolist(), self._merge_of, self.width
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        pairs = [merge_of.get(left * width + right, none) for left, right in zip(symbols, symbols[1:])] + [none]
        waiting = [rank * size + at for at, (rank, _) in enumerate(pairs) if rank != _NONE]
        heapify(waiting)
        while waiting:
            rank, at = divmod(heappop(waiting), size)
            if pairs[at][0] != rank:
                continue  # one of its symbols has merged with another since
            gone = after[at]
            symbols[at] = pairs[at][1]
            pairs[gone] = none
            after[at] = following = after[gone]
            if following < size:
                before[following] = at
            tokens -= 1
            for left, right in ((before[at], at), (at, following)):
                if left >= 0:
                    pairs[left] = merge_of.get(symbols[left] * width + symbols[right], none) if right < size else none
                    if pairs[left][0] != _NONE:
                        heappush(waiting, pairs[left][0] * size + left)
        return tokens

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the table and rank of each pair's merge; only ``joined`` pairs are of one word."""
        pair = left * self.width + right
        where = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return where, np.where((self.keys[where] == pair) & joined, self.ranks[where], _NONE)

    def _chosen(self, fits: np.ndarray, least: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Of the lowest-rank pairs, those that do not overlap, from the left; one per word where needed."""
        at = np.flatnonzero(fits)
        if not len(at):
            return at
        opens = np.r_[True, np.diff(at) != 1]
        run_start = np.maximum.accumulate(np.where(opens, np.arange(len(at)), 0))
        chosen = (np.arange(len(at)) - run_start) % 2 == 0
        first = np.r_[True, owner[at][1:] != owner[at][:-1]]
        return at[np.where(self.one_at_a_time[least[at]], first, chosen)]


@lru_cache(maxsize=2)
def load_merges(model_path: str) -> PairMerges:
    """The merges of a SentencePiece BPE model that never joins a word to the space after it."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = {
        model.id_to_piece(number): model.get_score(number)
        for number in range(model.get_piece_size())
        if not (model.is_control(number) or model.is_unknown(number) or model.is_byte(number))
    }
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("the model joins words across spaces")
    return PairMerges(pieces)


def text_counter(model_path: str) -> Callable[[list[str]], list[int]]:
    """A function from texts to their token counts; each different word is counted once."""
    merges = load_merges(model_path)
    block = max(len(piece) for piece in merges.ids if not piece.strip(SPACE))
    long_run = re.compile(" {%d,}" % (4 * block))
    known: dict[str, int] = {}

    def words_of(text: str) -> tuple[list[str], int]:
        """Words without the space before them, and tokens already counted."""
        if "  " not in text and text[:1] != " " and text[-1:] != " ":
            return text.split(" ") if text else [], 0
        blocks = 0

        def shorten(run: re.Match) -> str:
            # Spaces join from the left into pieces of the greatest length, so whole pieces can be taken off.
            nonlocal blocks
            taken = len(run[0]) // block - 2
            blocks += taken
            return run[0][taken * block :]

        text = long_run.sub(shorten, text)
        return [word[1:] for word in _WORDS.findall(" " + text)], blocks

    def count(texts: list[str]) -> list[int]:
        if len(known) > _CACHED_WORDS:
            known.clear()
        split = [words_of(text.replace(SPACE, " ")) for text in texts]
        missing = list({word for words, _ in split for word in words} - known.keys())
        spaced = [SPACE + word.replace(" ", SPACE) for word in missing]
        known.update(zip(missing, merges.count(spaced).tolist(), strict=True))
        return [sum(map(known.__getitem__, words)) + blocks for words, blocks in split]

    return count


def count_tokens(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 4096
) -> DataFrame:
    """Per document ``id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    The counts are those of the SentencePiece BPE model at ``model_path``
    without begin or end tokens. Special strings inside a text are ordinary
    text. Empty and NULL texts have no bytes and no tokens.
    """
    rows = id_and_text(docs, id_col, text_col)

    def start():
        count = text_counter(model_path)

        def step(batch: pa.RecordBatch) -> dict[str, object]:
            texts = texts_of(batch)
            tokens = count(texts)
            return {
                "id": batch.column("id"),
                "n_bytes": [len(text.encode()) for text in texts],
                "n_tokens": tokens,
                "over_limit": [number > limit for number in tokens],
            }

        return step

    return map_batches(rows, start, schema_with_id(rows, "n_bytes long, n_tokens long, over_limit boolean"))
