"""Secrets in whole texts: known forms by pattern, others by how random their characters look.

Two Markov models give the chance of each character after the one before it: one of
random strings, one of ordinary words, names and paths. A string counts as a secret if the
first model makes it much likelier than the second.
"""

from __future__ import annotations

import base64
import hashlib
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.frames import id_and_text, map_batches, schema_with_id, texts_of
from lastmile.llm.personal_data import Span, joined_spans

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

_ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_MIXED = re.compile(r"(?=.*[0-9]).*[A-Za-z]")
# Longer random strings are embedded files, not credentials.
LONGEST = 512

# Characters of keys and identifiers; all others part them.
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
SYMBOLS = len(ALPHABET) + 1
_SYMBOL_OF = bytes(ALPHABET.find(chr(byte)) + 1 for byte in range(256))

# Parts of ordinary names in code and paths, which running text may lack.
NAME_PARTS = (
    "access account action address api app array auth base batch bin block buffer build byte cache call chart check child "
    "class client clock cloud code color column common config connect context control copy count create data date debug "
    "default delete device document domain download driver edit email engine entry error event export factory field file "
    "filter final find flag folder font form format frame function get global graph group handler header home host html "
    "http image import index info init input insert item java job json key label layer level library limit line link list "
    "load local lock log login main manager map mark matrix max memory menu message method min mode model module name "
    "network node number object offset option order output package page parent parser part password path plugin point port "
    "post process profile project proxy python query queue read record report request reset resource response result root "
    "route save schema script search section select server service session set shape share"
).split()
# Weight of these names beside the samples in the model of ordinary strings.
NAME_WEIGHT = 0.2
# Pairs that the chance of a character alone counts for.
SMOOTHING = 20


def _symbols(text: str) -> np.ndarray:
    return np.frombuffer(f" {text} ".encode().translate(_SYMBOL_OF), np.uint8).astype(np.int64)


def known_secrets(text: str) -> dict[str, list[Span]]:
    """Values given to a password, token or key, access keys and long hexadecimal numbers, by kind."""
    return {
        "assign": [found.span() for found in _ASSIGNED.finditer(text) if len(found[2]) >= 12],
        "access": [found.span() for found in _ACCESS_KEY.finditer(text)],
        "hex": [found.span() for found in _HEX.finditer(text)],
    }


def _apart(text: str, spans: list[Span]) -> tuple[str, str]:
    """The text outside the spans and the text inside them."""
    outside, inside, last = [], [], 0
    for start, end in sorted(spans):
        outside.append(text[last:start])
        inside.append(text[max(start, last) : end])
        last = max(last, end)
    return " ".join([*outside, text[last:]]), " ".join(inside)


def labelled_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Strings to learn from, as ``text`` and ``random``, from all documents.

    Random are known secrets and, for every document, its digest in hexadecimal and base64. The text
    around known secrets is ordinary.
    """
    schema = schema_with_id(docs.select(F.lit(True).alias("id")), "text string", "random")

    def start():
        def step(batch: pa.RecordBatch) -> dict[str, object]:
            texts, random = [], []
            for text in texts_of(batch):
                ordinary, secret = _apart(text, [span for spans in known_secrets(text).values() for span in spans])
                # The name and sign before an assigned value are ordinary.
                secret = _ASSIGNED.sub(lambda found: found[2], secret)
                digest = hashlib.sha256(text.encode())
                texts += [ordinary, f"{secret} {digest.hexdigest()} {base64.b64encode(digest.digest()).decode()}"]
                random += [False, True]
            return {"text": texts, "random": random}

        return step

    return map_batches(docs.select(F.col(text_col).cast("string").alias("text")), start, schema)


def fit_randomness(samples: DataFrame) -> np.ndarray:
    """How much likelier each character is after another in random than in ordinary strings, as logarithms.

    ``samples`` has ``text`` (any number of strings) and ``random``. All of them are counted; tasks send one
    number per pair of characters. Without samples of a kind all its characters are equally likely.
    """
    pairs = SYMBOLS * SYMBOLS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * pairs, np.int64)
        for batch in batches:
            for text, random in zip(texts_of(batch), batch.column("random").to_pylist()):
                if random is not None:
                    symbols = _symbols(text)
                    totals[random * pairs :][:pairs] += np.bincount(symbols[:-1] * SYMBOLS + symbols[1:], minlength=pairs)
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(totals[slots])], names=["slot", "n"])

    totals = np.zeros(2 * pairs)
    counted = samples.select("text", "random").mapInArrow(count, "slot int, n long")
    for slot, n in counted.groupBy("slot").agg(F.sum("n")).collect():
        totals[slot] = n
    counts = totals.reshape(2, SYMBOLS, SYMBOLS)
    counts[:, 0, 0] = 0
    ordinary, random = map(_chances, counts)
    return np.log(random) - np.log((1 - NAME_WEIGHT) * ordinary + NAME_WEIGHT * _chances(_name_pairs()))


def _chances(counts: np.ndarray) -> np.ndarray:
    """The chance of each character after another; where pairs are few, mostly that of the character alone."""
    alone = (counts.sum(axis=0) + 0.5) / (counts.sum() + 0.5 * SYMBOLS)
    return (counts + SMOOTHING * alone) / (counts.sum(axis=1, keepdims=True) + SMOOTHING)


def _name_pairs() -> np.ndarray:
    """Pairs of characters in names put together from parts in the usual spellings."""
    counts = np.zeros((SYMBOLS, SYMBOLS))
    for first, second in zip(NAME_PARTS, NAME_PARTS[7:] + NAME_PARTS[:7]):
        snake = f"{first}_{second}"
        camel = first + first.capitalize() + second.capitalize()
        for name in (snake, snake.upper(), camel, f"{first}-{second}", f"/{first}/{second}", f"{first}{len(second)}"):
            symbols = _symbols(name)
            np.add.at(counts, (symbols[:-1], symbols[1:]), 1)
    return counts


def randomness(text: str, weights: np.ndarray) -> float:
    """The log-likelihood ratio of random against ordinary for one string."""
    symbols = _symbols(text)
    return float(weights[symbols[:-1], symbols[1:]].sum())


def find_secrets(
    docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text", least_ratio: float = 12.0
) -> DataFrame:
    """Secrets per document.

    Returns ``id``, the number of spans of each known form (``n_assign``, ``n_access``, ``n_hex``), ``base_spans``
    and ``spans``, which also holds random strings of 16 to 512 letters and digits beside the known ones:
    those whose log-likelihood ratio under ``weights`` (see :func:`fit_randomness`) is at least ``least_ratio``.
    Positions count characters. Empty and NULL texts have no spans.
    """
    rows = id_and_text(docs, id_col, text_col)
    counts = [f"n_{kind}" for kind in BASE_KINDS]
    schema = schema_with_id(rows, ", ".join(f"{name} long" for name in counts) + ", base_spans string, spans string")

    def spans_of(text: str) -> dict[str, list[Span]]:
        found = known_secrets(text)
        known = sorted(span for spans in found.values() for span in spans)
        found["random"], at = [], 0
        for candidate in _CANDIDATE.finditer(text):
            start, end = candidate.span()
            while at < len(known) and known[at][1] <= start:
                at += 1
            if at < len(known) and known[at][0] < end:
                continue
            if end - start <= LONGEST and _MIXED.match(candidate[0]) and randomness(candidate[0], weights) >= least_ratio:
                found["random"].append((start, end))
        return found

    def start():
        def step(batch: pa.RecordBatch) -> dict[str, object]:
            found = [spans_of(text) for text in texts_of(batch)]
            return {
                "id": batch.column("id"),
                **{f"n_{kind}": [len(spans[kind]) for spans in found] for kind in BASE_KINDS},
                "base_spans": [joined_spans(spans, BASE_KINDS) for spans in found],
                "spans": [joined_spans(spans, KINDS) for spans in found],
            }

        return step

    return map_batches(rows, start, schema)
