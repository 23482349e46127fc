"""Toxicity scores by weak supervision.

Many weak voters look at a document: lexicons of insults and word stems that the
labelled sample shows far more often in toxic texts. A generative label model
estimates how accurate the voters are and which of them err together, and turns
their votes into one probability per sampled document. A linear classifier is
trained on these probabilities and scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import islice

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastmile.llm.frames import id_and_text, map_batches, saved, texts_of

LEXICONS = {
    "insults": ("idiot", "moron", "imbecile", "stupid", "dumb", "loser", "clown", "fool"),
    "contempt": ("scum", "trash", "garbage", "vermin", "worthless", "pathetic", "disgusting", "filthy"),
    "hostility": ("hate you", "shut up", "kill yourself", "go die", "get lost"),
}
STEM_LENGTHS = range(4, 15)  # long enough for compounds whose first parts clean texts use too
MAX_TERMS = 256
MAX_VOTERS = 48
MIN_EVIDENCE = 15.0  # log-likelihood ratio from which a stem is no accident among all stems
MIN_TOXIC_TEXTS = 4
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the terms that a text may hold, and of a text without any."""

    terms: tuple[str, ...]
    weights: np.ndarray
    intercept: float


def _signature(text: str) -> int:
    """Equal for most near copies of a text: its smallest hash of four consecutive words."""
    words = text.encode().split()
    shingles = map(b" ".join, zip(*(islice(words, start, None) for start in range(4))))
    return min(map(xxhash.xxh64_intdigest, shingles), default=xxhash.xxh64_intdigest(text)) >> 1


def training_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """About ``max_rows`` labelled texts at most, one of each group of near copies: ``text`` and ``toxic``."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    total = known.count()
    share = min(1.0, max_rows / max(total, 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    schema = T.StructType.fromDDL("text string, toxic int, signature long")

    def start():
        def step(batch: pa.RecordBatch) -> dict[str, object]:
            texts = texts_of(batch)
            return {"text": texts, "toxic": batch.column("toxic"), "signature": list(map(_signature, texts))}

        return step

    signed = map_batches(rows.select("text", "toxic"), start, schema)
    return saved(signed.dropDuplicates(["signature", "toxic"]).select("text", "toxic"))


def mine_terms(sample: DataFrame) -> list[str]:
    """Word stems that occur far more often in toxic texts of the sample, the strongest first.

    Of stems that begin alike, the one that separates the classes best stays.
    """
    schema = T.StructType.fromDDL("term string, toxic long, clean long")

    def start():
        def step(batch: pa.RecordBatch) -> dict[str, object]:
            seen = (Counter(), Counter())
            for text, toxic in zip(texts_of(batch), batch.column("toxic").to_pylist(), strict=True):
                words = set(_WORD.findall(text.lower()))
                seen[toxic == 1].update(
                    {word[:length] for word in words for length in STEM_LENGTHS if len(word) >= length}
                )
            terms = list(seen[0].keys() | seen[1].keys())
            return {
                "term": terms,
                "toxic": [seen[1][term] for term in terms],
                "clean": [seen[0][term] for term in terms],
            }

        return step

    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic_texts, clean_texts = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic_texts or not clean_texts:
        return []
    share = toxic_texts / (toxic_texts + clean_texts)
    a, b = F.col("toxic"), F.col("clean")
    gain = 2 * (
        a * F.log(a / ((a + b) * share))
        + F.when(b > 0, b * F.log(b / ((a + b) * (1 - share)))).otherwise(0.0)
    )
    counts = map_batches(sample, start, schema).groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    strong = (
        counts.where((a >= MIN_TOXIC_TEXTS) & (a / (a + b) > share))
        .withColumn("gain", gain)
        .where(F.col("gain") >= MIN_EVIDENCE)
        .orderBy(F.desc("gain"), F.length("term"), "term")
        .limit(4 * len(STEM_LENGTHS) * MAX_TERMS)
        .collect()
    )
    terms: list[str] = []
    for row in strong:
        if not any(row["term"].startswith(term) or term.startswith(row["term"]) for term in terms):
            terms.append(row["term"])
    return terms[:MAX_TERMS]


def term_finder(terms: tuple[str, ...]) -> ahocorasick.Automaton | None:
    """Finds the terms in lower-case text; None without terms."""
    if not terms:
        return None
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(term, (number, len(term)))
    automaton.make_automaton()
    return automaton


def found_terms(text: str, finder: ahocorasick.Automaton | None) -> list[int]:
    """The numbers of the terms that a word of the text begins with."""
    if finder is None:
        return []
    text = text.lower()
    found = set()
    for end, (number, length) in finder.iter(text):
        start = end - length + 1
        if number not in found and not (start and text[start - 1].isalpha()):
            found.add(number)
    return sorted(found)


def label_posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """The probability that each row is toxic, from binary votes and a fallible label.

    Expectation maximisation over a model in which every voter depends on the
    hidden class and on one other voter, the one it agrees with most beyond what
    the class explains. The given label is a voter too, so mislabelled rows are
    outvoted where the evidence is strong.
    """
    votes = np.column_stack([labels, votes]).astype(bool)
    posterior = np.where(labels == 1, 0.9, 0.05)
    parents = np.full(votes.shape[1], -1)
    for turn in range(rounds):
        if turn == rounds // 3:
            parents = _closest_voters(votes, posterior)
        prior = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        odds = np.full(len(votes), np.log(prior / (1 - prior)))
        for voter, parent in enumerate(parents):
            given = votes[:, parent] if parent >= 0 else np.zeros(len(votes), dtype=bool)
            for state in (False, True) if parent >= 0 else (False,):
                rows = given == state
                says = votes[rows, voter]
                rates = [
                    (weight[says].sum() + 0.5 * base) / (weight.sum() + base)
                    for weight, base in ((posterior[rows], 1.0), (1 - posterior[rows], 1.0))
                ]
                odds[rows] += np.where(says, np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1])))
        updated = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(updated - posterior).max() < 1e-4 and turn > rounds // 3:
            break
        posterior = updated
    return posterior


def _closest_voters(votes: np.ndarray, posterior: np.ndarray) -> np.ndarray:
    """A tree over the voters by their covariance within the classes; -1 marks its root."""
    strength = np.zeros((votes.shape[1],) * 2)
    for weight in (posterior, 1 - posterior):
        share = weight / max(weight.sum(), 1e-9)
        centred = votes - share @ votes
        covariance = (centred * share[:, None]).T @ centred
        spread = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal())) + 1e-6
        strength += np.abs(covariance / spread)
    parents = np.full(len(strength), -1)
    best, nearest = strength[0].copy(), np.zeros(len(strength), dtype=int)
    outside = set(range(1, len(strength)))
    while outside:
        voter = max(outside, key=lambda other: best[other])
        outside.remove(voter)
        parents[voter] = nearest[voter]
        closer = strength[voter] > best
        best[closer], nearest[closer] = strength[voter][closer], voter
    return parents


def fit_linear(features: np.ndarray, targets: np.ndarray, penalty: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Logistic regression weights, the intercept last, for targets between 0 and 1."""
    inputs = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(inputs.shape[1])
    ridge = np.full(inputs.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(rounds):
        scores = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        gradient = inputs.T @ (scores - targets) + ridge * weights
        curvature = (inputs * (scores * (1 - scores) + 1e-6)[:, None]).T @ inputs + np.diag(ridge)
        change = np.linalg.solve(curvature, gradient)
        weights -= change
        if np.abs(change).max() < 1e-6:
            break
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic``), of which about ``max_rows`` are used at most.

    Without any label, or with labels of one class only, the lexicons decide.
    """
    sample = training_sample(docs, labels, max_rows)
    lexicon = tuple(term for terms in LEXICONS.values() for term in terms)
    mined = [term for term in mine_terms(sample) if not any(known.startswith(term) for known in lexicon)]
    terms = lexicon + tuple(mined)
    schema = T.StructType.fromDDL("toxic int, found array<int>")

    def start():
        finder = term_finder(terms)

        def step(batch: pa.RecordBatch) -> dict[str, object]:
            return {"toxic": batch.column("toxic"), "found": [found_terms(text, finder) for text in texts_of(batch)]}

        return step

    rows = map_batches(sample, start, schema).collect()
    features = np.zeros((len(rows), len(terms)), dtype=np.float64)
    for at, row in enumerate(rows):
        features[at, row["found"]] = 1.0
    given = np.array([row["toxic"] for row in rows], dtype=np.float64)
    if not 0 < given.sum() < len(given):
        return ToxicityModel(terms, np.full(len(terms), 4.0), -3.0)
    lexicon_votes = np.column_stack(
        [features[:, [terms.index(term) for term in words]].max(axis=1) for words in LEXICONS.values()]
    )
    votes = np.column_stack([lexicon_votes, features[:, len(lexicon) : len(lexicon) + MAX_VOTERS]])
    weights = fit_linear(features, label_posteriors(votes, given))
    return ToxicityModel(terms, weights[:-1], float(weights[-1]))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The score of a text column, from 0 to 1; a NULL text scores as an empty one."""
    finders: list[ahocorasick.Automaton | None] = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not finders:
            finders.append(term_finder(model.terms))
        totals = [model.weights[found_terms(text or "", finders[0])].sum() for text in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(totals) + model.intercept, -30, 30))))

    return score(text)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7
) -> DataFrame:
    """Per document ``id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``); only the text is looked at."""
    scored = id_and_text(docs, id_col, text_col).select("id", toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
