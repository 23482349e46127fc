"""Licence notices and identifier tags in whole texts."""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from lastmile.llm.frames import id_and_text, map_batches, schema_with_id, texts_of, words_of

# Phrases whose places are counted, with their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Further notice phrases, with the licence that each names.
NOTICE_PHRASES = {
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "public domain": "public-domain",
    "do not distribute": "reserved",
}
# How far a licence restricts reuse, from 0 (free) to 1 (none allowed).
RESTRICTION = {
    "public-domain": 0.1,
    "mit": 0.2,
    "bsd": 0.2,
    "apache": 0.2,
    "cc-by": 0.3,
    "mpl": 0.5,
    "epl": 0.5,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nc": 0.9,
    "cc-by-nd": 0.9,
    "reserved": 1.0,
}
UNKNOWN_RESTRICTION = 0.5
# How identifiers of a tag begin, with the licence family of each.
IDENTIFIER_FAMILIES = {
    "cc0": "public-domain",
    "unlicense": "public-domain",
    "cc-by-nc": "cc-by-nc",
    "cc-by-nd": "cc-by-nd",
    "cc-by-sa": "cc-by-sa",
    "cc-by": "cc-by",
    "agpl": "agpl",
    "lgpl": "lgpl",
    "gpl": "gpl",
    "apache": "apache",
    "mit": "mit",
    "bsd": "bsd",
    "mpl": "mpl",
    "epl": "epl",
}
# Further identifiers, each a licence of its own.
OTHER_IDENTIFIERS = ("0bsd", "artistic", "bsl", "cddl", "eupl", "isc", "ms-pl", "ncsa", "ofl", "openssl", "postgresql", "python", "wtfpl", "zlib")
TAG = "spdx license identifier"
_TAG_LINE = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.ASCII)
_TOKEN = re.compile(r"[()]|[a-z0-9.+:-]+")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_FAMILY = re.compile(f"({'|'.join([*IDENTIFIER_FAMILIES, *OTHER_IDENTIFIERS])})(?![a-z])")


def license_family(token: str) -> str | None:
    """The licence that an identifier names: a family, the identifier's own name, or None for any other word."""
    if token.startswith("licenseref-"):
        return token
    found = _FAMILY.match(token)
    return IDENTIFIER_FAMILIES.get(found[1], found[1]) if found else None


def parse_expression(text: str) -> list[str] | None:
    """A licence expression in postfix order by the shunting-yard method; None if it is malformed.

    ``with`` binds closest, then ``and``, then ``or``. Reading stops before the
    first word that cannot continue the expression, such as the end of a comment or
    ``or later``. Names must be known identifiers; exceptions may have any name.
    """
    output: list[str] = []
    operators: list[str] = []
    expects_name = True
    for token in _TOKEN.findall(text):
        if token == "(":
            if not expects_name:
                break
            operators.append(token)
        elif token == ")":
            if expects_name or "(" not in operators:
                break
            while operators[-1] != "(":
                output.append(operators.pop())
            operators.pop()
        elif token in _PRECEDENCE:
            if expects_name:
                return None
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[token]:
                output.append(operators.pop())
            operators.append(token)
            expects_name = True
        elif expects_name:
            if not license_family(token) and operators[-1:] != ["with"]:
                if not output or operators[-1] == "(":
                    return None
                operators.pop()
                expects_name = False
                break
            output.append(token)
            expects_name = False
        else:
            break
    if expects_name or "(" in operators:
        return None
    return output + operators[::-1]


def evaluate(postfix: list[str]) -> tuple[set[str], float]:
    """The licence families that an expression names and how far it restricts reuse.

    A choice (``or``) is as free as its freest side, a combination (``and``) as
    strict as its strictest, and an exception (``with``) leaves its licence's value.
    """
    stack: list[tuple[set[str], float]] = []
    for token in postfix:
        if token in _PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            if token == "with":
                stack.append(left)
            else:
                choose = min if token == "or" else max
                stack.append((left[0] | right[0], choose(left[1], right[1])))
        else:
            family = license_family(token) or token
            stack.append(({family}, RESTRICTION.get(family, UNKNOWN_RESTRICTION)))
    return stack[0]


def notice_finder() -> ahocorasick.Automaton:
    """Finds every phrase as whole words in a text of words with single spaces around each."""
    automaton = ahocorasick.Automaton()
    for phrase in {**BASE_PHRASES, **NOTICE_PHRASES, TAG: ""}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(text: str, finder: ahocorasick.Automaton) -> tuple:
    """``(n_words, n_base, first_word, last_word, base_labels, labels, score)`` of one text."""
    words = words_of(text)
    joined = f" {b' '.join(words).decode()} "
    found = [(end, phrase) for end, phrase in finder.iter(joined)]
    if not found:
        return len(words), 0, None, None, "", "", 0.0
    base_ends = [(end, phrase) for end, phrase in found if phrase in BASE_PHRASES]
    # Words are counted for the outermost places only.
    places = [end - len(phrase) for end, phrase in base_ends]
    first, last = (joined.count(" ", 0, place) - 1 for place in (min(places), max(places))) if places else (None, None)
    base = {BASE_PHRASES[phrase] for _, phrase in base_ends}
    labels = base | {NOTICE_PHRASES[phrase] for _, phrase in found if phrase in NOTICE_PHRASES}
    score = max((RESTRICTION[label] for label in labels), default=0.0)
    if any(phrase == TAG for _, phrase in found):
        for expression in _TAG_LINE.findall(text.lower()):
            postfix = parse_expression(expression)
            if postfix:
                families, restriction = evaluate(postfix)
                labels |= families
                score = max(score, restriction)
    return (
        len(words),
        len(places),
        first,
        last,
        ",".join(sorted(base)),
        ",".join(sorted(labels)),
        score,
    )


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence words, labels and a restriction score per document.

    Returns ``id``, ``n_words``, ``n_base`` (places of the base phrases),
    ``first_word`` and ``last_word`` (the smallest and largest start of such a
    place, words counted from 0, NULL without one), ``base_labels``, ``labels``
    (also from further notices and identifier tags; both distinct, sorted and
    comma-joined, empty without any) and ``score``, from 0 (no licence found) to
    1 (no reuse allowed). Empty and NULL texts have no words.
    """
    rows = id_and_text(docs, id_col, text_col)
    fields = (
        "n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double"
    )
    schema = schema_with_id(rows, fields)

    def start():
        finder = notice_finder()

        def step(batch: pa.RecordBatch) -> dict[str, object]:
            columns = zip(*(scan_text(text, finder) for text in texts_of(batch)), strict=True)
            return {"id": batch.column("id"), **dict(zip(schema.names[1:], columns, strict=True))}

        return step

    return map_batches(rows, start, schema)
