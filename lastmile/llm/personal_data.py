"""Personal data in whole texts: anchors found by Aho-Corasick, bounds by local parsers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from lastmile.llm.frames import id_and_text, map_batches, schema_with_id, texts_of

Span = tuple[int, int]

BASE_KINDS = ("email", "ip", "card", "phone")
# Words before an account number or another personal identifier.
IDENTIFIER_CUES = ("iban", "account", "passport", "ssn", "password", "token", "api_key")
SCHEMES = ("http://", "https://", "ftp://")

_LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_RUN = re.compile(r"[0-9]+")
_LINK = re.compile(r"[a-z]+://[^\s<>\"']+")
# A cue as a whole word, what may stand between it and its value, and the value.
_IDENTIFIER = re.compile(
    rf"({'|'.join(IDENTIFIER_CUES)})(?![A-Za-z0-9_])(?:[ \t]*(?:number|no\.?|id)(?![a-z]))?[ \t]*[:=#]?[ \t]*([A-Za-z0-9][A-Za-z0-9-]{{3,63}})",
    re.IGNORECASE | re.ASCII,
)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_SOCIAL_SECURITY = re.compile(r"(?!000|666|9)[0-9]{3}-?(?!00)[0-9]{2}-?(?!0000)[0-9]{4}")
_DATE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}")
_MIXED = re.compile(r"(?=.*[0-9]).*[A-Za-z]")


def passes_luhn(digits: str) -> bool:
    """Whether the digits pass the check that payment card numbers satisfy."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])) % 10 == 0


def anchor_finder() -> ahocorasick.Automaton:
    """Finds at-signs, plus signs, digits, schemes and identifier cues."""
    automaton = ahocorasick.Automaton()
    for char in "@+0123456789":
        automaton.add_word(char, (char if char in "@+" else "digit", 1))
    for scheme in SCHEMES:
        automaton.add_word(scheme, ("link", len(scheme)))
    for cue in IDENTIFIER_CUES:
        for spelling in {cue, cue.capitalize(), cue.upper()}:
            automaton.add_word(spelling, ("identifier", len(cue)))
    automaton.make_automaton()
    return automaton


def _emails(text: str, signs: list[int]) -> Iterator[Span]:
    """Expand each at-sign to the left over the local part and to the right over the domain."""
    last = 0
    for sign in signs:
        start = sign
        while start > last and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < sign and (domain := _DOMAIN.match(text, sign)):
            last = domain.end()
            yield start, last


def _matches(text: str, starts: list[int], pattern: re.Pattern, is_valid: Callable[[str], bool]) -> Iterator[Span]:
    """Leftmost matches that begin at an anchor and do not overlap; failing ones are dropped, not retried."""
    last = 0
    for start in starts:
        if start >= last and (found := pattern.match(text, start)):
            last = found.end()
            if is_valid(found[0]):
                yield start, last


def _digits_of(text: str) -> str:
    return "".join(_DIGIT_RUN.findall(text))


def _is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits_of(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits_of(text)) <= 15


def iban_end(text: str, start: int) -> int | None:
    """Where a bank account number that starts here ends, written in one piece or in groups; None if no end passes its check."""
    found = _IBAN.match(text, start)
    for end in range(found.end(), start + 14, -1) if found else ():
        number = text[start:end].replace(" ", "")
        whole = text[end - 1] != " " and not text[end : end + 1].isalnum()
        if whole and len(number) >= 15 and int("".join(str(int(char, 36)) for char in number[4:] + number[:4])) % 97 == 1:
            return end
    return None


def _is_identifier(cue: str, value: str) -> bool:
    """Whether a value can be what its cue announces."""
    if len(value) < 6 or _DATE.fullmatch(value):
        return False
    if cue == "ssn":
        return bool(_SOCIAL_SECURITY.fullmatch(value))
    if cue in ("password", "token", "api_key"):
        return bool(_MIXED.match(value))
    return bool(_DIGIT_RUN.search(value))


def _identifiers(text: str, starts: list[int]) -> Iterator[Span]:
    """The valid value after each cue that is a word of its own."""
    last = 0
    for start in starts:
        if start < last or text[start - 1 : start].isalnum() or not (found := _IDENTIFIER.match(text, start)):
            continue
        cue, (begin, end) = found[1].lower(), found.span(2)
        if cue == "iban":
            end = iban_end(text, begin)
        elif not _is_identifier(cue, found[2]):
            end = None
        if end:
            last = end
            yield begin, end


def find_spans(text: str, finder: ahocorasick.Automaton) -> dict[str, list[Span]]:
    """The spans of each kind in order, as character positions with an exclusive end."""
    anchors: dict[str, list[int]] = {"@": [], "+": [], "digit": [], "link": [], "identifier": []}
    last_digit = -2
    for end, (kind, length) in finder.iter(text):
        if kind == "digit":
            if end != last_digit + 1:
                anchors[kind].append(end)
            last_digit = end
        else:
            anchors[kind].append(end - length + 1)
    return {
        "email": list(_emails(text, anchors["@"])),
        "ip": list(_matches(text, anchors["digit"], _ADDRESS, _is_address)),
        "card": list(_matches(text, anchors["digit"], _DIGITS, _is_card)),
        "phone": list(_matches(text, anchors["+"], _PHONE, _is_phone)),
        "url": list(_matches(text, anchors["link"], _LINK, bool)),
        "identifier": list(_identifiers(text, anchors["identifier"])),
    }


def joined_spans(spans: dict[str, list[Span]], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` by start, then by kind as listed, comma-joined."""
    order = [(start, rank, kind, end) for rank, kind in enumerate(kinds) for start, end in spans[kind]]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(order))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data spans per document.

    Returns ``id``, the number of spans of each base kind (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``), ``base_spans`` and ``spans``, which also
    holds links and valid identifiers after a cue word. Positions count characters.
    Empty and NULL texts have no spans.
    """
    rows = id_and_text(docs, id_col, text_col)
    counts = [f"n_{kind}" for kind in BASE_KINDS]
    schema = schema_with_id(rows, ", ".join(f"{name} long" for name in counts) + ", base_spans string, spans string")

    def start():
        finder = anchor_finder()

        def step(batch: pa.RecordBatch) -> dict[str, object]:
            found = [find_spans(text, finder) for text in texts_of(batch)]
            return {
                "id": batch.column("id"),
                **{f"n_{kind}": [len(spans[kind]) for spans in found] for kind in BASE_KINDS},
                "base_spans": [joined_spans(spans, BASE_KINDS) for spans in found],
                "spans": [joined_spans(spans, tuple(spans)) for spans in found],
            }

        return step

    return map_batches(rows, start, schema)
