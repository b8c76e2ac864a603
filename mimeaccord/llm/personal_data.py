"""Personal data in texts, also where it is disguised.

Addresses, numbers and cards are first found as written. Then a rewriting of the text
undoes disguises (letters that only look Latin, full-width characters, digits in words,
"at" and "dot" for @ and .) while keeping, for every rewritten character, where it came
from; what is found in the rewritten text is mapped back to the source's characters.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimeaccord.llm.common import map_batches

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A telephone number in its usual grouping, where other digits follow it directly.
_PHONE_GROUPS = re.compile(r"\+[0-9]{1,3}(?:[ .-]?\([0-9]{1,4}\)|[ .-][0-9]{1,4})(?:[ .-][0-9]{2,4}){1,4}(?![0-9])")
_CARD_GROUPS = re.compile(r"(?<![0-9])(?:[0-9]{4}[ -]){3}[0-9]{4}(?![0-9])|(?<![0-9])[0-9]{12,19}(?![0-9])")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 12 <= len(digits) <= 19 and _luhn(digits)


def emails(text: str) -> Iterator[Span]:
    """Found from each ``@``, so long texts without one cost nothing."""
    last = 0
    for found in _DOMAIN.finditer(text) if "@" in text else ():
        start = at = found.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            last = found.end()
            yield start, last


def written_spans(text: str) -> dict[str, list[Span]]:
    """Spans ``(start, end)`` of each kind as written, leftmost first and without overlap within a kind."""
    return {
        "email": list(emails(text)),
        "ip": [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))],
        "card": [m.span() for m in _CARD.finditer(text) if _is_card(m[0])],
        "phone": [m.span() for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15] if "+" in text else [],
    }


# Cyrillic and Greek letters that look like the Latin ones below them.
_LOOKALIKE = str.maketrans(
    "АВЕКМНОРСТХУавекмнорстхуіјѕԁɡΑΒΕΖΗΙΚΜΝΟΡΤΥΧοι",
    "ABEKMHOPCTXYabekmhopctxyijsdgABEZHIKMNOPTYXoi",
)
_DIGIT_WORDS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_WORD = "|".join(_DIGIT_WORDS)
# Endings that make "x at y dot z" an address rather than prose.
_ENDINGS = "com|org|net|edu|gov|info|biz|io|eu|de|fr|es|uk|at|ch|it|nl"
_BRACKETED = r"[\[({{<]\s{{0,3}}{0}\s{{0,3}}[\])}}>]"
_DOT = rf"(?:\s+dot\s+|\s{{0,3}}{_BRACKETED.format('(?:dot|[.])')}\s{{0,3}})"
# With two dots spelled out or more, any ending will do.
_HOST = rf"(?=(?:[a-z0-9-]+(?:{_DOT}|[.])){{1,5}}(?:{_ENDINGS})\b|(?:[a-z0-9-]+{_DOT}){{2,5}}[a-z]{{2,}}\b)"
_ALIKE = r"[Ͱ-ԯɡ！-～\U0001d400-\U0001d7ff]"
_DISGUISES = re.compile(
    rf"(?P<at>\s{{0,3}}{_BRACKETED.format('(?:at|@)')}\s{{0,3}}|(?<=\w)\s+at\s+{_HOST})"
    rf"|(?P<dot>(?<=\w){_DOT}(?=\w))"
    rf"|(?P<digits>\b(?:{_WORD}|[0-9]+)(?:[\s-]+(?:{_WORD}|[0-9]+)){{3,}}\b)"
    rf"|(?P<alike>{_ALIKE}+)",
    re.IGNORECASE,
)
# Each alternative of _DISGUISES holds one of these, which are faster to look for: of four numbers
# in a row, the second and third stand between separators.
_HINT = re.compile(
    rf"[\s\-\[({{<](?:\s{{0,3}}(?:at|@|dot|[.])\s{{0,3}}[\])}}>]|dot\s|at\s+{_HOST}|(?:{_WORD}|[0-9]+)[\s-]+(?:{_WORD}|[0-9]+)[\s-])",
    re.IGNORECASE,
)
_HINT_ALIKE = re.compile(_ALIKE, re.IGNORECASE)


class Rewritten:
    """A text without disguises that knows where each of its characters came from."""

    def __init__(self, source: str):
        parts: list[str] = []
        # Stretches of the rewritten text: start there, start and end in the source, copied one to one or not.
        self.stretches: list[tuple[int, int, int, bool]] = []
        self._length = at = 0
        for found in _DISGUISES.finditer(source):
            self._add(parts, source[at : found.start()], at, found.start(), True)
            at = found.end()
            if found["alike"] is not None:
                for i, c in enumerate(found["alike"], found.start()):
                    self._add(parts, unicodedata.normalize("NFKC", c).translate(_LOOKALIKE), i, i + 1, False)
            elif found["digits"] is not None:
                for word in re.finditer(r"\w+", found["digits"]):
                    start = found.start() + word.start()
                    self._add(parts, _DIGIT_WORDS.get(word[0].lower(), word[0]), start, start + len(word[0]), word[0].isdigit())
            else:
                self._add(parts, "@" if found["at"] is not None else ".", found.start(), at, False)
        self._add(parts, source[at:], at, len(source), True)
        self.text = "".join(parts)
        self._starts = [s[0] for s in self.stretches]

    def _add(self, parts: list[str], piece: str, start: int, end: int, copied: bool) -> None:
        if piece:
            parts.append(piece)
            self.stretches.append((self._length, start, end, copied))
            self._length += len(piece)

    def _source(self, position: int) -> Span:
        begun, start, end, copied = self.stretches[bisect_right(self._starts, position) - 1]
        return (start + position - begun, start + position - begun + 1) if copied else (start, end)

    def back(self, span: Span) -> Span:
        """The source characters behind ``span`` of the rewritten text."""
        return self._source(span[0])[0], self._source(span[1] - 1)[1]


def disguised_spans(text: str, known: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Spans that :func:`written_spans` (``known``) has not found: disguised, or run together with other digits.

    They overlap no other span of their kind, but may go beyond a written one that is only a part of them.
    """
    found: dict[str, list[Span]] = {
        "email": [],
        "ip": [],
        "card": [m.span() for m in _CARD_GROUPS.finditer(text) if _is_card(m[0])],
        "phone": [m.span() for m in _PHONE_GROUPS.finditer(text) if 9 <= len(_digits(m[0])) <= 15] if "+" in text else [],
    }
    if _HINT.search(text) or (not text.isascii() and _HINT_ALIKE.search(text)):
        plain = Rewritten(text)
        for kind, spans in written_spans(plain.text).items():
            found[kind] += map(plain.back, spans)
    added: dict[str, list[Span]] = {}
    for kind in KINDS:
        written, taken, added[kind] = set(known[kind]), sorted(known[kind]), []
        for span in sorted(set(found[kind]) - written):
            start, end = span
            first, last = bisect_right(taken, start, key=lambda s: s[1]), bisect_left(taken, end, key=lambda s: s[0])
            if all(s in written and start <= s[0] and s[1] <= end for s in taken[first:last]):
                taken[first:last] = [span]
                added[kind].append(span)
    return added


def listed(spans: dict[str, list[Span]]) -> str:
    """``kind:start:end`` of all spans by start, then in the order of :data:`KINDS`, joined by commas."""
    rows = sorted((start, i, end) for i, kind in enumerate(KINDS) for start, end in spans[kind])
    return ",".join(f"{KINDS[i]}:{start}:{end}" for start, i, end in rows)


def detected(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, counts of the spans as written, their digest, and all spans.

    Columns ``n_email, n_ip, n_card, n_phone`` (as written), ``base_sha256`` (of the list of
    those spans), ``spans`` (with the disguised ones) and ``n_disguised``. Positions count
    code points and ends are exclusive. A null text is an empty one.
    """

    def found(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for cell in batch.column(1):
            text = cell.as_py() or ""
            base = written_spans(text)
            more = disguised_spans(text, base)
            every = {k: base[k] + more[k] for k in KINDS}
            rows.append((*(len(base[k]) for k in KINDS), hashlib.sha256(listed(base).encode()).hexdigest(), listed(every), sum(map(len, more.values()))))
        columns = [pa.array(c) for c in zip(*rows)]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_disguised"]
    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_disguised long"
    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), found, schema)
