"""Find personal data in texts, also where it is disguised.

Emails, IP addresses, card numbers and phone numbers are first sought in the
text as it stands. A transducer then rewrites the text into plain form and
keeps, for every character it writes, the stretch of the source it came
from: look-alike letters and digits of other scripts become ASCII, runs of
spelled digits become digits, and disguised at and dot signs become ``@`` and
``.``. The same detectors run over the rewritten text, and what they find is
mapped back to source positions.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters drawn like Latin ones, each above its Latin twin.
_LETTERS = ("авеіјкмопрсѕтухАВЕІЈКМНОРСЅТУХαιονρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
            "abeijkmonpcstyxABEIJKMHOPCSTYXaiovpuABEZHIKMNOPTYX")
#: Names of the digits 0 to 9 in English, German, French and Spanish.
_DIGITS = ("zero oh null zéro cero", "one eins un uno", "two zwei deux dos", "three drei trois tres",
           "four vier quatre cuatro", "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete",
           "eight acht huit ocho", "nine neun neuf nueve")


def _lookalikes() -> dict[int, str]:
    table = dict(zip(map(ord, _LETTERS[0]), _LETTERS[1]))
    for code in range(0x80, 0x20000):
        c = chr(code)
        if unicodedata.category(c) == "Nd":
            table[code] = str(unicodedata.digit(c))
        elif 0xFF01 <= code <= 0xFF5E:  # full-width ASCII
            table[code] = chr(code - 0xFEE0)
    return table


_TWINS = _lookalikes()
_BEYOND_LATIN = re.compile("[\u0370-\U0010ffff]")
_DIGIT_OF = {name: str(d) for d, names in enumerate(_DIGITS) for name in names.split()}
_NAME = "(?:" + "|".join(sorted(_DIGIT_OF, key=len, reverse=True)) + ")"
# Blanks before a bracket are tried from their first one only, so a long run of blanks is read once.
_OPEN, _CLOSE = r"(?:(?<![ \t])[ \t]++)?[\[({<][ \t]*+", r"[ \t]*+[\])}>][ \t]*+"
_LABELS = r"[a-z0-9-]+(?:\.[a-z0-9-]+)*"
_AT_DOMAIN = rf"[ ]at[ ](?={_LABELS}\.[a-z])"
_DISGUISE = re.compile(
    # One spelled digit counts only inside a number: between digits, or next to a dot of an address.
    rf"(?P<digits>\b{_NAME}(?:[ -]{_NAME})+\b|(?<=[0-9][ -]){_NAME}(?=[ -][0-9])"
    rf"|(?:(?<=[0-9]\.)|(?<=[ ]dot[ ])){_NAME}\b|\b{_NAME}(?=\.[0-9]))"
    # A bare "at" is a disguise before a domain with a disguised dot, or between a likely mailbox and a plain domain.
    rf"|(?P<at>{_OPEN}(?:at|@){_CLOSE}|[ ]at[ ](?={_LABELS}(?:[ ]dot[ ]|{_OPEN}dot{_CLOSE})[a-z]))"
    rf"|(?P<maybe_at>{_AT_DOMAIN})"
    rf"|(?P<dot>{_OPEN}(?:dot|\.){_CLOSE}|[ ]dot[ ])"
    r"|(?P<plus>\bplus[ ](?=[0-9]|" + _NAME + r"[ -]))"
    r"|(?P<hidden>[­​-‍⁠﻿]+)", re.IGNORECASE)
_BRACKETED = re.compile(r"[\[({<][ \t]*(?:at|@|\.|dot)")
_BARE_AT = re.compile(_AT_DOMAIN)
_WORD = re.compile(r"[^\W_]+")


def _maybe_disguised(text: str) -> bool:
    """A quick test that holds for every text in which a disguise could hide an identifier."""
    lower = text.lower()
    if " dot " in lower or "plus " in lower or "\xad" in text or _BEYOND_LATIN.search(text) or _BRACKETED.search(lower):
        return True
    if _BARE_AT.search(lower):
        return True
    marks = bytes(2 if w in _DIGIT_OF else w.isdigit() for w in _WORD.findall(lower))
    return b"\2\2" in marks or b"\1\2" in marks or b"\2\1" in marks


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Local parts are read backwards from each ``@``, so long runs of letters are passed once."""
    past, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > past and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            past = domain.end()
            yield start, past
        at = text.find("@", max(at + 1, past))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Fours of dotted numbers, each at most 255, cut from whole chains of dotted numbers."""
    for chain in _DOTTED.finditer(text):
        parts = chain[0].split(".") if "." in chain[0] else ()
        at = chain.start()
        for i in range(0, len(parts) - 3, 4):
            end = at + sum(map(len, parts[i:i + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[i:i + 4]):
                yield at, end
            at = end + 1


def _is_card(match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if not 12 <= len(digits) <= 19:
        return False
    return (sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of every identifier written plainly, ordered by start and kind."""
    found = [(a, b, 0) for a, b in _emails(text)]
    found += [(a, b, 1) for a, b in _addresses(text)]
    found += [(m.start(), m.end(), 2) for m in _CARD.finditer(text) if _is_card(m[0])]
    if "+" in text:
        found += [(m.start(), m.end(), 3) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def _ends_in_mailbox(pieces: list[str]) -> bool:
    """Whether the last word has letters and also a digit, an underscore or a dot within, unlike most words of prose."""
    word = []
    for c in (c for piece in reversed(pieces) for c in reversed(piece)):
        if c not in _LOCAL:
            break
        word.append(c)
    return bool(word) and word[0] != "." and any(map(str.isalpha, word)) and any(c in "._0123456789" for c in word)


def rewrite(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """The text in plain form, and its pieces as (start in it, start in the source, end in the source).

    Within an untouched piece positions advance together; a rewritten piece
    stands for its whole stretch of the source.
    """
    if _BEYOND_LATIN.search(text):
        text = text.translate(_TWINS)
    out, pieces, at, n = [], [], 0, 0

    def write(piece: str, start: int, end: int) -> None:
        nonlocal n
        if piece:
            out.append(piece)
            pieces.append((n, start, end))
            n += len(piece)

    for m in _DISGUISE.finditer(text):
        write(text[at:m.start()], at, m.start())
        at = m.end()
        if m.lastgroup == "maybe_at":
            write("@" if _ends_in_mailbox(out) else m[0], m.start(), m.end())
        elif m.lastgroup == "digits":
            for name in re.finditer(_NAME, m[0], re.IGNORECASE):
                write(_DIGIT_OF[name[0].lower()], m.start() + name.start(), m.start() + name.end())
        else:
            write({"at": "@", "dot": ".", "plus": "+", "hidden": ""}[m.lastgroup], m.start(), m.end())
    write(text[at:], at, len(text))
    return "".join(out), pieces


def _in_source(pieces: list[tuple[int, int, int]], length: int,
               spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Spans of the rewritten text, ``length`` characters long, at their source positions."""
    starts = [*[p[0] for p in pieces], length]

    def copied(i: int) -> bool:
        return starts[i + 1] - starts[i] == pieces[i][2] - pieces[i][1]

    for start, end, kind in spans:
        first, last = bisect_right(starts, start) - 1, bisect_left(starts, end) - 1
        yield (pieces[first][1] + (start - starts[first] if copied(first) else 0),
               pieces[last][1] + end - starts[last] if copied(last) else pieces[last][2], kind)


def find_spans(text: str | None) -> list[tuple[int, int, int, bool]]:
    """(start, end, kind number, disguised) of all identifiers, ordered by start and kind."""
    if not text:
        return []
    plain = plain_spans(text)
    found = [(*span, False) for span in plain]
    if _maybe_disguised(text):
        rewritten, pieces = rewrite(text)
        starts, reach = [p[0] for p in plain], [0, *accumulate((p[1] for p in plain), max)]
        for start, end, kind in _in_source(pieces, len(rewritten), plain_spans(rewritten)):
            if end > reach[bisect_right(starts, start)]:
                found.append((start, end, kind, True))
    return sorted(found, key=lambda s: (s[0], s[2]))


def personal_data(text: Column) -> Column:
    """Identifiers of a text column: array of (kind, start, end, disguised), by start and then kind.

    Positions count code points and ends are exclusive. Identifiers of one
    kind never overlap if written plainly. A disguised one is added unless a
    plain one covers it, so it may reach beyond a plain one that is only its
    undisguised part. Null and empty texts have none.
    """
    @F.pandas_udf("array<struct<kind:string,start:long,end:long,disguised:boolean>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": KINDS[k], "start": a, "end": b, "disguised": d}
                              for a, b, k, d in find_spans(t)] for t in texts], dtype=object)
    return spans(text)
