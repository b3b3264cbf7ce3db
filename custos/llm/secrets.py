"""Credentials left in texts.

One Aho-Corasick pass over the lower-cased text finds every place where a
credential can begin; an anchored regular expression is tried only there, and
keys that carry their own checksum are reported only when it holds.
"""

from __future__ import annotations

import re
import zlib
from functools import cache
from itertools import product

import ahocorasick
from pyspark.sql import Column

from custos.llm.spans import Span, spans

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Prefixes of keys that end in six base-62 digits of the CRC-32 of what is between.
CHECKED_PREFIXES = {"ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github", "npm_": "npm"}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_ASSIGN = re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_CHECKED = re.compile(r"[a-z]{3}_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")


@cache
def _cues() -> ahocorasick.Automaton:
    """Cue -> (kind, length). Four hexadecimal digits in a row announce a hexadecimal run."""
    cues = {"".join(x): "hex" for x in product("0123456789abcdef", repeat=4)}
    cues |= dict.fromkeys(ASSIGNED_NAMES, "assign") | {"akia": "access"} | dict.fromkeys(CHECKED_PREFIXES, "checked")
    automaton = ahocorasick.Automaton()
    for cue, kind in cues.items():
        automaton.add_word(cue, (kind, len(cue)))
    automaton.make_automaton()
    return automaton


def _lower(text: str) -> str:
    low = text.lower()
    # A few capitals become two characters in lower case, which would shift every offset.
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def checksum_holds(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` in base 62, padded with zeros to six digits."""
    value = 0
    for digit in check:
        value = value * 62 + BASE62.index(digit)
    return value == zlib.crc32(body.encode())


def find_secrets(text: str | None) -> list[Span]:
    """Spans (kind, start, end) in code points, by start and then kind.

    Matches of a kind don't overlap: the leftmost wins and uses up its
    characters even if it then proves too short or its checksum fails.
    """
    if not text:
        return []
    found_spans: list[Span] = []
    free = {"assign": 0, "access": 0, "hex": 0, "checked": 0}
    for last, (kind, length) in _cues().iter(_lower(text)):
        start = last + 1 - length
        if start < free[kind]:
            continue
        if kind == "hex":
            if found := _HEX.match(text, start):
                free[kind] = found.end()
                if found.end() - start >= 16:
                    found_spans.append((kind, start, found.end()))
        elif kind == "assign":
            if found := _ASSIGN.match(text, start):
                free[kind] = found.end()
                if len(found[1]) >= 12:
                    found_spans.append((kind, start, found.end()))
        elif kind == "access":
            if found := _ACCESS.match(text, start):
                free[kind] = found.end()
                if found.end() - start >= 18:
                    found_spans.append((kind, start, found.end()))
        elif (found := _CHECKED.match(text, start)) and checksum_holds(found[1], found[2]):
            free[kind] = found.end()
            found_spans.append((CHECKED_PREFIXES[text[start : start + 4]], start, found.end()))
    return sorted(found_spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets(text: str | Column) -> Column:
    """Array of (kind, start, end) for every credential in the text; empty for null.

    Kinds: ``assign`` (a name such as *password* or *token* with a value of 12
    or more characters), ``access`` (cloud access keys), ``hex`` (16 or more
    hexadecimal digits), and ``github`` and ``npm`` (tokens whose built-in
    checksum holds). Rows are independent of each other, so repeated rows and
    ties need no rule; other columns stay as they are.
    """
    return spans(find_secrets, text)
