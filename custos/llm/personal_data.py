"""Personal data in texts: addresses, account numbers and phone numbers.

One Aho-Corasick pass finds anchors (at-signs, URL schemes, digits next to
digits or dots, the word IBAN); a small parser per kind expands each anchor to
both sides and checks what it found.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import product

import ahocorasick
from pyspark.sql import Column

from custos.llm.spans import Span, spans

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "login", "iban")

_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/?#@:]+(?::[^\s/?#@]*)?@[A-Za-z0-9.-]+")
_IBAN = re.compile(r"(?i:iban)[\x20:#=]{0,3}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})")


@cache
def _anchors() -> ahocorasick.Automaton:
    """Anchor -> (kind, length)."""
    anchors = {"@": "email", "://": "login"}
    anchors |= {f"+{a}": "phone" for a in "0123456789"}
    for a, b in product("0123456789", repeat=2):
        anchors |= {f"{a}.{b}": "ip", a + b: "card", f"{a} {b}": "card", f"{a}-{b}": "card"}
    anchors |= {"".join(x): "iban" for x in product("iI", "bB", "aA", "nN")}
    automaton = ahocorasick.Automaton()
    for anchor, kind in anchors.items():
        automaton.add_word(anchor, (kind, len(anchor)))
    automaton.make_automaton()
    return automaton


def _back(text: str, start: int, free: int, allowed: frozenset[str]) -> int:
    """The first position of the run of allowed characters that ends before ``start``, not before ``free``."""
    while start > free and text[start - 1] in allowed:
        start -= 1
    return start


def luhn_holds(digits: str) -> bool:
    """The check digit of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def iban_holds(account: str) -> bool:
    """The two check digits of an international bank account number."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _email(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    start = _back(text, at, free, _MAILBOX)
    domain = _DOMAIN.match(text, at) if start < at else None
    return (start, domain.end(), True) if domain else None


def _byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def _ip(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = _IP.match(text, _back(text, at, free, _DIGITS))
    return (found.start(), found.end(), all(_byte(x) for x in found.groups())) if found else None


def _card(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = _CARD.match(text, at)
    digits = found[0].replace(" ", "").replace("-", "")
    return found.start(), found.end(), 16 <= len(digits) <= 19 and luhn_holds(digits)


def _phone(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = _PHONE.match(text, at)
    return (found.start(), found.end(), 8 <= sum(c in _DIGITS for c in found[0]) <= 15) if found else None


def _login(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = _LOGIN.match(text, at)
    start = _back(text, at, free, _MAILBOX)
    return (start, found.end(), start < at) if found else None


def _iban(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = _IBAN.match(text, at)
    # What follows the number may look like more of it: the longest part with valid check digits counts.
    for end in range(found.end(), found.start(1) + 14, -1) if found else ():
        account = text[found.start(1) : end].replace(" ", "")
        if text[end - 1] != " " and len(account) >= 15 and iban_holds(account):
            return found.start(1), end, True
    return None


_PARSERS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "login": _login, "iban": _iban}


def find_personal_data(text: str | None) -> list[Span]:
    """Spans (kind, start, end) in code points, by kind and then start.

    Matches of a kind don't overlap: the leftmost wins and uses up its
    characters even if its check then fails.
    """
    if not text:
        return []
    by_kind: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)
    for last, (kind, length) in _anchors().iter(text):
        at = last + 1 - length
        if at >= free[kind] and (found := _PARSERS[kind](text, at, free[kind])):
            start, free[kind], holds = found
            if holds:
                by_kind[kind].append((kind, start, free[kind]))
    return [span for kind in KINDS for span in by_kind[kind]]


def personal_data(text: str | Column) -> Column:
    """Array of (kind, start, end) for all personal data in the text; empty for null.

    Kinds: ``email``, ``ip`` (version 4), ``card`` (16 to 19 digits with a valid
    check digit), ``phone`` (international form), ``login`` (a URL that carries a
    user name) and ``iban`` (an account number announced as such, check digits
    valid). Rows are independent of each other; other columns stay as they are.
    """
    return spans(find_personal_data, text)
