"""Secrets and personal data against plain searches with one regular expression for each kind."""

from __future__ import annotations

import random
import re
import zlib

from custos.llm.personal_data import find_personal_data, iban_holds, luhn_holds, personal_data
from custos.llm.secrets import BASE62, find_secrets, secrets


def _digits(text):
    return re.sub(r"[^0-9]", "", text)


SECRETS = {
    "assign": (r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[1]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"([0-9]+)(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(_digits(m[0])) <= 19 and luhn_holds(_digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(_digits(m[0])) <= 15),
}


def _plain(text, rules):
    return {(kind, m.start(), m.end()) for kind, (pattern, holds) in rules.items() for m in re.finditer(pattern, text) if holds(m)}


def _texts(pieces, n, seed):
    """Made-up texts of pieces of credentials and addresses in any order."""
    pick = random.Random(seed)
    return ["".join(pick.choice(pieces) for _ in range(pick.randint(1, 14))) for _ in range(n)]


def test_secrets_equal_plain_search():
    # Invented pieces, none of them a real credential.
    pieces = ["token", "PassWord", "api_key", "APIKEY", "secret", "ſecret", "toKen", "İ", "=", " : ", "'", '"', "AKIA", "AKIAQ7", "ABCD1234EFGH", "deadbeef", "0f9e8d7c6b5a4938", "abc", "x", " ", ".", "DEAD", "ghp_"]
    for text in _texts(pieces, 20_000, 1):
        found = find_secrets(text)
        assert {s for s in found if s[0] in SECRETS} == _plain(text, SECRETS), text
        assert [s[1] for s in found] == sorted(s[1] for s in found)


def test_tokens_count_only_with_their_checksum():
    body, value, check = "0123456789abcdefghijABCDEFGHIJ", zlib.crc32(b"0123456789abcdefghijABCDEFGHIJ"), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        check = BASE62[digit] + check
    # Made up for the test: a body of letters in order with its right and a wrong checksum.
    right, wrong = f"x ghp_{body}{check} y", f"x ghp_{body}{check[:-1]}{'0' if check[-1] != '0' else '1'} y"
    assert ("github", 2, 42) in find_secrets(right)
    assert not [s for s in find_secrets(wrong) if s[0] == "github"]


def test_personal_data_equals_plain_search():
    # Invented pieces of addresses and numbers.
    pieces = ["ann.b", "@", "mail", ".", "example.com", "-", " ", "10", "255", "256", ".1", "4539578763621486", "4539 5787 6362 1486", "+", "+1 (555) 0", "12-34", "7", "é", "://", "IBAN ", "000"]
    for text in _texts(pieces, 20_000, 2):
        found = find_personal_data(text)
        assert {s for s in found if s[0] in PERSONAL} == _plain(text, PERSONAL), text


def test_accounts_and_logins():
    # The account is the usual example of the format, not a real one.
    text = "IBAN: GB82 WEST 1234 5698 7654 32 AND ftp://bob:pw@host.example/x"
    assert iban_holds("GB82WEST12345698765432") and not iban_holds("GB83WEST12345698765432")
    kinds = {kind: text[a:b] for kind, a, b in find_personal_data(text)}
    assert kinds["iban"] == "GB82 WEST 1234 5698 7654 32"
    assert kinds["login"] == "ftp://bob:pw@host.example"


def test_columns_of_odd_rows(documents):
    rows = documents.select("doc_id", "text", secrets("text").alias("a"), personal_data("text").alias("b")).collect()
    assert len(rows) == 13
    for row in rows:
        assert [tuple(s) for s in row["a"]] == find_secrets(row["text"])
        assert [tuple(s) for s in row["b"]] == find_personal_data(row["text"])
    assert documents.where("false").select(secrets("text")).count() == 0
