"""Tokenizing against the libraries' own results, and round trips."""

from __future__ import annotations

import base64
import os
import random
import tempfile
import unicodedata

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from custos.llm import byte_bpe, token_files
from custos.llm.huffman import Code, code_lengths

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHARACTERS = [*"%*$ \n\t'''''strevmldLAB1²½é,.;  \x1c\x85漢ß\U0001f600́ ΣςİK-#<|>", "<|endoftext|>", "it's. "]


def _ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def _texts(n, seed):
    pick = random.Random(seed)
    return ["".join(pick.choice(CHARACTERS) for _ in range(pick.randint(0, 40))) for _ in range(n)]


@pytest.fixture(scope="session")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="session")
def definition():
    return token_files.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_byte_bpe_equals_library(ranks, odd_texts):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    codec = byte_bpe.Codec(ranks)
    texts = [*_texts(20_000, 1), *(t or "" for t in odd_texts), "a" * 3000]
    for text, (ids, offsets) in zip(texts, codec.encode(texts), strict=True):
        assert _ids(ids) == library.encode_ordinary(text), text
        assert codec.decode(ids) == text.encode()
        for token, start in zip(_ids(ids)[:20], _ids(offsets)):
            assert text.encode()[start:].startswith(library.decode_single_token_bytes(token))


def test_byte_bpe_columns(ranks, documents):
    encoded = byte_bpe.encode(documents, ranks)
    rows = byte_bpe.decode(encoded, ranks).collect()
    assert set(encoded.columns) == {*documents.columns, "token_ids", "token_offsets"}
    assert len(rows) == 13
    assert all(bytes(r["decoded"]) == (r["text"] or "").encode() for r in rows)
    assert byte_bpe.encode(documents.where("false"), ranks).count() == 0


def test_word_tokenizer_equals_library(definition, odd_texts):
    library, texts = Tokenizer.from_str(definition), [*_texts(10_000, 2), *(t or "" for t in odd_texts)]
    for text, ids in zip(texts, token_files.WordTokenizer(definition).encode(texts), strict=True):
        assert _ids(ids) == library.encode(text, add_special_tokens=False).ids, text


def test_every_character_gives_the_library_s_ids(definition):
    known = [chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) not in ("Cn", "Co", "Cs")]
    # Alone, within a word, before a mark, and before a mark that more follows.
    words = [form.format(c) for c in known if not c.isspace() for form in ("{}", "a{}b", "a{},", "{}.)", "A{}?b")]
    texts = [" ".join(words[i : i + 500]) for i in range(0, len(words), 500)]
    library, own = Tokenizer.from_str(definition), token_files.WordTokenizer(definition)
    for text, ids, expected in zip(texts, own.encode(texts), library.encode_batch(texts, add_special_tokens=False), strict=True):
        if _ids(ids) != expected.ids:
            word = next(w for w in text.split() if _ids(b"".join(own.encode([w]))) != library.encode(w, add_special_tokens=False).ids)
            raise AssertionError(f"{word!a} differs")


@pytest.mark.parametrize("n", [1, 2, 5, 3000])
def test_huffman_round_trip(n):
    pick = np.random.default_rng(n)
    counts = (pick.pareto(0.4, n) * 10 + 1).clip(max=1e12).astype(np.int64)
    lengths = code_lengths(counts, 12)
    assert lengths.max() <= 12 and (0.5 ** lengths.astype(float)).sum() <= 1
    symbols = np.sort(pick.choice(50_000, n, replace=False))
    values = pick.choice(symbols, 70_001)
    code = Code(symbols, lengths)
    for size in (0, 1, 128, 129, len(values)):
        assert (code.decode(*code.encode(values[:size]), size) == values[:size]).all()


def test_huffman_lengths_are_the_best():
    # Without a limit that matters, these are the well-known lengths for the example's counts.
    assert sorted(code_lengths(np.array([45, 13, 12, 16, 9, 5]), 10)) == [1, 3, 3, 3, 4, 4]
    assert sorted(code_lengths(np.array([45, 13, 12, 16, 9, 5]), 3)) == [2, 2, 3, 3, 3, 3]


@pytest.mark.parametrize("packed", [token_files.WIDE, token_files.NARROW])
def test_token_files_round_trip(spark, documents, definition, packed):
    path = tempfile.mkdtemp(prefix="custos-test-") + "/files"
    rows = documents.unionByName(documents.limit(1).selectExpr("CAST(NULL AS LONG) AS doc_id", "* EXCEPT (doc_id)"))
    texts = {r["doc_id"]: r["text"] for r in rows.select("doc_id", "text").collect()}
    token_files.write_tokens(token_files.tokenize(rows, definition, end=1, packed=packed), path, block=200, packed=packed)
    read = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r["start"])
    assert [r["key"] for r in read] == [None, *sorted([*range(12), 5])]
    library, start = Tokenizer.from_str(definition), 0
    for row in read:
        assert _ids(row["token_ids"]) == [*library.encode(texts[row["key"]] or "", add_special_tokens=False).ids, 1]
        assert (row["start"], row["n_tokens"]) == (start, len(_ids(row["token_ids"])))
        start += row["n_tokens"]


def test_token_files_of_nothing(spark, documents, definition):
    path = tempfile.mkdtemp(prefix="custos-test-") + "/files"
    token_files.write_tokens(token_files.tokenize(documents.where("false"), definition, end=1), path)
    assert token_files.read_tokens(spark, path).count() == 0
