"""Duplicates, quality, mixing, shards and languages against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from conftest import prose
from pyspark.sql import functions as F

from custos.llm.components import components
from custos.llm.exact_duplicates import exact_duplicates
from custos.llm.language import identify, learn
from custos.llm.mixing import mix, targets
from custos.llm.near_duplicates import DEPTH, Tree, _dealt, link_within, near_duplicates, near_links
from custos.llm.quality import clean_lines, quality
from custos.llm.sharding import _places, _together, shards

WORD = r"[^\x20\x09-\x0D]+"


def _groups(n, linked):
    """The smallest member of each position's group."""
    root = list(range(n))
    while True:
        after = [min([root[i], *(root[j] for j in range(n) if linked(i, j))]) for i in range(n)]
        if after == root:
            return root
        root = after


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates(documents, weak):
    # The weak digest is the same for many texts, as any digest could be for two.
    digest = {"digest": lambda t: F.length(t) % 2} if weak else {}
    rows = documents.select("doc_id", "text").collect()
    same = defaultdict(list)
    for row in rows:
        same[row["text"] or ""].append(row["doc_id"])
    found = exact_duplicates(documents, **digest).collect()
    texts = dict(rows)
    assert Counter(r["doc_id"] for r in found) == Counter(r["doc_id"] for r in rows)
    for row in found:
        group = same[texts[row["doc_id"]] or ""]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(group), len(group), row["doc_id"] == max(group))
        assert weak or row["digest"] == hashlib.sha256((texts[row["doc_id"]] or "").encode()).hexdigest()
    assert exact_duplicates(documents.where("false")).count() == 0


def _measures(text):
    words = re.findall(WORD, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    repeated = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(8)}
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)]


def test_quality_measures(spark, documents, odd_texts):
    run = prose(5, 30).replace("\n", " ")
    texts = [*odd_texts, "a " * 500, f"{run} b {run}", f"{run}\n{run}\n{run}", "a b c d e f g h a b c d e f g h", "# * | <b> $5 & 3%\n" * 4]
    rows = quality(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")).collect()
    for row in rows:
        own = [row[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        assert own == _measures(texts[row["doc_id"]]), texts[row["doc_id"]]
        assert row["base_failed"] == (own[0] < 20 or 100 * own[4] > 30 * own[0])
        assert not (row["kept"] and row["base_failed"])
    assert quality(documents).count() == 13 and quality(documents.where("false")).count() == 0


def test_quality_keeps_prose_and_drops_lines(spark):
    clean = prose(6, 60)
    # Lines made up as examples of menus, notices and shouting.
    dirt = ["Home | News | Sport | Contact", "All rights reserved.", "BUY!! NOW!! CHEAP!!", "a### b$$$ c%%%"]
    mostly = "\n".join([prose(7, 24), *dirt * 12])
    texts = [clean, "\n".join([dirt[0], clean, *dirt[1:]]), mostly, None]
    rows = quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["clean_text"] for r in rows] == [clean, clean, prose(7, 24), None]
    assert [r["kept"] for r in rows] == [True, True, False, False]
    assert spark.range(1).select(clean_lines(F.lit(""))).first()[0] == ""


def test_long_lines_need_a_sentence_mark_of_any_script(spark):
    # Words put together for the test: Urdu, Arabic, Amharic, Burmese, Khmer and Armenian, each with a mark of its own.
    words = {"۔": "یہ ایک کتاب ہے", "،": "هذا كتاب جديد", "።": "ይህ አዲስ መጽሐፍ ነው", "፣": "ይህ አዲስ መጽሐፍ ነው", "။": "ဒါ စာအုပ် ပါ", "។": "នេះ ជា សៀវភៅ", "։": "սա նոր գիրք է"}
    kept = [" ".join([f"{some}{mark}"] * 15) for mark, some in words.items()]
    dropped = [" ".join([some] * 15) for some in [*words.values(), "don't mix this/that & those"]]
    rows = spark.createDataFrame([(line,) for line in kept + dropped], "line string").select("line", clean_lines(F.col("line")).alias("clean")).collect()
    assert {r["line"] for r in rows if r["clean"]} == set(kept)


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or [words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, documents, odd_texts):
    rows = near_duplicates(documents).collect()
    prints = [_fingerprint(t) for t in odd_texts]
    root = _groups(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    assert len(rows) == 13
    for row in rows:
        assert row["fingerprint"] & (1 << 64) - 1 == prints[row["doc_id"]]
        assert row["component_id"] == root[row["doc_id"]]
    assert near_duplicates(documents.where("false")).count() == 0


def _near_points(n):
    """Different numbers, many of them a few bits from others."""
    pick = np.random.default_rng(n)
    base = pick.integers(0, 2**63, n, dtype=np.uint64)
    flips = [np.bitwise_or.reduce(np.uint64(1) << pick.integers(0, 64, (k, n)).astype(np.uint64), 0) for k in (1, 2, 3, 5)]
    return np.unique(np.concatenate([base, *(base ^ f for f in flips)]))


def test_trees_find_all_links(spark):
    points = _near_points(120)
    expected = _groups(len(points), lambda i, j: int(points[i] ^ points[j]).bit_count() <= 3)
    assert link_within(points, np.ones(len(points), bool), 3, leaf=8).tolist() == expected
    # The same in shards, each pair in one of them.
    table = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    roots = components(near_links(table, bits=3, shard=40, sample=300))
    at = {int(p): i for i, p in enumerate(points.view(np.int64))}
    group = {at[r["member"]]: r["root"] for r in roots.collect()}
    ours = [group.get(i, int(p)) for i, p in enumerate(points.view(np.int64))]
    assert all((ours[i] == ours[j]) == (expected[i] == expected[j]) for i in range(len(points)) for j in range(i))
    at, leaf, lives = Tree.grow(points, 3).deal(points, 3)
    assert lives.sum() == len(points) and len(set(leaf[lives])) > 4


def test_copies_stay_few_as_tables_grow():
    points = np.random.default_rng(5).integers(0, 2**64, 20_000, np.uint64)
    near = points ^ np.uint64(1 << 63 | 1 << 20 | 1)
    tree = Tree.grow(np.sort(points)[:2000], DEPTH)
    for prefix in (0, 1, 6, 16):
        at, shard, lives = _dealt(np.concatenate([points, near]), tree, 3, prefix)
        assert len(at) <= (12 if prefix else 3) * 2 * len(points)
        # Each pair meets in a shard where one of them lives.
        homes = set(zip(at[lives].tolist(), shard[lives].tolist()))
        copies = set(zip(at.tolist(), shard.tolist()))
        partner = lambda i: (i + len(points)) % (2 * len(points))
        met = {i % len(points) for i, s in homes if (partner(i), s) in copies}
        assert len(met) == len(points)


def test_components(spark):
    path = [(i, i + 1) for i in range(40, 80)]
    links = [*path, (1, 2), (2, 1), (3, 3), (5, 1), (90, 91), (92, 91), (93, 92), (93, 90), (None, 4)]
    found = {r["member"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 40 for i in range(40, 81)}, 1: 1, 2: 1, 5: 1, 90: 90, 91: 90, 92: 90, 93: 90}


def _shared(sizes, weights, most):
    """Targets by sharing the excess again and again."""
    target, total = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    full = set()
    while len(full) < len(sizes):
        left = total - sum(most * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        over = {s for s in sizes if s not in full and left * weights[s] / weight > most * sizes[s] + 1e-9}
        if not over:
            return target | {s: most * sizes[s] if s in full else left * weights[s] / weight for s in sizes}
        full |= over
    return {s: most * sizes[s] for s in sizes}


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1, 1000, 5, 7, 2000], [0, 0], [0, 9, 3], [10], [5, 1, 1, 900, 3, 2, 2]])
def test_targets(spark, sizes):
    weights = {i: (5.0, 2.0, 1.0)[i % 3] for i in range(len(sizes))}
    rows = [(str(i), False, n, weights[i]) for i, n in enumerate(sizes)]
    found = targets(spark.createDataFrame(rows, "_source string, _none boolean, source_size long, weight double")).collect()
    expected = _shared(dict(enumerate(sizes)), weights, 3)
    assert {int(r["_source"]): r["target"] for r in found} == pytest.approx(expected)


def test_mix(spark, documents):
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', int(1 + id % 97))").alias("text"), F.expr("CASE WHEN id % 3 = 0 THEN 'big' WHEN id % 7 = 0 THEN NULL ELSE concat('s', id % 4) END").alias("source"))
    rows = mix(many).collect()
    assert len(rows) == 6000 and rows and sorted(rows) == sorted(mix(many.repartition(5)).collect())
    taken = Counter()
    for r in rows:
        assert r["size"] == 1 + r["doc_id"] % 97 and 0 <= r["copies"] <= 3
        taken[r["source_size"], r["target"]] += r["copies"] * r["size"]
    assert len(taken) == 6
    for (_, target), words in taken.items():
        assert words == pytest.approx(target, rel=0.02)
    odd = mix(documents).collect()
    assert len(odd) == 13 and all(r["copies"] <= 3 for r in odd)
    assert mix(documents.where("false")).count() == 0


def test_shards(spark, documents):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("concat(lpad(id, 4, '0'), repeat('é', int(id % 50)))").alias("text"), F.expr("if(id % 3 = 0, 'hot', concat('s', id % 9))").alias("source"), (F.col("id") % 50).alias("n_chars"))
    rows = shards(many, ["source", "n_chars"], count=16).collect()
    total, slots = Counter(), defaultdict(list)
    for r in rows:
        assert r["size"] == 2 * (r["doc_id"] % 50) + 5
        total[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(total) == list(range(16))
    assert max(total.values()) - min(total.values()) <= 4 * 100
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r["shard"] for r in shards(many, ["n_chars"], target_bytes=sum(total.values()) // 4).collect()}) == 4
    odd = shards(documents, ["lang", "source", "n_chars"], count=4).collect()
    assert len(odd) == 13 and {r["shard"] for r in odd} <= set(range(4))
    assert shards(documents.where("false"), ["lang", "n_chars"]).count() == 0


def _split(rows, levels):
    """{key: shard} by halving each node's bytes along its widest dimension; ``rows`` are (key, size, places)."""
    nodes = [rows]
    for _ in range(levels):
        halves = []
        for node in nodes:
            widths = [max(p) - min(p) for p in zip(*(places for _, _, places in node))] or [0]
            d, heights = widths.index(max(widths)), Counter()
            for _, size, places in node:
                heights[places[d]] += size
            half, below, border = sum(heights.values()) / 2, 0, 0
            for place, height in sorted(heights.items()):
                if below <= half:
                    border = place + (2 * (half - below) > height)
                below += height
            halves += [[r for r in node if (r[2][d] >= border) == above] for above in (False, True)]
        nodes = halves
    return {key: i for i, node in enumerate(nodes) for key, _, _ in node}


def test_shards_equal_plain_tree(spark):
    pick = random.Random(3)
    # Made-up texts, some repeated in several sources, and one document of an extreme length.
    rows = [(i, "x" * (n := pick.choice([pick.randrange(200), 7, 90])), pick.choice("abc"), n if i else 10**7) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    found = {r["doc_id"]: r["shard"] for r in shards(docs, ["source", "n_chars"], count=8).collect()}
    total = sum(len(t) + 1 for _, t, _, _ in rows)
    own = F.struct(*(p.alias(f"p{i}") for i, p in enumerate(_places(docs, ["source", "n_chars"]))))
    placed = _together(docs.select(F.col("doc_id").alias("_key"), (F.length("text") + 1).alias("size"), F.lit(0).alias("text_crc32"), F.xxhash64(F.col("text").cast("binary")).alias("text"), own.alias("own")), total / 8)
    assert found == _split([(r["_key"], r["size"], r["places"]) for r in placed.collect()], 3)
    groups, lengths = defaultdict(set), defaultdict(list)
    for i, text, _, n in rows:
        groups[text].add(found[i])
        lengths[found[i]].append(n)
    size = Counter(t for _, t, _, _ in rows)
    assert all(len(s) == 1 for t, s in groups.items() if size[t] * (len(t) + 1) <= total / 8)
    # The extreme length leaves the others apart: no shard has them all.
    assert all(max(n for n in own if n < 10**7) - min(own) < 199 for own in lengths.values())


def test_language_on_held_out_texts(spark, documents):
    rows = [(i, prose(i, 5 + i % 40, lang), lang) for i in range(600) for lang in [("en", "de", "es")[i % 3]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = learn(table.where("doc_id < 400"), documents=100)
    found = identify(table.where("doc_id >= 400"), trees).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.99 * len(found)
    odd = {r["doc_id"]: r for r in identify(documents, trees).collect()}
    assert [odd[i]["lang_pred"] for i in (0, 1, 2, 10)] == ["und"] * 4
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    nothing = learn(documents.where("false"))
    assert {r["lang_pred"] for r in identify(documents, nothing).collect()} == {"und"}


def _code_length(text, texts, order):
    """Bits of a text's code after the counts in ``texts``, by dictionaries, byte for byte."""
    seen = defaultdict(Counter)
    padded = lambda t: b"\n" * order + t.lower().encode()
    for data in map(padded, texts):
        for size in range(order + 1):
            for i in range(size, len(data)):
                seen[data[i - size : i]][data[i]] += 1
    bits, data = 0.0, padded(text)
    for i in range(order, len(data)):
        for size in range(order, -1, -1):
            after = seen[data[i - size : i]]
            total = sum(after.values()) + len(after)
            if data[i] in after:
                bits += np.log2(total / after[data[i]])
                break
            bits += np.log2(total / len(after)) if after else 0
        else:
            bits += 8
    return bits


@pytest.mark.parametrize("order", [0, 1, 3])
def test_code_lengths_equal_plain_count(spark, order):
    pick = random.Random(order)
    # Made-up texts in a hundred languages, each of a few letters.
    letters = {f"l{i:02}": pick.sample("abcdefghijklmno éß漢", 4) for i in range(100)}
    text = lambda lang, n: "".join(pick.choice(letters[lang]) for _ in range(n))
    texts = {lang: [text(lang, pick.randrange(1, 60)) for _ in range(3)] for lang in letters}
    rows = [(i, t, lang) for lang, own in texts.items() for i, t in enumerate(own)]
    trees = learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), order=order)
    assert list(trees.trees) == sorted(letters)
    # A language holds its own contexts and no others.
    assert max(sum(map(len, tree.grams)) for tree in trees.trees.values()) < 1000
    for some in ("a", "Abba é", text("l07", 200)):
        expected = [_code_length(some, texts[lang], order) for lang in sorted(letters)]
        assert trees.code_lengths(some, block=50) == pytest.approx(expected, rel=1e-4)
