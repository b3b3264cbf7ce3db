"""Language identification by prediction by partial matching.

For each language, a tree of byte contexts of up to ``order`` bytes holds how
often each byte followed. The length of a text's code under a language's frozen
counts is the sum over its bytes; where a context has not seen the byte, the
escape is paid and the next shorter context asked. The shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Parts in which a language's documents are ranked before the first of all are chosen.
PARTS = 64


def _bytes(text: str, order: int) -> np.ndarray:
    """The text in lower case, after line breaks that give its first bytes a whole context too."""
    return np.frombuffer(b"\n" * order + text.lower().encode("utf-8", "replace"), np.uint8)


def _grams(data: np.ndarray, length: int) -> np.ndarray:
    """Each run of ``length`` bytes as one integer, by its first byte's position."""
    n = len(data) - length + 1
    found = np.zeros(max(n, 0), np.uint64)
    for i in range(length if n > 0 else 0):
        found = found << np.uint64(8) | data[i : n + i]
    return found


@dataclass
class ContextTree:
    """Frozen code lengths of one language, for the contexts that it has.

    ``grams[k]`` are the contexts of ``k`` bytes with their next byte, ascending, and
    ``bits[k]`` that byte's code length, escapes included. ``contexts[k]`` and
    ``escapes[k]`` are the contexts alone and the cost of leaving them.
    """

    grams: list[np.ndarray] = field(default_factory=list)
    bits: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    escapes: list[np.ndarray] = field(default_factory=list)

    def grow(self, grams: np.ndarray, n: np.ndarray) -> None:
        """Add the next longer contexts: different grams, ascending, and how often each was seen."""
        # Seen bytes share a context with one escape count for each different byte.
        contexts, at, kinds = np.unique(grams >> np.uint64(8), return_inverse=True, return_counts=True)
        total = np.bincount(at, n, len(contexts)) + kinds
        self.grams.append(grams)
        self.bits.append(np.log2(total[at] / n).astype(np.float32))
        self.contexts.append(contexts)
        self.escapes.append(np.log2(total / kinds).astype(np.float32))

    def lengths(self, grams: np.ndarray, size: int) -> np.ndarray:
        """Code length of the last byte of each gram after the ``size - 1`` others; ``grams`` ascend."""
        if not size:
            return np.full(len(grams), 8, np.float32)
        found, seen = _looked_up(self.grams[size - 1], self.bits[size - 1], grams)
        missing = np.flatnonzero(~seen)
        if len(missing):
            shorter, back = np.unique(grams[missing] & np.uint64((1 << 8 * (size - 1)) - 1), return_inverse=True)
            left, _ = _looked_up(self.contexts[size - 1], self.escapes[size - 1], grams[missing] >> np.uint64(8))
            found[missing] = left + self.lengths(shorter, size - 1)[back]
        return found


def _looked_up(keys: np.ndarray, values: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each key asked for, 0 for others, and whether it is there."""
    if not len(keys):
        return np.zeros(len(asked), np.float32), np.zeros(len(asked), bool)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    there = keys[at] == asked
    return np.where(there, values[at], np.float32(0)), there


@dataclass
class ContextTrees:
    """The trees of all languages, by name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, text: str, block: int = 1 << 18) -> np.ndarray:
        """Bits of the whole text's code in each language."""
        data = _bytes(text, self.order)
        total = np.zeros(len(self.trees))
        for start in range(0, len(data) - self.order, block):
            # Each different gram is looked up once.
            grams, n = np.unique(_grams(data[start : start + block + self.order], self.order + 1), return_counts=True)
            total += [tree.lengths(grams, self.order + 1) @ n for tree in self.trees.values()]
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability, all languages being as likely beforehand."""
        if not text or not self.trees or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return list(self.trees)[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def _count(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, texts in pd.DataFrame({"lang": batch["lang"].to_pylist(), "text": batch["text"].to_pylist()}).groupby("lang")["text"]:
            data = [_bytes(t, order) for t in texts]
            for size in range(1, order + 2):
                grams, n = np.unique(np.concatenate([_grams(x, size) for x in data]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "size": pa.array(np.full(len(grams), size, np.int32)), "gram": pa.array(grams.astype(np.int64)), "n": pa.array(n.astype(np.int64))})


_TREE = ("grams", "bits", "contexts", "escapes")


def _tree(key: tuple[pa.Scalar, ...], counts: pa.Table, order: int) -> pa.Table:
    """The tree of one language as packed arrays, a row for each length of contexts."""
    tree = ContextTree()
    sizes, grams, n = (counts[name].to_numpy() for name in ("size", "gram", "n"))
    for size in range(1, order + 2):
        own = np.flatnonzero(sizes == size)
        own = own[np.argsort(grams[own].view(np.uint64))]
        tree.grow(grams[own].view(np.uint64), n[own])
    rows = [{"lang": key[0].as_py(), "size": i, **{name: getattr(tree, name)[i].tobytes() for name in _TREE}} for i in range(order + 1)]
    return pa.Table.from_pylist(rows, pa.schema([("lang", pa.string()), ("size", pa.int32()), *((name, pa.binary()) for name in _TREE)]))


def learn(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", order: int = 3, documents: int = 1500) -> ContextTrees:
    """Context trees from labelled documents.

    ``documents`` bounds how many of each language are learnt from: those with the
    smallest hashed key. Every context in them counts, and each language holds only its
    own. Rows with a null text or language teach nothing; without any others, every
    prediction will be ``und``.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6: a context and its next byte fill one integer")
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    chosen = labelled.select("lang", "key", F.xxhash64("key").alias("hashed")).withColumn("part", F.pmod("hashed", F.lit(PARTS)))
    # The first of each part, then the first of those: no task ranks a whole language.
    for group in (["lang", "part"], ["lang"]):
        first = Window.partitionBy(*group).orderBy("hashed", "key")
        chosen = chosen.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= documents)
    sample = labelled.join(F.broadcast(chosen.select("lang", "key").distinct()), ["lang", "key"], "left_semi")
    counts = sample.mapInArrow(lambda batches: _count(batches, order), "lang string, size int, gram long, n long").groupBy("lang", "size", "gram").agg(F.sum("n").alias("n"))
    packed = counts.groupBy("lang").applyInArrow(lambda own, rows: _tree(own, rows, order), "lang string, size int, " + ", ".join(f"{name} binary" for name in _TREE))
    trees: dict[str, ContextTree] = {}
    for row in packed.orderBy("lang", "size").toLocalIterator():
        tree = trees.setdefault(row["lang"], ContextTree())
        for name, kind in zip(_TREE, ("<u8", "<f4", "<u8", "<f4")):
            getattr(tree, name).append(np.frombuffer(bytes(row[name]), kind))
    return ContextTrees(trees, order)


def identify(docs: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole text and nothing else.

    Texts that are null or have no letter get ``und`` and 0. Between languages
    with equally long codes the first by name wins. Existing columns of these
    two names are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    both = docs.withColumn("lang_pred", predicted(F.col(text)))
    return both.withColumns({"score": F.col("lang_pred")["score"], "lang_pred": F.col("lang_pred")["lang"]})
