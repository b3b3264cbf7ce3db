"""Files of token ids for training, in the order of the documents' keys.

A folder holds ``codes``, the canonical Huffman code made from the counts of
all ids, and ``blocks``: rows of whole documents whose ids are coded together
and can be decoded without any other block. Both are Parquet, so they are
written and read by Spark wherever it keeps data, and a task that is repeated
leaves nothing half-written.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from custos.llm.batches import parts
from custos.llm.huffman import LONGEST, Code, code_lengths
from custos.session import work_dir

BLOCKS = "part int, start long, n int, keys array<long>, ends array<int>, packed binary, checkpoints binary"
#: Packed ids: any, or those of a vocabulary below 65,536.
WIDE, NARROW = "<u4", "<u2"
DOCUMENTS = "key long, start long, n_tokens long, token_ids binary"


def _byte_letters() -> dict[int, int]:
    """Byte-level models' letter for each byte: itself if printable, the others from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class Words(dict):
    """Words and their packed ids; ``learn`` gives those of a word met for the first time."""

    def __init__(self, learn: Callable[[bytes], bytes]):
        super().__init__()
        self.learn = learn

    def __missing__(self, word: bytes) -> bytes:
        found = self[word] = self.learn(word)
        return found


class WordTokenizer:
    """A tokenizer that never joins characters across white space, asked once for each different word.

    It must write words in small letters, split them into letters, digits and
    other signs, and put their bytes into byte-level letters. ``ids`` is the
    type of the packed ids.
    """

    #: Words of which the ids are kept; then the table starts anew.
    KEPT = 800_000
    #: Marks that are a piece of their own after a letter or digit.
    MARKS = punctuation.replace("'", "")
    _LETTERS = _byte_letters()

    def __init__(self, definition: str, ids: str = WIDE):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.known = Words(self._learn)
        self.ids = np.dtype(ids).char

    def _ask(self, text: str) -> bytes:
        # The steps before the model only change capitals in a word of letters. Which
        # small letter a capital sigma becomes is left to the library.
        if text.isalpha() and "Σ" not in text and is_normalized("NFC", text) and (low := text.lower()).isalpha():
            ids = [token.id for token in self.model.tokenize(low if low.isascii() else low.encode().decode("latin-1").translate(self._LETTERS))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array(self.ids, ids).tobytes()

    def _learn(self, word: bytes) -> bytes:
        text = word.decode()
        core = text.rstrip(self.MARKS)
        # A letter that isn't in normal form may end in a sign that joins the marks.
        if len(core) < len(text) and core.lower()[-1:].isalnum() and is_normalized("NFC", core) and "<|" not in text:
            return self.known[core.encode()] + self.known[text[len(core) :].encode()]
        return self._ask(text)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of each text."""
        for text in texts:
            if len(self.known) > self.KEPT:
                self.known.clear()
            data = text.encode()
            # Letters A to Z count as small ones, but not in the names of special tokens.
            words = (data if b"<|" in data else data.lower()).split()
            yield b"".join(map(self.known.__getitem__, words))


@cache
def _tokenizer(definition: str, ids: str) -> WordTokenizer:
    """One for each Python worker."""
    return WordTokenizer(definition, ids)


def read_definition(path: str) -> str:
    """The content of a tokenizer file, which is sent to the tasks (a megabyte or two)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def narrowest(definition: str, end: int) -> str:
    """The smaller type of integers that holds ``end`` and all ids of a tokenizer."""
    return NARROW if max(end, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16 else WIDE


def tokenize(docs: DataFrame, definition: str, end: int, key: str = "doc_id", text: str = "text", packed: str = WIDE) -> DataFrame:
    """(key, token_ids) with ``end`` after each text; null texts have only that. Ids are of type ``packed``."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    last = np.array([end], packed).tobytes()

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts(batches):
            found = _tokenizer(shared.value, packed).encode(t.as_py() or "" for t in texts)
            yield pa.array([own + last for own in found], pa.binary())

    return docs.select(F.col(key).cast("long").alias("key"), ids(F.col(text)).alias("token_ids"))


def _count(batches: Iterator[pa.RecordBatch], packed: str) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        n = np.bincount(np.frombuffer(b"".join(batch["token_ids"].to_pylist()), packed))
        total = np.pad(total, (0, max(0, len(n) - len(total))))
        total[: len(n)] += n
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"id": pa.array(seen.astype(np.int64)), "n": pa.array(total[seen])})


def _blocks(batches: Iterator[pa.RecordBatch], code: Code, size: int, packed: str) -> Iterator[pa.RecordBatch]:
    part, start, width = TaskContext.get().partitionId(), 0, np.dtype(packed).itemsize
    keys: list[int | None] = []
    ids: list[bytes] = []
    held = 0

    def block() -> pa.RecordBatch:
        values = np.frombuffer(b"".join(ids), packed)
        coded, checkpoints = code.encode(values)
        ends = np.cumsum([len(x) // width for x in ids])
        rows = [{"part": part, "start": start, "n": len(values), "keys": keys, "ends": ends.tolist(), "packed": coded, "checkpoints": checkpoints}]
        return pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), ("start", pa.int64()), ("n", pa.int32()), ("keys", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32())), ("packed", pa.binary()), ("checkpoints", pa.binary())]))

    for batch in batches:
        for key, own in zip(batch["key"].to_pylist(), batch["token_ids"].to_pylist()):
            keys.append(key)
            ids.append(own)
            held += len(own) // width
            if held >= size:
                yield block()
                start, held, keys, ids = start + held, 0, [], []
    if keys:
        yield block()


def write_tokens(tokens: DataFrame, path: str, block: int = 1 << 16, longest: int = 16, packed: str = WIDE) -> None:
    """Write (key, token_ids), ids of type ``packed``, to a new folder ``path``, in ascending order of key.

    Null keys come first; rows with the same key are ordered by their ids. A
    block is closed at ``block`` ids or more, so that a longer document has one
    of its own. ``longest`` limits the codes' bits if the ids allow it.
    """
    spark = tokens.sparkSession
    kept = work_dir(spark, "tokens")
    tokens.write.option("compression", "zstd").parquet(kept)
    tokens = spark.read.schema(tokens.schema).parquet(kept)
    # One row for each id of the vocabulary at most.
    counts = tokens.select("token_ids").mapInArrow(lambda batches: _count(batches, packed), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toPandas()
    limit = max(longest, (max(len(counts), 1) - 1).bit_length())
    if limit > LONGEST:
        raise ValueError(f"more than {1 << LONGEST} different ids")
    lengths = code_lengths(counts["n"].to_numpy(), limit) if len(counts) else np.zeros(0, np.uint8)
    spark.createDataFrame(counts[["id"]].assign(length=lengths.astype(np.int32)), "id long, length int").coalesce(1).write.parquet(f"{path}/codes")
    code = spark.sparkContext.broadcast(Code(counts["id"].to_numpy(), lengths))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = tokens.repartitionByRange(parts, "key").sortWithinPartitions("key", "token_ids")
    ordered.mapInArrow(lambda batches: _blocks(batches, code.value, block, packed), BLOCKS).write.parquet(f"{path}/blocks")


def _documents(batches: Iterator[pa.RecordBatch], code: Code) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = code.decode(row["packed"], row["checkpoints"], row["n"]).astype("<u4").tobytes()
            ends = np.array(row["ends"], np.int64)
            n = np.diff(ends, prepend=0)
            own = [ids[4 * a : 4 * b] for a, b in zip((ends - n).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(row["keys"], pa.int64()), pa.array(row["start"] + ends - n), pa.array(n), pa.array(own, pa.binary())], ["key", "start", "n_tokens", "token_ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, n_tokens, token_ids) of each document in the folder; ``start`` counts the ids before it."""
    codes = spark.read.parquet(f"{path}/codes").orderBy("id").toPandas()
    code = spark.sparkContext.broadcast(Code(codes["id"].to_numpy(), codes["length"].to_numpy(np.uint8)))
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row for each part of the write, not for each document.
    parts = blocks.groupBy("part").agg(F.sum("n").alias("own")).withColumn("before", F.sum("own").over(Window.orderBy("part")) - F.col("own"))
    placed = blocks.join(parts, "part").withColumn("start", F.col("start") + F.col("before")).drop("before", "own")
    return placed.mapInArrow(lambda batches: _documents(batches, code.value), DOCUMENTS)
