"""The corpus operators applied to the documents of a table folder.

Each job takes (spark, folder), reads the whole ``documents`` table (doc_id,
text, lang, source, n_chars) and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custos.llm import byte_bpe, language, merkle, personal_data, secrets, token_files
from custos.llm.exact_duplicates import exact_duplicates
from custos.llm.mixing import mix
from custos.llm.near_duplicates import near_duplicates
from custos.llm.periodic_runs import periodic_runs
from custos.llm.quality import quality
from custos.llm.repeated_lines import without_repeated_lines
from custos.llm.sharding import shards
from custos.session import work_dir
from custos.sources.tables import read_table


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _joined(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(docs: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of each of ``kinds``, a digest of their spans, and all spans."""

    def of(*some: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*some))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return docs.select("doc_id", *counts, F.sha2(_joined(of(*kinds)), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each text, learned from two thirds of the labelled documents; the rest are ``held_out``."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    trees = language.learn(docs.where("NOT held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), trees).select("doc_id", "held_out", "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each text: assigned passwords and tokens, access keys, long hexadecimal digits, checked tokens."""
    docs = read_table(spark, folder, "documents")
    return _span_report(docs.select("doc_id", secrets.secrets("text").alias("found")), ("assign", "access", "hex"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources by weights 5, 2 and 1 takes of each document."""
    mixed = mix(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one that stays of all with the same text."""
    found = exact_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each text and whether it is good enough to keep."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality(read_table(spark, folder, "documents").select("doc_id", "text")).select(*columns)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal bytes, split by language, source and length."""
    placed = shards(read_table(spark, folder, "documents"), ["lang", "source", "n_chars"], count=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE ids of each text and the bytes decoded from them, as digests."""
    ranks = byte_bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Email and network addresses, card and phone numbers, logins and bank accounts in each text."""
    docs = read_table(spark, folder, "documents")
    return _span_report(docs.select("doc_id", personal_data.personal_data("text").alias("found")), ("email", "ip", "card", "phone"))


def document_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None, path: str | None = None, end: int = 1) -> DataFrame:
    """Write all texts' ids, each text closed by ``end``, to token files; return what these hold of each document."""
    definition = token_files.read_definition(_tokenizer_file("word_bpe_49k.json", tokenizers))
    path = path or work_dir(spark, "token-files")
    packed = token_files.narrowest(definition, end)
    token_files.write_tokens(token_files.tokenize(read_table(spark, folder, "documents"), definition, end, packed=packed), path, packed=packed)
    read = token_files.read_tokens(spark, path)
    return read.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each text and the group of near copies that it belongs to."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=3, bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each text loses because many documents share them, and a digest of what is left."""
    found = without_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", "most_shared", F.sha2("kept_lines", 256).alias("kept_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """The longest passage of each text (doc_id, text) that repeats itself, with digests of all such runs and of the text without them."""
    found = periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    written = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length DIV -longest.period").alias("exponent_milli"),
        F.sha2(written, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def verified_documents(docs: DataFrame, received: Column) -> DataFrame:
    """Whether the manifest of ``docs`` proves the ``received`` text of each document, with a digest of the proof."""
    others = ("doc_id", "source", "lang", "n_chars")
    manifest = merkle.build(docs.withColumn("received", merkle.leaf(*others, received)), merkle.leaf(*others, "text"), carry=("received",))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    proven = manifest.proofs().withColumns({"proof_sha256": F.sha2(siblings, 256), "folded_root": merkle.folded("received")})
    return proven.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
