"""From raw documents to token ids: clean, remove copies, mix the sources, encode.

``python corpus_pipeline.py TABLES`` runs all stages over ``TABLES/documents.parquet``.
Each stage takes (spark, docs, folder) and works on all that the one before kept.
All but the last return the columns of ``documents``, which may have others of any
name; these keep their values. The last one replaces ``token_ids`` and
``token_offsets``. Ids may be null or repeated: once exact duplicates are gone, the
text tells a row from all others.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custos.llm import byte_bpe
from custos.llm.exact_duplicates import distinct_texts, sha256
from custos.llm.mixing import mix
from custos.llm.near_duplicates import near_duplicates
from custos.llm.quality import quality
from custos.session import build_session, materialize
from custos.sources.tables import read_table


def _rows(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as one column ``row``, with its ``doc_id``, ``source`` and ``text`` and the text's ``digest``.

    So no column of ``docs`` meets one that an operator adds. Null texts count as empty.
    """
    return docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", "text", sha256(F.coalesce("text", F.lit(""))).alias("digest"))


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them."""
    judged = quality(docs.select(F.struct(*docs.columns).alias("row"), "text")).where("kept")
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return judged.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, also where ids are repeated."""
    return distinct_texts(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, null being the largest."""
    keyed = _rows(docs).select("text", "digest", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "digest").alias("key"))
    first = near_duplicates(keyed, key="key", shingle=3, bits=3).where("key <=> component_id").select("key.digest")
    return _rows(docs).join(first, "digest", "left_semi").select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, some not at all and some repeated."""
    copies = mix(_rows(docs), key="digest").where("copies > 0").select("digest", "copies")
    taken = _rows(docs).select("row", "digest").join(copies, "digest")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids and the offset of each token."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs, ranks)


STAGES = [
    ("quality rules", clean),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a table folder, each written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).groupBy("lang", "source").agg(F.count("*").alias("documents"), F.sum(F.octet_length("token_ids") / 4).alias("tokens")).show(100, False)
