"""The stages from documents to token ids on a small table."""

from __future__ import annotations

import tempfile

import corpus_pipeline
from conftest import prose


def _after_each_stage(spark, rows):
    """The rows after each stage but the last, for (doc_id, text) in one source."""
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        yield [(r["doc_id"], r["text"]) for r in docs.collect()]


def test_stages(spark):
    texts = [prose(i, 80) for i in range(60)]
    near = texts[3].replace("\n", " ")
    # Made-up documents: copies of the first, one with other line breaks, a menu, an empty and a null one.
    texts += [texts[0]] * 5 + [near, "Home | News | Sport | Contact\n" * 20, "", None]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    folder = tempfile.mkdtemp(prefix="custos-test-")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        docs = after
        ids.append(sorted(r["doc_id"] for r in docs.select("doc_id").collect()))
    assert ids[0] == list(range(66))
    assert ids[1] == [*range(1, 60), 64, 65]
    assert ids[2] == [*range(1, 60), 64]
    assert set(ids[3]) <= set(ids[2]) and max(map(ids[3].count, ids[3])) <= 3
    result = corpus_pipeline.run(spark, folder)
    assert sorted(r["doc_id"] for r in result.collect()) == ids[3]
    assert {"token_ids", "token_offsets"} < set(result.columns)


def test_repeated_rows_stay_once(spark):
    rows = [(i, prose(i, 80)) for i in range(20)]
    clean, distinct, unlike, mixed = _after_each_stage(spark, rows + [rows[4]] * 6)
    assert len(clean) == 26
    assert sorted(distinct) == sorted(unlike) == rows
    # One source alone is taken as it is.
    assert sorted(mixed) == rows


def test_rows_with_null_or_shared_ids_stay(spark):
    texts = [prose(i, 80) for i in range(20)]
    # The first six have no id, the next four share one; the last is a near copy of the first.
    rows = [(None if i < 6 else 6 if i < 10 else i, t) for i, t in enumerate([*texts, texts[0].replace("\n", " ")])]
    clean, distinct, unlike, mixed = _after_each_stage(spark, rows)
    by_text = lambda some: sorted(some, key=lambda row: row[1])
    assert by_text(clean) == by_text(distinct) == by_text(rows)
    assert by_text(unlike) == by_text(mixed) == by_text(rows[1:])


def test_other_columns_keep_their_values(spark):
    # Named like columns that the operators add or use.
    names = ["copies", "kept", "n_words", "_digest", "_given", "digest", "row", "key", "clean_text", "_words", "size", "salt", "fingerprint", "target", "text_crc32", "decoded"]
    own = [f"concat('{n}', doc_id) AS `{n}`" for n in names]
    rows = [(i, prose(i, 80), "en", "ab"[i % 2], 1) for i in range(12)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.selectExpr("*", *own, "map('b', doc_id, 'a', 1) AS _map", "CAST(NULL AS MAP<STRING,INT>) AS none")
    for _, stage in corpus_pipeline.STAGES:
        before, docs = docs.columns, stage(spark, docs, "")
        assert docs.columns[: len(before)] == before
        found = docs.collect()
        assert {r["doc_id"] for r in found} <= set(range(12)) and len(found) > 5
        for r in found:
            assert [r[n] for n in names] == [f"{n}{r['doc_id']}" for n in names]
            assert (r["_map"], r["none"]) == ({"a": 1, "b": r["doc_id"]}, None)
