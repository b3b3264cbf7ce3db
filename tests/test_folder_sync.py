"""A table kept equal to a landing folder."""

from __future__ import annotations

import os

from pyspark.sql.types import StringType, StructType

from custos.sources import folder_sync

SCHEMA = StructType().add("value", StringType())


def _put(folder, name, *lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.writelines(f"{line}\n" for line in lines)
    return path


def _sync(spark, scratch):
    changes = folder_sync.sync(spark, f"{scratch}/in", f"{scratch}/table", SCHEMA, "text")
    rows = folder_sync.read_synced(spark, f"{scratch}/table").collect()
    return sorted((os.path.basename(r.path), r.change) for r in changes.collect()), sorted((r.value, r.loaded_in) for r in rows)


def test_new_rewritten_and_vanished_files(spark, scratch):
    folder = f"{scratch}/in"
    _put(folder, "date=2026-03-01/a b[1].txt", "a", "a")
    _put(folder, "b.txt", "b")
    _put(folder, "empty.txt")
    gone = _put(folder, "c.txt", "c")
    assert _sync(spark, scratch) == (
        [("a b[1].txt", "new"), ("b.txt", "new"), ("c.txt", "new")], [("a", 1), ("a", 1), ("b", 1), ("c", 1)]
    )
    assert _sync(spark, scratch) == ([], [("a", 1), ("a", 1), ("b", 1), ("c", 1)])

    _put(folder, "b.txt", "b", "more")
    os.rename(gone, f"{folder}/d.txt")
    assert _sync(spark, scratch) == (
        [("b.txt", "rewritten"), ("c.txt", "vanished"), ("d.txt", "new")], [("a", 1), ("a", 1), ("b", 2), ("c", 2), ("more", 2)]
    )


def test_untouched_files_are_not_read(spark, scratch):
    kept = _put(f"{scratch}/in", "kept.txt", "old")
    _sync(spark, scratch)
    # Other content of the same size and time: it would show if the file were read again.
    times = os.stat(kept)
    _put(f"{scratch}/in", "kept.txt", "odd")
    os.utime(kept, ns=(times.st_atime_ns, times.st_mtime_ns))
    _put(f"{scratch}/in", "next.txt", "next")
    assert _sync(spark, scratch) == ([("next.txt", "new")], [("next", 2), ("old", 1)])


def test_a_failed_run_changes_nothing(spark, scratch, monkeypatch):
    _put(f"{scratch}/in", "a.txt", "a")
    _sync(spark, scratch)
    _put(f"{scratch}/in", "b.txt", "b")

    def fail(*args):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(folder_sync.versioned, "write", fail)
        try:
            _sync(spark, scratch)
        except OSError:
            pass
    assert [r.value for r in folder_sync.read_synced(spark, f"{scratch}/table").collect()] == ["a"]
    assert _sync(spark, scratch) == ([("b.txt", "new")], [("a", 1), ("b", 2)])


def test_empty_folder(spark, scratch):
    os.makedirs(f"{scratch}/in")
    assert _sync(spark, scratch) == ([], [])
