"""Raw log lines: every value is found again, in any order of arrival."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.types import StructType

from custos.streaming import raw_log

KEYS = "line_id bigint"
FIRST = ("requestId string, status bigint, who struct<email:string>")
ALL = ("requestId string, status bigint, who struct<email:string,org:struct<name:string,size:bigint>>, params map<string,string>, region string")

# Lines made up for the test: new fields, other types, other letter cases, lists of objects.
LINES = [
    {"requestId": "a", "status": 200, "who": {"email": "x"}},
    {"requestId": 5, "status": "late", "who": "nobody", "params": []},
    {"REQUESTID": "b", "who": {"Email": None, "org": {"name": "n", "size": 3, "floors": [{"a": 1}, {"a": 2, "b": 3}]}}},
    {"requestId": "c", "RequestId": "d", "region": "eu", "params": {"k": "v", "n": 1.5, "o": {"z": 1, "a": "é"}, "none": None}},
    {"status": 1.5, "region": {"zone": 1}, "extra": {"deep": [1, "2"]}, "void": None, "who": {"org": 7}, "a.b": 1},
    {"status": 12345678901234567890, "who": None, "params": None},
    {},
]
BROKEN = [None, "", " ", "{", '{"status":1} {"status":2}', '{"status":1}}', "[1]", '"x"', "{'status':1}", '{"status":1,"status":2}']


def _text(value):
    return value if isinstance(value, str) or value is None else json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _expected(record, schema, path="", rescued=None):
    """The row of a record by plain dictionaries."""
    row, left = {}, dict(record)
    for field in schema.fields:
        names = sorted((n for n in left if n.lower() == field.name.lower()), key=lambda n: n != field.name)
        value = left.pop(names[0]) if names else None
        kind, own = field.dataType.simpleString(), f"{path}{field.name}"
        fits = kind == "string" or (kind == "bigint" and type(value) is int and abs(value) < 1 << 63) or (kind not in ("string", "bigint") and isinstance(value, dict))
        if value is not None and not fits:
            rescued[own] = _text(value)
            value = None
        if value is not None and kind.startswith("struct"):
            value = _expected(value, field.dataType, f"{own}.", rescued)
        elif value is not None and kind.startswith("map"):
            value = {k: _text(v) for k, v in value.items()}
        row[field.name] = _text(value) if kind == "string" else value
    for name, value in left.items():
        if value is not None:
            rescued[path + (f"`{name}`" if "." in name else name)] = _text(value)
    return row


@pytest.mark.parametrize("seed", [1, 2])
def test_no_value_is_lost_in_any_order(spark, scratch, seed):
    first, declared = map(StructType.fromDDL, (FIRST, ALL))
    lines = [(i, text) for i, text in enumerate([*map(_text, LINES), *BROKEN])]
    random.Random(seed).shuffle(lines)
    log = raw_log.RawLog(f"{scratch}/table", f"{scratch}/checkpoint", f"{scratch}/schema", declared, first)
    for part in range(3):
        spark.createDataFrame(lines[part::3], f"{KEYS}, line string").write.parquet(f"{scratch}/in/{part}")
        known = raw_log.ingest(spark.readStream.schema(f"{KEYS}, line string").parquet(f"{scratch}/in/*"), log)
    # A run without new files changes nothing.
    assert raw_log.ingest(spark.readStream.schema(f"{KEYS}, line string").parquet(f"{scratch}/in/*"), log) == known
    assert raw_log._paths(known) == raw_log._paths(declared)
    rows = {r["line_id"]: r.asDict(recursive=True) for r in raw_log.read(spark, log, KEYS).collect()}
    assert sorted(rows) == list(range(len(LINES)))
    for i, record in enumerate(LINES):
        rescued = {}
        expected = _expected(record, declared, rescued=rescued)
        assert rows[i] == {"line_id": i, **expected, "rescued": rescued or None}
    broken = {r["line_id"]: r["line"] for r in raw_log.quarantine(spark, log, KEYS).collect()}
    assert broken == dict(enumerate(BROKEN, len(LINES)))
