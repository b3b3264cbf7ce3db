"""Columns of spans that a Python function finds in texts."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Span = tuple[str, int, int]

_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def spans(find: Callable[[str | None], list[Span]], text: str | Column) -> Column:
    """Array of (kind, start, end) that ``find`` returns for each text."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), span)) for span in find(t.as_py())] for t in texts], _ARROW)

    return found(text)
