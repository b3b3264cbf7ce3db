"""Arrow batches in Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def parts(batches: Iterable[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """The batches in parts of few rows, so that what is made of one part is sent on before the next."""
    for batch in batches:
        for start in range(0, max(1, len(batch)), rows):
            yield batch.slice(start, rows)
