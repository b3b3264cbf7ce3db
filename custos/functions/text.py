"""Text normalisation and masking expressions.

Identity values (emails, group names, object names) arrive with mixed case and
stray spaces; every comparison in the library goes through :func:`norm_lower`
or :func:`norm_upper` so that spelling variants denote the same thing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_lower(c: ColumnOrName) -> Column:
    """Trim surrounding spaces and lower-case; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def norm_upper(c: ColumnOrName) -> Column:
    """Trim surrounding spaces and upper-case; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def mask_sha1(c: ColumnOrName) -> Column:
    """Lower-case 40-hex SHA-1 of the UTF-8 text; NULL stays NULL."""
    return F.sha1(_col(c).cast("binary"))


def email_domain(c: ColumnOrName) -> Column:
    """Text after the last '@' (NULL when there is no '@')."""
    c = _col(c)
    return F.when(c.contains("@"), F.substring_index(c, "@", -1))


def principal_namespace(c: ColumnOrName, prefix: str = "demos_") -> Column:
    """Personal catalog name for a principal email.

    Take the text before the last '@' when that '@' is at position two or
    later (1-based), otherwise the whole text; replace every maximal run of
    characters that are not Unicode letters, digits or '_' by a single '_';
    prepend ``prefix``.
    """
    c = _col(c)
    before_last = F.regexp_extract(c, r"(?s)^(.+)@[^@]*$", 1)
    local = F.when(before_last != "", before_last).otherwise(c)
    cleaned = F.regexp_replace(local, r"[^\p{L}\p{Nd}_]+", "_")
    return F.concat(F.lit(prefix), cleaned)
