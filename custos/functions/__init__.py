"""Column expressions shared by the jobs; all are built-in Spark functions."""

from custos.functions.text import (
    email_domain,
    mask_sha1,
    norm_lower,
    norm_upper,
    principal_namespace,
)
from custos.functions.time import (
    date_from_path,
    epoch_ms_to_local,
    epoch_ms_to_timestamp,
    epoch_ms_to_utc_date,
)

__all__ = [
    "date_from_path",
    "email_domain",
    "epoch_ms_to_local",
    "epoch_ms_to_timestamp",
    "epoch_ms_to_utc_date",
    "mask_sha1",
    "norm_lower",
    "norm_upper",
    "principal_namespace",
]
