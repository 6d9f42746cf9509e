"""Column expressions and small row helpers."""

from forecourt.functions.columns import (
    business_date,
    is_iso_date,
    safe_mean,
    split_bucket,
    trans_json,
)

__all__ = ["business_date", "is_iso_date", "safe_mean", "split_bucket", "trans_json"]
