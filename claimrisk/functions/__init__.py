"""Column-level building blocks (null tokens, dates, recoding, rounding, curves)."""

from claimrisk.functions.columns import (
    day_span,
    encode_text,
    filled_slots,
    iso_date,
    nan_to_null,
    null_tokens,
    provider_digits,
    recode_int,
    recode_text_flag,
    round_half_up,
)

__all__ = [
    "day_span", "encode_text", "filled_slots", "iso_date", "nan_to_null", "null_tokens",
    "provider_digits", "recode_int", "recode_text_flag", "round_half_up",
]
