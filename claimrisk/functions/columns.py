"""Column expressions shared by the cleaning, scoring and reporting steps.

Every function returns a Spark ``Column`` built from built-in functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.schema import NULL_TOKENS

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Text with a missing-value token (exact match) becomes null."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so means and counts skip it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def iso_date(c: str | Column) -> Column:
    """A real calendar date written YYYY-MM-DD, else null (never an error)."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def day_span(start: Column, end: Column) -> Column:
    """Whole days from start to end; negative when end precedes start."""
    return F.datediff(end, start).cast("bigint")


def filled_slots(columns: Iterable[str | Column]) -> Column:
    """Number of non-null values across the given columns (0 when none)."""
    terms = [_col(c).isNotNull().cast("bigint") for c in columns]
    if not terms:
        return F.lit(0).cast("bigint")
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def encode_text(c: str | Column, mapping: Mapping[str, int]) -> Column:
    """Exact-text mapping to integers; any other value (or null) gives null."""
    c = _col(c)
    expr = None
    for text, code in mapping.items():
        expr = (F.when(c == text, F.lit(code)) if expr is None
                else expr.when(c == text, F.lit(code)))
    return expr.otherwise(F.lit(None)).cast("int")


def recode_int(c: str | Column, mapping: Mapping[int, int], keep_unmapped: bool) -> Column:
    """Map integer codes; unmapped values are kept or nulled."""
    c = _col(c)
    expr = None
    for src, dst in mapping.items():
        expr = (F.when(c == src, F.lit(dst)) if expr is None
                else expr.when(c == src, F.lit(dst)))
    fallback = c if keep_unmapped else F.lit(None)
    return expr.otherwise(fallback).cast("int")


def recode_text_flag(c: str | Column, mapping: Mapping[str, int], keep_unmapped: bool) -> Column:
    """Map text codes to integers.

    With ``keep_unmapped`` other text that is a whole number keeps that number;
    everything else (for instance ``y`` or `` Y``) is null.
    """
    c = _col(c)
    expr = None
    for text, code in mapping.items():
        expr = (F.when(c == text, F.lit(code)) if expr is None
                else expr.when(c == text, F.lit(code)))
    if keep_unmapped:
        fallback = F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast("int"))
    else:
        fallback = F.lit(None)
    return expr.otherwise(fallback).cast("int")


def round_half_up(c: str | Column, decimals: int = 3) -> Column:
    """Round with halves going up, the same way on every engine."""
    scale = float(10 ** decimals)
    return F.floor(_col(c) * scale + F.lit(0.5)) / F.lit(scale)


def provider_digits(c: str | Column) -> Column:
    """The digits of an id such as ``PRV51234``, read as a number (null if none)."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(F.length(digits) > 0, digits.try_cast("decimal(38,0)"))


def row_identity(df: DataFrame) -> list[Column]:
    """Short columns that are equal for equal rows only, so that whole rows needn't be shuffled to compare them.

    They hold a 128-bit hash of all plain columns, where nulls equal each other and so do NaNs, and any nested
    columns as they are.
    """
    nested = [f"`{c}`" for c, t in df.dtypes if t.startswith(("array", "map", "struct"))]
    plain = [F.col(f"`{c}`") for c in df.columns if f"`{c}`" not in nested]
    # a hash passes over nulls, so it is told where they are
    told = [part for c in plain for part in (c, c.isNull())]
    return [*[F.xxhash64(F.lit(k), *told).alias(f"_row_{k}") for k in range(2)],
            *[F.col(c).alias(f"_nested_{k}") for k, c in enumerate(nested)]]
