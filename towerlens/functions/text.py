"""Text expressions: null tokens, owner groups and carrier need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from towerlens.config import NEED_COLUMNS, NEED_PHRASES, NULL_TOKENS


def null_if_token(text: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null when the text is exactly a null token; every other value unchanged."""
    return F.when(~text.isin(*tokens) | text.isNull(), text)


def nullify_tokens(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS, skip: tuple[str, ...] = ()) -> DataFrame:
    """Apply :func:`null_if_token` to every top-level string column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) and f.name not in skip:
            cols.append(F.when(~F.col(f.name).isin(*tokens), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def owner_group(owner: Column) -> Column:
    """Owner text up to its first space: 'Verizon 2016' gives 'Verizon', ' X' gives ''."""
    return F.substring_index(owner, " ", 1)


def shows_need(need: Column, phrases: tuple[str, ...] = NEED_PHRASES) -> Column:
    """True when the need text contains one of the phrases, case-sensitive; null is false."""
    hit = F.lit(False)
    for p in phrases:
        hit = hit | F.coalesce(F.instr(need, p) > 0, F.lit(False))
    return hit


def carriers_with_need(*need_cols: Column | str, phrases: tuple[str, ...] = NEED_PHRASES) -> Column:
    """How many need columns show need; each column counts at most once."""
    cols = need_cols or NEED_COLUMNS
    total = F.lit(0).cast("bigint")
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        total = total + F.when(shows_need(c, phrases), 1).otherwise(0).cast("bigint")
    return total


def tidy_key(key: Column) -> Column:
    """A site key with outer white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(key, r"^\s+|\s+\z", ""))


def normalized_flag(text: Column) -> Column:
    """Text trimmed and lower-cased, for near-miss checks of exact-match flags."""
    return F.lower(F.trim(text))
