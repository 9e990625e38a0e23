"""Exact sums of unsigned 256-bit values given as base-10 text.

Spark decimals stop at 38 digits, so a value is split into five base-10^18
limbs (plain substrings of its zero-padded text).  Limbs are summed as
``decimal(38,0)`` by ordinary (partially aggregated) Spark sums, which stay
exact for up to 10^20 rows per group; only the final per-group limb sums are
carried and formatted, by a small Arrow-batched helper.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LIMB_DIGITS = 18
N_LIMBS = 5          # 90 digits cover 2^256 (78 digits)


def limbs(value_text: Column) -> list[Column]:
    """Limb k (least significant first) of a non-negative base-10 text as decimal(38,0)."""
    padded = F.lpad(value_text, LIMB_DIGITS * N_LIMBS, "0")
    out = []
    for k in range(N_LIMBS):
        start = LIMB_DIGITS * (N_LIMBS - 1 - k) + 1
        out.append(F.substring(padded, start, LIMB_DIGITS).cast("decimal(38,0)"))
    return out


def limb_sums(value_text: Column, when: Column | None = None, prefix: str = "l") -> list[Column]:
    cols = []
    for k, limb in enumerate(limbs(value_text)):
        term = limb if when is None else F.when(when, limb)
        cols.append(F.coalesce(F.sum(term), F.lit(0).cast("decimal(38,0)")).alias(f"{prefix}{k}"))
    return cols


def _combine(parts) -> int:
    base = 10 ** LIMB_DIGITS
    total = 0
    for k, part in enumerate(parts):
        total += int(part) * base ** k
    return total


@F.pandas_udf(T.StringType())
def limbs_to_text(plus: pd.Series, minus: pd.Series) -> pd.Series:
    """Exact ``sum(plus limbs) - sum(minus limbs)`` as base-10 text."""
    out = []
    for p, m in zip(plus, minus):
        out.append(str(_combine(p) - (_combine(m) if m is not None else 0)))
    return pd.Series(out)


def exact_total(prefix_plus: str = "l", prefix_minus: str | None = None) -> Column:
    plus = F.array(*[F.col(f"{prefix_plus}{k}").cast("string") for k in range(N_LIMBS)])
    if prefix_minus is None:
        minus = F.lit(None).cast("array<string>")
    else:
        minus = F.array(*[F.col(f"{prefix_minus}{k}").cast("string") for k in range(N_LIMBS)])
    return limbs_to_text(plus, minus)
