"""Small text helpers shared by notices and name checks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def html_escape(c: Column | str) -> Column:
    """Escape ``& < > " '`` for an HTML body; '&' goes first so entities are not doubled."""
    out = _col(c)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def fold_text(value: str | None) -> str | None:
    """Case, spacing and accent folding of one name.

    Runs of white space become one space, the ends are trimmed, letters are lower-cased and
    accents are removed by canonical decomposition, dropping the combining marks.
    """
    if value is None:
        return None
    collapsed = " ".join(value.split())
    decomposed = unicodedata.normalize("NFD", collapsed.lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def _fold_series(names: pd.Series) -> pd.Series:
    return names.map(fold_text)


def fold_name(name: Column | str) -> Column:
    """Arrow-batched :func:`fold_text`; Spark has no Unicode normalisation built in.

    Meant for distinct names after an aggregation, not for raw fact rows.
    """
    return F.pandas_udf(_fold_series, "string")(_col(name))
