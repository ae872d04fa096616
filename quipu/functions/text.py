"""Text normalisation and key fragments."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder values the gateway and ERP extracts use for "no value".
SENTINELS = ("", "NULL", "NO DEFINIDO")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify(c: Column | str, sentinels: Iterable[str] = SENTINELS, keep_raw: bool = True,
            replacement: str | None = None) -> Column:
    """Turn sentinel values (compared after trimming) into ``replacement``.

    With ``keep_raw`` a non-sentinel value is returned as stored; otherwise
    the trimmed value is returned.
    """
    c = _col(c)
    trimmed = F.trim(c)
    value = c if keep_raw else trimmed
    return F.when(trimmed.isin(list(sentinels)), F.lit(replacement)).otherwise(value)


def clean_upper(c: Column | str, sentinels: Iterable[str] = SENTINELS) -> Column:
    """Trim, upper-case (Unicode rules), then null out sentinel values."""
    cleaned = F.upper(F.trim(_col(c)))
    return F.when(cleaned.isin(list(sentinels)), F.lit(None).cast("string")).otherwise(cleaned)


def empty_to_null(c: Column | str, blank_too: bool = False) -> Column:
    """``''`` (and, with ``blank_too``, all-blank text) becomes null."""
    c = _col(c)
    probe = F.trim(c) if blank_too else c
    return F.when(probe == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def first_char_code(c: Column | str) -> Column:
    """Code point of the first character; 0 for ``''`` and null for null."""
    return F.ascii(_col(c))


def drop_last_char(c: Column | str) -> Column:
    """Text without its last character (``''`` stays ``''``)."""
    c = _col(c)
    return c.substr(F.lit(1), F.greatest(F.length(c) - F.lit(1), F.lit(0)))


def composite_key(*cols: Column | str, null_as: str | None = None) -> Column:
    """Concatenate parts as text without a separator.

    With ``null_as`` a null part counts as that text; otherwise one null part
    makes the whole key null.
    """
    parts = [_col(c).cast("string") for c in cols]
    if null_as is not None:
        parts = [F.coalesce(p, F.lit(null_as)) for p in parts]
    return F.concat(*parts)


def clean_text(c: Column | str, remove: Iterable[str] = ()) -> Column:
    """Upper-case and trim, removing literal fragments (such as a
    "PROVINCIA DE " prefix) before trimming."""
    out = F.upper(_col(c))
    for fragment in remove:
        out = F.replace(out, F.lit(fragment.upper()), F.lit(""))
    return F.trim(out)
