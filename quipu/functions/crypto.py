"""Deterministic column encryption for personal data.

Personal data (tax ids, customer codes) is stored as AES-128 ciphertext.
ECB mode with PKCS#7 padding is used on purpose: equal plaintexts give equal
ciphertexts, so encrypted columns can still be joined, grouped and
coalesced with ciphertext stored elsewhere.  The key is supplied by the
caller and never stored; literal keys appear in query plans, so deployments
should set ``spark.sql.redaction.string.regex`` to hide them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType


def _key(key: str | bytes) -> Column:
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(raw) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes long")
    return F.lit(bytearray(raw))


def encrypt(c: Column | str, key: str | bytes) -> Column:
    """Deterministic AES-ECB (PKCS#7) of the value's UTF-8 bytes; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.aes_encrypt(c.cast("string").cast("binary"), _key(key), F.lit("ECB"), F.lit("PKCS"))


def decrypt(c: Column | str, key: str | bytes) -> Column:
    """Inverse of :func:`encrypt`, returned as UTF-8 text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.aes_decrypt(c, _key(key), F.lit("ECB"), F.lit("PKCS")).cast("string")


def encrypt_columns(df: DataFrame, cols: Iterable[str], key: str | bytes,
                    suffix: str = "") -> DataFrame:
    """Encrypt the named columns in place (or into ``<name><suffix>``)."""
    return df.withColumns({f"{c}{suffix}": encrypt(c, key) for c in cols})


def binary_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, BinaryType)]


def decrypt_binary_columns(df: DataFrame, key: str | bytes) -> DataFrame:
    """Find every binary column from the schema and replace it with its
    decrypted text, keeping names and column order."""
    targets = binary_columns(df)
    if not targets:
        return df
    return df.withColumns({c: decrypt(c, key) for c in targets})


def on_plaintext(c: Column | str, key: str | bytes, fn, reencrypt: bool = True) -> Column:
    """Apply ``fn`` (a Column -> Column function, such as a cleaning
    expression) to the decrypted value; re-encrypt the result unless
    ``reencrypt`` is false.  Aggregates work the same way:
    ``encrypt(F.max(decrypt(c, key)), key)``."""
    out = fn(decrypt(c, key))
    return encrypt(out, key) if reencrypt else out
