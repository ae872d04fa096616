"""Declared schemas and scoped readers for the raw extracts."""

from quipu.sources.raw import (
    LIVE_CLIENT,
    distinct_lines,
    live_headers,
    live_lines,
    read_raw,
    read_table,
    scope_to_client,
)
from quipu.sources.schemas import RAW_SCHEMAS

__all__ = [
    "LIVE_CLIENT", "RAW_SCHEMAS", "distinct_lines", "live_headers", "live_lines",
    "read_raw", "read_table", "scope_to_client",
]
