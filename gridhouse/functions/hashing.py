"""Data Vault hash expressions: lowercase hex SHA-256 over unnormalized UTF-8."""

from __future__ import annotations

# How attributes are serialized for hashing. Changing either value changes every hash_diff.
SEPARATOR = "|"
NULL_SENTINEL = "∅"


def hash_key(business_key: str) -> str:
    """Hash a business key without normalizing case or whitespace."""
    return f"sha2(CAST({business_key} AS STRING), 256)"


def link_hash_key(*parts: str) -> str:
    """Hash a link's hub hash keys and optional role, concatenated without a separator."""
    return f"sha2(concat_ws('', {', '.join(parts)}), 256)"


def hash_diff(*attributes: str) -> str:
    """Hash a satellite's attributes so that a single comparison detects any change."""
    string_exprs = (
        f"coalesce(CAST({attribute} AS STRING), '{NULL_SENTINEL}')"
        for attribute in attributes
    )
    return f"sha2(concat_ws('{SEPARATOR}', {', '.join(string_exprs)}), 256)"
