"""Payload decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"


def decode_utf8(payload: Column) -> Column:
    """Decode binary payloads as UTF-8 without failing.

    Each maximal ill-formed byte subsequence becomes one U+FFFD, following the
    Unicode standard's substitution practice. Null stays null and an empty
    payload gives the empty string.
    """
    return F.make_valid_utf8(payload.cast("string"))


def is_valid_utf8(payload: Column) -> Column:
    """True when the bytes are well-formed UTF-8; null for a null payload."""
    return F.is_valid_utf8(payload.cast("string"))


def _count_substring(text: Column, needle: str) -> Column:
    removed = F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))
    return (removed / F.lit(len(needle))).cast("long")


def invalid_utf8_bytes(payload: Column) -> Column:
    """Number of payload bytes that belong to no well-formed UTF-8 sequence.

    Decoding turns each maximal ill-formed subsequence into one U+FFFD (three
    bytes), so the decoded length minus three bytes per inserted U+FFFD is the
    number of well-formed bytes. U+FFFD characters that were already in the
    payload are counted on the hex bytes, aligned on byte boundaries, so they
    are not mistaken for replacements. Zero for valid payloads, null for null.
    """
    decoded = decode_utf8(payload)
    replacements_out = _count_substring(decoded, REPLACEMENT_CHAR)
    spaced_hex = F.regexp_replace(F.hex(payload), "(..)", "$1 ")
    replacements_in = _count_substring(spaced_hex, "EF BF BD ")
    inserted = replacements_out - replacements_in
    well_formed = F.octet_length(decoded) - F.lit(3) * inserted
    return F.when(
        payload.isNull(), F.lit(None).cast("long")
    ).when(
        is_valid_utf8(payload), F.lit(0).cast("long")
    ).otherwise((F.octet_length(payload) - well_formed).cast("long"))
