"""Text column expressions shared across operators."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

DOCUMENT_KEY = "struct<doc_id:long,text_hash:long>"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged. Null is treated as empty."""
    text = null_to_empty(text)
    is_ascii = octet_length(text) == length(text)
    # ``lower`` is several times faster than ``translate``, but would also lowercase non-ASCII letters.
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def document_key(doc_id: Column | str, text: Column | str) -> Column:
    """Build a non-null document join key that distinguishes different texts with the same id."""
    # Match the type of stored keys so that joins need no cast and can reuse an existing partitioning on the key.
    return struct(doc_id, xxhash64(text)).cast(DOCUMENT_KEY)


def row_hash(struct_col: str) -> Column:
    """Hash a struct column with fields of any type, for use as a deterministic tiebreaker."""
    return xxhash64(col(struct_col).cast("string"))


def assign_fold(doc_id: Column | str, num_folds: int) -> Column:
    """Assign a 0-based fold from the CRC-32 of the id's decimal string, modulo ``num_folds``. Null ids get fold 0."""
    return crc32(concat_ws("", doc_id)) % num_folds
