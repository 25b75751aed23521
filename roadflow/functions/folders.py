"""Encode and decode Spark's Hive-style partition directory names."""

import re
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, octet_length, regexp_count, sha2, when

# The placeholder for null or empty partition values, and the characters that are escaped as ``%XX``.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHARS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

_MAX_NAME_BYTES = 255


def folder_name(column: str, value: str | None) -> str:
    escaped = _ESCAPED_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", value or _NULL_PARTITION
    )
    return f"{column}={escaped}"


def folder_value(name: str) -> str | None:
    value = name.partition("=")[2]
    return None if value == _NULL_PARTITION else unquote(value)


def safe_partition_value(column: str, value: Column) -> Column:
    """Return ``value``, or its hash if its ``folder_name`` would be an invalid path and fail the entire write."""
    name_bytes = (
        len(f"{column}=")
        + octet_length(value)
        + 2 * regexp_count(value, lit(_ESCAPED_CHARS.pattern))
    )
    is_invalid = (name_bytes > _MAX_NAME_BYTES) | value.contains("\0")
    return when(is_invalid, concat(lit("SHA256-"), sha2(value, 256))).otherwise(value)
