"""Helpers for quoting column names and sanitizing folder names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, regexp_replace, xxhash64

MAX_FOLDER_PREFIX_LENGTH = 120


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def safe_folder_name(text: Column | str) -> Column:
    """Build a portable folder name from a sanitized prefix and a hash of the full text."""
    prefix = regexp_replace(text, "[^A-Za-z0-9._-]", "_").substr(
        1, MAX_FOLDER_PREFIX_LENGTH
    )
    return concat_ws("-", prefix, F.hex(xxhash64(text)))
