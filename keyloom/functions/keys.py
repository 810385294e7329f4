"""Column expressions for parsing and encoding names in object keys and file paths."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.common import ColumnOrName


def corpus_name(object_key: ColumnOrName, folder: str = "documents") -> Column:
    """Return ``DATASET-ID`` for a key matching ``DATASET/<folder>/id=ID/REST``, otherwise null."""
    pattern = rf"(?s)\A([^/]+)/{re.escape(folder)}/id=([A-Za-z0-9_]+)/.+"
    return F.when(
        F.regexp_like(object_key, F.lit(pattern)),
        F.regexp_replace(object_key, pattern, "$1-$2"),
    )


def encode_folder_id(document_id: str) -> Column:
    """Encode an id for an ``id=`` directory without collisions: unchanged if safe, else ``_`` plus its bytes in hex."""
    is_safe = F.col(document_id).rlike(r"\A[A-Za-z0-9][A-Za-z0-9_]*\z")
    return F.when(is_safe, F.col(document_id)).otherwise(
        F.concat(F.lit("_"), F.hex(document_id))
    )


def extract_dataset(name: ColumnOrName) -> Column:
    """Return the part of a corpus name before its last hyphen."""
    return F.left(name, F.length(name) - F.length(extract_id(name)) - 1)


def extract_id(name: ColumnOrName) -> Column:
    """Return the part of a corpus name after its last hyphen."""
    return F.substring_index(name, "-", -1)


def parent_folder(object_key: ColumnOrName) -> Column:
    """Return the key prefix up to and including the last slash."""
    return F.regexp_extract(object_key, r"(?s)\A.*/", 0)


def file_stem(path: ColumnOrName, folder: str, extension: str) -> Column:
    """Return ``STEM`` for a path matching ``<folder>/STEM.<extension>``, otherwise null."""
    pattern = rf"\A{re.escape(folder)}/([^/]+)\.{re.escape(extension)}\z"
    return F.nullif(F.regexp_extract(path, pattern, 1), F.lit(""))
