"""Small helpers shared by the operators that work on Arrow batches of text."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.types import DataType, StructField, StructType


def utf8_rows(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text in a batch column; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def lower_ascii(text: bytes) -> bytes:
    """Lower-case A-Z and leave every other byte, accented letters included."""
    return text.lower()


def extended(schema: StructType, **fields: str) -> StructType:
    """A schema with further fields, given as name and type."""
    return StructType([*schema.fields, *(StructField(n, DataType.fromDDL(t)) for n, t in fields.items())])
