"""Encoding records as JSON payload bytes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from taskstream.schema import RECORD_FIELDS


def encode_json(fields: Iterable[str] = RECORD_FIELDS) -> Column:
    """UTF-8 JSON bytes of one object holding the given columns, nulls written out."""
    record = F.struct(*[F.col(f) for f in fields])
    return F.to_json(record, {"ignoreNullFields": "false"}).cast("binary")
