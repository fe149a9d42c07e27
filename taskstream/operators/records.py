"""Record-shaped operators: conforming dataset items, flattening, prompts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskstream.schema import ABSENT_DEFAULTS, DATASET_RENAMES, KEY, RECORD_FIELDS


class MissingFieldError(ValueError):
    """A dataset lacks a record field that has no default."""


def conform(
    items: DataFrame,
    fields: Sequence[str] = RECORD_FIELDS,
    renames: Mapping[str, str] = DATASET_RENAMES,
    defaults: Mapping[str, str] = ABSENT_DEFAULTS,
) -> DataFrame:
    """Items as task records: the fixed fields in order, everything else dropped.

    A field is read from its renamed source column when there is one. A column absent
    from the input takes its default (absent is not null); a null value stays null. A
    missing field without a default raises, naming it. Values are copied unchanged.
    """
    present = set(items.columns)
    columns = []
    missing = []
    for field in fields:
        source = renames.get(field, field)
        if source in present:
            columns.append(F.col(f"`{source}`").cast("string").alias(field))
        elif field in present:
            columns.append(F.col(f"`{field}`").cast("string").alias(field))
        elif field in defaults:
            columns.append(F.lit(defaults[field]).cast("string").alias(field))
        else:
            missing.append(source)
    if missing:
        raise MissingFieldError(f"dataset is missing required field(s): {', '.join(missing)}")
    return items.select(*columns)


def flatten(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Expand a struct column into top-level columns."""
    return df.select(*keep, f"{column}.*")


def select_prompts(table: DataFrame, key: str = KEY) -> DataFrame:
    """Each row's key and prompt, as stored."""
    return table.select(key, "prompt")


def first_prompts(table: DataFrame, n: int = 1, key: str = KEY) -> DataFrame:
    """The first ``n`` rows by key, compared as UTF-8 bytes; an empty table gives no rows.

    Planned as a top-k: each partition keeps its ``n`` smallest keys before one merge.
    """
    return table.select(key, "prompt").orderBy(F.col(key)).limit(n)
