"""Profiles of the keyed task table and of the raw dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskstream.operators.records import conform
from taskstream.schema import KEY, RECORD_FIELDS, VALUE_FIELDS

# Java regex: leading or trailing white space.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
_ONLY_SPACE = r"(?U)\A[\s\x1c-\x1f]+\z"


def bug_type_counts(table: DataFrame) -> DataFrame:
    """Tasks per bug category (exact values; null is its own category) and their share."""
    counts = table.groupBy("bug_type").agg(F.count(F.lit(1)).alias("tasks"))
    total = counts.agg(F.sum("tasks"))
    return counts.select("bug_type", "tasks", (F.col("tasks") / total.scalar()).cast("double").alias("share"))


def null_field_profile(table: DataFrame, fields=VALUE_FIELDS) -> DataFrame:
    """Per record field: rows, nulls, empty strings and white-space-only strings, in one pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in fields:
        c = F.col(f)
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"{f}__nulls"),
            F.count(F.when(c == "", 1)).alias(f"{f}__empties"),
            F.count(F.when((c != "") & c.rlike(_ONLY_SPACE), 1)).alias(f"{f}__blanks"),
        ]
    wide = table.agg(*aggs)
    per_field = F.explode(F.array(*[
        F.struct(
            F.lit(f).alias("field"),
            F.col(f"{f}__nulls").alias("nulls"),
            F.col(f"{f}__empties").alias("empties"),
            F.col(f"{f}__blanks").alias("blanks"),
        )
        for f in fields
    ]))
    return wide.select("rows", per_field.alias("_f")).select("_f.field", "rows", "_f.nulls", "_f.empties", "_f.blanks")


def prompt_length_profile(table: DataFrame) -> DataFrame:
    """Prompt sizes (in Unicode code points) per language prefix of the task_id."""
    language = F.substring_index(F.col(KEY), "/", 1)
    usable = F.col("prompt").isNotNull() & (F.col("prompt") != "")
    chars = F.when(usable, F.char_length("prompt"))
    return table.groupBy(language.alias("language")).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count(F.when(~usable, 1)).alias("null_or_empty"),
        F.min(chars).cast("long").alias("min_chars"),
        F.max(chars).cast("long").alias("max_chars"),
        F.avg(chars).cast("double").alias("avg_chars"),
    )


def dataset_split_counts(items: DataFrame) -> DataFrame:
    """Per (language, split): items, distinct non-null task_ids and items without imports."""
    return items.groupBy("language", "split").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct(KEY).alias("tasks"),
        F.count(F.when(F.col("import").isNull(), 1)).alias("missing_import"),
    )


def simple_lower(text):
    """Lower case by the one-to-one Unicode mapping of each character.

    Java's full mapping turns U+0130 into two characters and a final capital sigma into
    a final small sigma; mapping those two first leaves the one-to-one result.
    """
    return F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3"))


def normal_task_id(task_id):
    """task_id trimmed of surrounding white space and lower-cased."""
    return simple_lower(F.regexp_replace(task_id, _EDGE_SPACE, ""))


def task_id_conflicts(items: DataFrame) -> DataFrame:
    """Normal forms of task_id that have several spellings or several different records."""
    conformed = conform(items).select(
        normal_task_id(F.col(KEY)).alias("normal_id"), KEY,
        F.struct(*[F.col(f) for f in RECORD_FIELDS]).alias("_record"),
    ).where(F.col("normal_id").isNotNull())
    per_form = conformed.groupBy("normal_id").agg(
        F.array_sort(F.collect_set(KEY)).alias("spellings"),
        F.count_distinct("_record").alias("records"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_form.where((F.size("spellings") >= 2) | (F.col("records") >= 2)).select(
        "normal_id", "spellings", F.col("records").cast("long").alias("records"), "rows"
    )
