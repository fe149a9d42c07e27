"""Removing passages that repeat, found as windows of three consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from taskstream.workspace import stage

WINDOW_LINES = 3


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns that are computed once per row, however often later expressions use them."""
    row = F.struct(*(c.alias(n) for n, c in columns.items()))
    return df.select("*", F.inline(F.array(row)))


def drop_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the passages that stand in an earlier place as well.

    A window is three consecutive lines, blank lines aside; case and white space at the ends don't
    tell lines apart. Where a window repeats, its first occurrence (smallest id, then first in the
    text) stays, and the lines that any later one covers are removed, blank ones between them too.
    Returns all columns with ``text_col`` changed and ``lines_removed`` (long) added, which replaces
    a column of that name.

    Texts of fewer than three lines that aren't blank stay as they are, and so do null and empty
    texts and rows without an id. Ids should be unique; rows that repeat an id lose lines at the
    same places. A line that is everywhere costs one row per occurrence and no more.
    """
    spark = docs.sparkSession
    line = F.struct(F.col(id_col).alias("id"), F.split(F.col(text_col), "\n", -1).alias("lines"))
    lines = once(docs.where(F.col(id_col).isNotNull()).select(line.alias("d")).select("d.*"), all_lines=F.col("lines"))
    marked = once(
        lines.select("id", "all_lines"),
        filled=F.filter(
            F.transform("all_lines", lambda x, i: F.struct(i.alias("at"), F.lower(F.trim(F.translate(x, "\t\r", "  "))).alias("line"))),
            lambda x: x.line != "",
        ),
    ).where(F.size("filled") >= WINDOW_LINES)
    window = F.transform(
        F.sequence(F.lit(0), F.size("filled") - WINDOW_LINES),
        lambda i: F.struct(
            *(f(*(F.get("filled", i + j).line for j in range(WINDOW_LINES))).alias(n) for f, n in ((F.xxhash64, "h"), (F.hash, "g"))),
            F.get("filled", i).at.alias("start"),
            F.get("filled", i + WINDOW_LINES - 1).at.alias("end"),
        ),
    )
    windows = stage(marked.select("id", F.inline(window)), spark, "line-windows")

    repeated = (
        windows.groupBy("h", "g")
        .agg(F.count("*").alias("n"), F.min(F.struct("id", "start")).alias("first"))
        .where("n > 1")
        .select("h", "g", "first")
    )
    repeated = stage(repeated, spark, "repeated-windows")  # a table's side of a join lets Spark split hot windows
    later = windows.join(repeated, ["h", "g"]).where(F.struct("id", "start") != F.col("first"))
    spans = later.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = spans.select(
        F.col("id").alias("span_id"),
        F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s.start, s.end)))).alias("covered"),
    )

    # The input's columns travel in a struct, where their names can't clash with those used here.
    others = [c for c in docs.columns if c != "lines_removed"]
    row = F.struct(*(F.col(f"`{c}`") for c in others if c != text_col)).alias("row")
    split = docs.select(row, F.split(F.col(text_col), "\n", -1).alias("lines"))
    joined = split.join(spans, F.col("row").getField(id_col) == F.col("span_id"), "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "covered")
    kept = F.when(F.col("covered").isNull(), F.col("lines")).otherwise(F.transform(left, lambda i: F.get("lines", i)))
    return joined.select(
        *(F.array_join(kept, "\n").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in others),
        F.coalesce(F.size("covered"), F.lit(0)).cast("long").alias("lines_removed"),
    )
