"""Task versions over time: history, activity, merge previews, time travel, growth, reconciliation.

A task's versions are its stored table row (oldest, when there is one) followed by its
ok messages in (timestamp, partition, offset) order. Per-key orderings go through
``with_previous``, which never sorts a hot task's messages in one task; per-key
maxima go through ``latest_by_key``, which reduces on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskstream.operators.keyed import (
    HOUR_US,
    adaptive_buckets,
    changed_fields,
    latest_by_key,
    records_differ,
    time_bucket,
    with_previous,
)
from taskstream.operators.messages import VERSION_ORDER, ok_messages
from taskstream.operators.topic_health import publish_runs_of
from taskstream.schema import KEY, POSITION, RECORD_FIELDS, VALUE_FIELDS
from taskstream.workspace import stage

ORDER = ("timestamp", "partition", "offset", "topic")


def _record(fields=RECORD_FIELDS) -> Column:
    return F.struct(*[F.col(f) for f in fields])


def fingerprint(fields=RECORD_FIELDS) -> Column:
    """A record with a 64-bit hash in place of each text: enough to compare versions, and small to shuffle."""
    return F.struct(*[F.when(F.col(f).isNotNull(), F.xxhash64(f)).alias(f) for f in fields])


def stored_records(stored: DataFrame) -> DataFrame:
    """The stored table's 15 record fields (its bookkeeping columns dropped)."""
    return stored.select(*RECORD_FIELDS)


def version_rows(topic: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Stored rows and ok messages as one sequence of versions per task.

    Columns: task_id, the message position and timestamp (null for stored rows),
    ``record`` (a hash of each of the 15 fields) and ``_is_message``.
    """
    messages = ok_messages(topic).select(KEY, *ORDER, fingerprint().alias("record"), F.lit(True).alias("_is_message"))
    if stored is None:
        return messages
    base = stored.select(
        KEY,
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("string").alias("topic"),
        fingerprint().alias("record"),
        F.lit(False).alias("_is_message"),
    )
    return messages.unionByName(base)


def _without_copies(versions: DataFrame, topic: DataFrame) -> DataFrame:
    """Drop repeated messages (same position) when the topic has any.

    Copies share a timestamp, so many copies of one message would otherwise meet in one
    window task. A check over the topic's position columns alone finds whether any
    exist; only then are the message rows de-duplicated, as whole identical rows,
    reduced on the map side before the shuffle.
    """
    copied = topic.groupBy(*POSITION).count().where(F.col("count") > 1).limit(1).count()
    if not copied:
        return versions
    messages = versions.where(F.col("_is_message")).distinct()
    return messages.unionByName(versions.where(~F.col("_is_message")))


def _sequenced(topic: DataFrame, stored: DataFrame, bucket_us: int = HOUR_US, staged: bool = True) -> DataFrame:
    versions = version_rows(topic, stored)
    if staged:
        # Bucketing and ordering read the versions three times; decode them once.
        versions = stage(_without_copies(versions, topic), topic.sparkSession, "versions")
    bucketed = adaptive_buckets(versions, KEY, "timestamp", coarse_us=bucket_us)
    return with_previous(bucketed, KEY, ORDER, "record", "_bucket", counted="_is_message").where(
        F.col("_is_message")
    )


def task_version_history(topic: DataFrame, stored: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """One row per distinct ok message: its version number and the fields it changed."""
    seq = _sequenced(topic, stored, bucket_us)
    previous = F.when(F.col("_has_prev"), F.col("_prev"))
    return seq.select(
        KEY,
        F.col("_index").cast("long").alias("version"),
        "partition",
        "offset",
        "timestamp",
        changed_fields(F.col("record"), previous, VALUE_FIELDS).alias("changed"),
    )


def task_activity(topic: DataFrame, stored: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """Per task with ok messages: how often, where and when it was published, and how often it changed."""
    seq = _sequenced(topic, stored, bucket_us)
    is_change = ~F.col("_has_prev") | records_differ(F.col("record"), F.col("_prev"), RECORD_FIELDS)
    return seq.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.when(is_change, 1)).alias("changes"),
    )


def merge_preview(topic: DataFrame, stored: DataFrame) -> DataFrame:
    """For each task_id with ok messages: insert, update (with changed fields) or unchanged."""
    messages = ok_messages(topic).select(KEY, *VERSION_ORDER, fingerprint().alias("new"))
    latest = latest_by_key(messages, KEY, VERSION_ORDER, ["new"])
    current = stored.select(KEY, fingerprint().alias("old"))
    joined = latest.join(current, KEY, "left")
    changed = changed_fields(F.col("new"), F.col("old"), VALUE_FIELDS)
    action = (
        F.when(F.col("old").isNull(), F.lit("insert"))
        .when(F.size(changed) > 0, F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    empty = F.array().cast("array<string>")
    return joined.select(
        KEY, action.alias("action"),
        F.when(F.col("old").isNotNull(), changed).otherwise(empty).alias("changed_fields"),
    )


def _with_null_version(stored: DataFrame) -> DataFrame:
    return stored_records(stored).select(
        *RECORD_FIELDS,
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
    )


def table_after(topic: DataFrame, stored: DataFrame) -> DataFrame:
    """The keyed table once every ok message is applied to the stored rows (batch form)."""
    messages = ok_messages(topic).select(*RECORD_FIELDS, *VERSION_ORDER)
    versions = messages.unionByName(_with_null_version(stored))
    return latest_by_key(versions, KEY, VERSION_ORDER, list(VALUE_FIELDS)).select(*RECORD_FIELDS)


def table_as_of(topic: DataFrame, stored: DataFrame, at) -> DataFrame:
    """The keyed table as it stood at instant ``at``: later messages are ignored.

    The time filter is on a plain column of the topic, so it reaches the Parquet scan.
    """
    return table_after(topic.where(F.col("timestamp") <= F.lit(at).cast("timestamp")), stored)


def growth_by_run(topic: DataFrame, stored: DataFrame, gap_us: int = HOUR_US) -> DataFrame:
    """Replay the topic publish run by publish run into the stored table.

    Runs come from message timestamps alone. Each task contributes at most one row
    per run (its latest ok message there), so the per-task ordering that follows is
    over runs, not messages.
    """
    positions = topic.select(*POSITION, "timestamp").distinct()
    runs = publish_runs_of(positions, gap_us)
    run_of_bucket = runs.select("_bucket", "run")
    ok = ok_messages(topic).withColumn("_bucket", time_bucket(F.col("timestamp"), gap_us))
    # One row per hour of the topic's time.
    ok = ok.select(KEY, "_bucket", *VERSION_ORDER, fingerprint().alias("record")).join(F.broadcast(run_of_bucket), "_bucket")
    per_run = latest_by_key(ok, [KEY, "run"], VERSION_ORDER, ["record"])
    base = stored.select(KEY, F.lit(0).cast("long").alias("run"), fingerprint().alias("record"))
    seq = per_run.unionByName(base)
    by_run = Window.partitionBy(KEY).orderBy("run")
    steps = seq.select(
        KEY, "run", "record",
        F.lag("record").over(by_run).alias("_prev"),
        F.lag("run").over(by_run).isNotNull().alias("_existed"),
    ).where(F.col("run") > 0)
    counts = steps.groupBy("run").agg(
        F.count(F.when(~F.col("_existed"), 1)).alias("inserted"),
        F.count(F.when(F.col("_existed") & records_differ(F.col("record"), F.col("_prev"), RECORD_FIELDS), 1)).alias(
            "updated"
        ),
    )
    run_list = runs.groupBy("run").agg(F.min("run_start").alias("run_start"))
    all_runs = run_list.join(counts, "run", "left").select(
        "run", "run_start",
        F.coalesce("inserted", F.lit(0)).alias("inserted"),
        F.coalesce("updated", F.lit(0)).alias("updated"),
    )
    stored_rows = stored.agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    return all_runs.select(
        "run", "run_start", "inserted", "updated",
        (stored_rows.scalar() + F.sum("inserted").over(in_order)).cast("long").alias("table_rows"),
    )


def reconcile_items(items: DataFrame, table: DataFrame) -> DataFrame:
    """Per selected task_id: missing from the table, the same as some item, or different."""
    conformed = items.where(F.col(KEY).isNotNull() & (F.col(KEY) != "")).select(KEY, _record().alias("item"))
    current = table.select(KEY, _record().alias("row"))
    joined = conformed.join(current, KEY, "left")
    same = ~records_differ(F.col("item"), F.col("row"), RECORD_FIELDS)
    per_task = joined.groupBy(KEY).agg(
        F.max(F.col("row").isNotNull().cast("int")).alias("_present"),
        F.max((F.col("row").isNotNull() & same).cast("int")).alias("_same"),
    )
    state = (
        F.when(F.col("_present") == 0, F.lit("missing"))
        .when(F.col("_same") == 1, F.lit("same"))
        .otherwise(F.lit("different"))
    )
    return per_task.select(KEY, state.alias("state"))


def stale_stored_tasks(topic: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored tasks that no ok message touched: candidates for retirement or a missed publish.

    An anti join on task_id of the stored rows against the distinct task_ids of ok
    messages, which are reduced on the map side first.
    """
    touched = ok_messages(topic, fields=(KEY,)).select(KEY).distinct()
    return stored.join(touched, KEY, "left_anti").select(KEY, "bug_type", "written_at")


def field_change_counts(topic: DataFrame, stored: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """Per record field: how many ok messages changed it from the task's previous version.

    ``versions`` counts every ok message; ``tasks`` counts distinct tasks with such a change.
    """
    history = task_version_history(topic, stored, bucket_us)
    total = history.agg(F.count(F.lit(1)).alias("n"))
    changes = history.select(KEY, F.explode("changed").alias("field")).groupBy("field").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct(KEY).alias("tasks")
    )
    return changes.select("field", "changes", "tasks", total.scalar().alias("versions"))


def items_to_publish(chosen: DataFrame, table: DataFrame) -> DataFrame:
    """One conformed item of each task_id none of whose items equals the table's row in every field."""
    item, row = chosen.alias("item"), table.alias("row")
    equal = F.col(f"item.{KEY}") == F.col(f"row.{KEY}")
    for field in VALUE_FIELDS:
        equal = equal & F.col(f"item.{field}").eqNullSafe(F.col(f"row.{field}"))
    current = item.join(row, equal, "left_semi").select(KEY)
    changed = chosen.join(current, KEY, "left_anti").groupBy(KEY).agg(F.max(F.struct(*VALUE_FIELDS)).alias("item"))
    return changed.select(KEY, "item.*")
