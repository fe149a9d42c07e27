"""How close generated completions come to the tasks' solutions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskstream.functions.edit_distance import edit_distance
from taskstream.operators.generation import generation_sweep, load_model
from taskstream.schema import KEY


def score_sequences(tasks: DataFrame, settings_table: DataFrame, loader: Callable = load_model) -> DataFrame:
    """Every configuration's completions of every task, compared with its ``canonical_solution``.

    ``completion`` is what the model added to the prompt, null where there is no prompt or the model failed.
    White space at both ends doesn't count. ``edit_similarity`` is 1 less the edit distance as a share of the
    longer text. Both scores are null where the completion or the solution is.
    """
    prompts = tasks.select(KEY, "prompt", "canonical_solution", F.length("prompt").alias("prompt_chars"))
    made = generation_sweep(prompts, settings_table, loader, carry=("canonical_solution", "prompt_chars"))
    completion = F.substring("generated_text", F.col("prompt_chars") + 1, F.length("generated_text"))
    made = made.withColumn("completion", completion)
    ours, solution = (F.btrim(c, F.lit(" \t\n\r")) for c in ("completion", "canonical_solution"))
    longer = F.greatest(F.length(ours), F.length(solution))
    either_null = F.col("completion").isNull() | F.col("canonical_solution").isNull()
    similarity = F.when(longer == 0, 1.0).otherwise(1 - edit_distance(ours, solution) / longer)
    return made.select(
        "config_id", KEY, "sequence_index", "completion",
        (ours == solution).alias("exact_match"), F.when(~either_null, similarity).alias("edit_similarity"),
    )


def mean_scores(scores: DataFrame) -> DataFrame:
    """Per configuration, the sequences scored, the share of exact matches and the mean similarity."""
    return scores.groupBy("config_id").agg(
        F.count("edit_similarity").alias("scored"),
        F.avg(F.col("exact_match").cast("int")).alias("exact_share"),
        F.avg("edit_similarity").alias("edit_similarity"),
    )
