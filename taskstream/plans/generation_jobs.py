"""Generation jobs over the stored task table.

They run the stand-in model unless the caller passes ``loader=load_model`` for the real one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskstream.operators.generation import generate, generation_sweep as sweep, load_stand_in, settings_for
from taskstream.operators.records import select_prompts
from taskstream.operators.scores import mean_scores, score_sequences
from taskstream.plans import inputs
from taskstream.workspace import new_run_dir


def generate_completions(spark: SparkSession, tables_dir: str, config_id: int = 1, loader=load_stand_in) -> DataFrame:
    """Completions for every stored prompt under one settings configuration."""
    settings = settings_for(inputs.settings(spark, tables_dir), config_id)
    return generate(select_prompts(inputs.stored(spark, tables_dir)), settings, loader)


def generation_sweep(spark: SparkSession, tables_dir: str, loader=load_stand_in) -> DataFrame:
    """Completions for every stored prompt under every settings configuration."""
    return sweep(select_prompts(inputs.stored(spark, tables_dir)), inputs.settings(spark, tables_dir), loader)


def score_completions(spark: SparkSession, tables_dir: str, loader=load_stand_in) -> DataFrame:
    """Compare every configuration's completions with the tasks' solutions; mean scores are written beside them."""
    folder = new_run_dir(spark, "scores")
    score_sequences(inputs.stored(spark, tables_dir), inputs.settings(spark, tables_dir), loader).write.parquet(f"{folder}/sequences")
    scores = spark.read.parquet(f"{folder}/sequences")
    mean_scores(scores).write.parquet(f"{folder}/means")
    return scores
