"""Generation over prompts: cardinality, errors per row, determinism and settings."""

import pandas as pd
import pytest

from taskstream.operators import generation
from taskstream.operators.generation import (
    load_stand_in,
    GenerationSettings,
    PromptEchoModel,
    generate,
    generation_sweep,
    row_seed,
)
from taskstream.plans import generation_jobs

# Made-up prompts: null, empty, short, and one longer than the token limit.
PROMPTS = [("T/null", None), ("T/empty", ""), ("T/short", "def f(x):\n    return"),
           ("T/long", " ".join(["word"] * 300))]


@pytest.fixture(scope="module")
def prompts(spark):
    return spark.createDataFrame(PROMPTS, "task_id string, prompt string")


def sampling(n=2, **kw):
    return GenerationSettings(model="prompt-echo", num_return_sequences=n, max_length=40, seed=7, **kw)


def test_rows_per_prompt_and_errors(prompts):
    rows = generate(prompts, sampling(), load_stand_in).collect()
    assert sorted((r["task_id"], r["sequence_index"]) for r in rows) == sorted(
        (k, i) for k, _ in PROMPTS for i in range(2))
    by_id = {(r["task_id"], r["sequence_index"]): r for r in rows}
    for k, p in PROMPTS:
        for i in range(2):
            r = by_id[(k, i)]
            if not p:
                assert r["generated_text"] is None and r["error"]
            else:
                assert r["error"] is None and r["generated_text"].startswith(p)
    assert by_id[("T/long", 0)]["generated_text"] == PROMPTS[3][1]


def test_same_rows_under_any_partitioning(prompts):
    one = {tuple(r) for r in generate(prompts, sampling(3), load_stand_in, partitions=1).collect()}
    many = {tuple(r) for r in generate(prompts.repartition(4), sampling(3), load_stand_in, partitions=7).collect()}
    assert one == many


def test_greedy_sequences_are_equal(prompts):
    greedy = GenerationSettings(model="prompt-echo", do_sample=False, top_k=None, temperature=None,
                                top_p=None, num_return_sequences=3, max_length=40)
    rows = generate(prompts.where("task_id = 'T/short'"), greedy, load_stand_in).collect()
    assert len({r["generated_text"] for r in rows}) == 1


def test_model_errors_stay_in_their_rows(prompts):
    class Fails(PromptEchoModel):
        def generate(self, prompt, settings, seeds):
            if "return" in prompt:
                raise RuntimeError("model failure")
            return super().generate(prompt, settings, seeds)

    rows = {r["task_id"]: r for r in generate(prompts, sampling(1), loader=lambda name: Fails()).collect()}
    assert rows["T/short"]["error"].startswith("RuntimeError")
    assert rows["T/long"]["error"] is None


def test_a_model_gets_lists_of_similar_prompts(spark):
    class Counts(PromptEchoModel):
        def generate_batch(self, prompts, settings, seeds):
            sizes = [len(p) for p in prompts]
            return [[f"{p} {len(prompts)} {max(sizes) - min(sizes)}" for _ in s] for p, s in zip(prompts, seeds)]

    rows = [(f"T/{i}", "x" * (i * 37 % 200 + 1)) for i in range(200)] + [("T/none", None)]
    prompts = spark.createDataFrame(rows, "task_id string, prompt string")
    found = generate(prompts, sampling(1), loader=lambda name: Counts(), partitions=1).collect()
    shown = [tuple(map(int, r["generated_text"].split()[1:])) for r in found if r["generated_text"]]
    calls = sum(1 / size for size, _ in shown)
    assert len(shown) == 200 and round(calls) == 13  # lists of 16
    assert max(spread for _, spread in shown) <= 16


def test_long_completions_are_handed_on_bit_by_bit(monkeypatch):
    monkeypatch.setattr(generation, "FRAME_CHARS", 5000)
    tasks = pd.DataFrame({"task_id": [f"T/{i}" for i in range(300)], "prompt": ["word " * 20, "", None] * 100})
    frames = list(generation._generate_frames(tasks, sampling(8), load_stand_in))
    assert max(f["generated_text"].str.len().sum() for f in frames) < 5000 + 8 * 2000
    found = pd.concat(frames)
    assert len(found) == found.drop_duplicates(["task_id", "sequence_index"]).shape[0] == 300 * 8
    assert found["error"].notna().sum() == 200 * 8


def test_a_sweep_holds_one_model_at_a_time(spark):
    configs = spark.createDataFrame(
        [(i, f"model-{i % 2}", True, 10, 0.1, 0.95, 1, 40, 1) for i in range(4)],
        "config_id long, model string, do_sample boolean, top_k int, temperature double, top_p double, "
        "num_return_sequences int, max_length int, seed long",
    )
    loads = []

    def loader(name):
        if not loads or loads[-1] != name:
            loads.append(name)

        class Tells(PromptEchoModel):
            def generate(self, prompt, settings, seeds):
                return [",".join(loads)] * len(seeds)

        return Tells()

    prompts = spark.createDataFrame([(f"T/{i}", "p") for i in range(30)], "task_id string, prompt string")
    found = generation_sweep(prompts, configs, loader, partitions=1).collect()
    assert len(found) == 120
    assert {r["generated_text"] for r in found} <= {"model-0", "model-0,model-1"}
    assert generation_sweep(prompts, configs.limit(0), loader).count() == 0


def test_seed_depends_on_task_and_index():
    seeds = {row_seed(1, t, i) for t in ("a", "b") for i in range(3)}
    assert len(seeds) == 6 and row_seed(1, "a", 0) == row_seed(1, "a", 0)


def test_sweep_tags_every_configuration(spark, prompts, small_dir):
    configs = spark.createDataFrame(
        [(1, "prompt-echo", True, 10, 0.1, 0.95, 2, 40, 1), (2, "prompt-echo", False, None, None, None, 1, 40, 2)],
        "config_id long, model string, do_sample boolean, top_k int, temperature double, top_p double, "
        "num_return_sequences int, max_length int, seed long",
    )
    rows = generation_sweep(prompts, configs, load_stand_in).collect()
    assert len(rows) == len(PROMPTS) * (2 + 1)
    assert {r["config_id"] for r in rows} == {1, 2}
    table = generation_jobs.generate_completions(spark, small_dir).collect()
    stored = spark.read.parquet(f"{small_dir}/stored_tasks.parquet").count()
    assert len(table) == stored


def test_a_model_that_cannot_load_raises(spark):
    from taskstream.operators.generation import GenerationSettings, generate

    prompts = spark.createDataFrame([("A", "p")], "task_id string, prompt string")
    with pytest.raises(Exception):
        generate(prompts, GenerationSettings(model="no-such/model")).collect()
