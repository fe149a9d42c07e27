"""Code generation over task prompts, one output row per returned sequence.

Prompts are spread over partitions and handed to the model with ``mapInPandas``, in lists of
similar length, so that little of a list is padding. A Python worker keeps the model it used
last. Every row gets a
seed derived from (settings seed, task_id, sequence index), so a retried task or a
different partitioning yields the same rows. A null or empty prompt, or a model error,
gives rows with a null text and an error message; it never fails the partition.

A model has ``generate_batch(prompts, settings, seeds)``, which returns for each prompt one text
per seed, each the prompt followed by its completion. ``load_model`` builds a
Hugging Face ``transformers`` text-generation pipeline when that library is
installed; otherwise, or for ``model="prompt-echo"``, it uses ``PromptEchoModel``, a
small stand-in that continues a prompt with words sampled from the prompt itself
under the same sampling settings, so jobs run end to end where no model is
available.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskstream.schema import KEY
from taskstream.workspace import ensure_importable_on_workers


@dataclass(frozen=True)
class GenerationSettings:
    """Sampling settings of one configuration.

    The defaults are the standard setup: sampling with top_k 10, temperature 0.1 and
    top_p 0.95, one sequence, at most 200 tokens counting the prompt.
    """

    config_id: int = 1
    model: str = "codellama/CodeLlama-7b-hf"
    do_sample: bool = True
    top_k: int | None = 10
    temperature: float | None = 0.1
    top_p: float | None = 0.95
    num_return_sequences: int = 1
    max_length: int = 200
    seed: int = 0

    @classmethod
    def from_row(cls, row) -> "GenerationSettings":
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        return cls(
            config_id=int(d["config_id"]),
            model=d["model"],
            do_sample=bool(d["do_sample"]),
            top_k=None if d.get("top_k") is None else int(d["top_k"]),
            temperature=None if d.get("temperature") is None else float(d["temperature"]),
            top_p=None if d.get("top_p") is None else float(d["top_p"]),
            num_return_sequences=int(d["num_return_sequences"]),
            max_length=int(d["max_length"]),
            seed=int(d["seed"]),
        )

    @property
    def greedy(self) -> bool:
        return not self.do_sample or (self.top_k is None and self.temperature is None and self.top_p is None)


def row_seed(seed: int, task_id: str, sequence_index: int) -> int:
    """A 63-bit seed from the settings seed, the task and the sequence index."""
    digest = hashlib.blake2b(f"{seed}\x1f{task_id}\x1f{sequence_index}".encode("utf-8"), digest_size=8).digest()
    return int.from_bytes(digest, "big") & ((1 << 63) - 1)


class Model:
    """A model that takes one prompt at a time; others override ``generate_batch``."""

    def generate(self, prompt: str, settings: GenerationSettings, seeds: Sequence[int]) -> list[str]:
        raise NotImplementedError

    def generate_batch(self, prompts: Sequence[str], settings: GenerationSettings, seeds: Sequence[Sequence[int]]) -> list[list[str]]:
        return [self.generate(p, settings, s) for p, s in zip(prompts, seeds, strict=True)]


_TOKEN = re.compile(r"\s+|\w+|[^\w\s]")


class PromptEchoModel(Model):
    """Stand-in model: continues a prompt with its own tokens, sampled under the settings.

    Tokens are runs of word characters, runs of white space, or single symbols; the
    prompt's tokens count towards ``max_length``, so a prompt at or over the limit
    gets no new text. Greedy settings repeat the prompt's most frequent token.
    """

    end_token = "\n\n\n"

    def generate(self, prompt: str, settings: GenerationSettings, seeds: Sequence[int]) -> list[str]:
        tokens = _TOKEN.findall(prompt)
        budget = max(settings.max_length - len(tokens), 0)
        if budget == 0 or not tokens:
            return [prompt for _ in seeds]
        vocab, counts = np.unique(np.array(tokens, dtype=object), return_counts=True)
        logits = np.log(counts.astype(float))
        order = np.argsort(-logits, kind="stable")
        vocab, logits = vocab[order], logits[order]
        outputs = []
        for seed in seeds:
            if settings.greedy:
                outputs.append(prompt + "".join([vocab[0]] * budget))
                continue
            rng = np.random.default_rng(seed)
            probs = self._distribution(logits, settings)
            picks = rng.choice(len(vocab), size=budget, p=probs)
            text = "".join(vocab[i] for i in picks)
            cut = text.find(self.end_token)
            outputs.append(prompt + (text if cut < 0 else text[:cut]))
        return outputs

    @staticmethod
    def _distribution(logits: np.ndarray, settings: GenerationSettings) -> np.ndarray:
        scaled = logits / max(settings.temperature or 1.0, 1e-6)
        if settings.top_k:
            scaled = np.where(np.arange(len(scaled)) < settings.top_k, scaled, -np.inf)
        probs = np.exp(scaled - scaled.max())
        probs /= probs.sum()
        if settings.top_p is not None and settings.top_p < 1.0:
            keep = np.cumsum(probs) - probs < settings.top_p
            probs = np.where(keep, probs, 0.0)
            probs /= probs.sum()
        return probs


class TransformersModel(Model):
    """A causal language model of the ``transformers`` library (needs ``torch``)."""

    def __init__(self, name: str):
        import torch
        from transformers import AutoModelForCausalLM, AutoTokenizer

        self.torch = torch
        self.tokenizer = AutoTokenizer.from_pretrained(name, padding_side="left")
        self.tokenizer.pad_token = self.tokenizer.pad_token or self.tokenizer.eos_token
        self.model = AutoModelForCausalLM.from_pretrained(name, torch_dtype=torch.float16, device_map="auto")

    def generate_batch(self, prompts: Sequence[str], settings: GenerationSettings, seeds: Sequence[Sequence[int]]) -> list[list[str]]:
        """Completes all prompts in one pass of the model.

        Each sequence draws from a generator of its own, so a text doesn't depend on the other
        prompts in the list: noise is added to the logits of the tokens allowed by the settings,
        and the best one then is a random one with the right chances.
        """
        from transformers import LogitsProcessor, LogitsProcessorList, TemperatureLogitsWarper, TopKLogitsWarper, TopPLogitsWarper

        torch = self.torch
        texts = [p for p, own in zip(prompts, seeds, strict=True) for _ in own]
        encoded = self.tokenizer(texts, return_tensors="pt", padding=True).to(self.model.device)
        sizes = encoded["attention_mask"].sum(dim=1).tolist()
        generators = [torch.Generator().manual_seed(s) for own in seeds for s in own]

        class Noise(LogitsProcessor):
            def __call__(self, input_ids, scores):
                noise = torch.stack([torch.empty(scores.shape[1]).exponential_(generator=g) for g in generators])
                return scores - noise.log().to(scores)

        steps = LogitsProcessorList()
        if not settings.greedy:
            steps.append(TemperatureLogitsWarper(settings.temperature or 1.0))
            steps += [TopKLogitsWarper(settings.top_k)] if settings.top_k else []
            steps += [TopPLogitsWarper(settings.top_p)] if settings.top_p is not None and settings.top_p < 1 else []
            steps.append(Noise())
        room = settings.max_length - min(sizes)
        new = [""] * len(texts)
        if room > 0:
            out = self.model.generate(**encoded, max_new_tokens=room, do_sample=False, logits_processor=steps)
            begin = encoded["input_ids"].shape[1]
            new = [
                self.tokenizer.decode(ids[begin : begin + max(settings.max_length - size, 0)], skip_special_tokens=True)
                for ids, size in zip(out, sizes, strict=True)
            ]
        whole = iter(p + n for p, n in zip(texts, new, strict=True))
        return [[next(whole) for _ in own] for own in seeds]


@lru_cache(maxsize=1)
def load_model(name: str):
    """The model for ``name``, kept by the Python worker until it needs another; raises if it can't be loaded."""
    return TransformersModel(name)


def load_stand_in(name: str):
    """The stand-in model under any name, for callers who ask to run without the real one."""
    return PromptEchoModel()


# Prompts that a model gets at once.
PROMPTS_PER_CALL = 16
# Generated text that a worker holds before it hands it on: sequences are many times larger than their prompts.
FRAME_CHARS = 4 << 20

OUTPUT_SCHEMA = "task_id string, sequence_index int, generated_text string, error string"


def _completed(model: Model, prompts: list[str], settings: GenerationSettings, seeds: list[list[int]]) -> list:
    """Per prompt its texts, or the exception that it raises by itself."""
    try:
        return model.generate_batch(prompts, settings, seeds)
    except Exception as exc:  # one bad prompt must fail neither the partition nor its list
        if len(prompts) == 1:
            return [exc]
        return [x for p, s in zip(prompts, seeds, strict=True) for x in _completed(model, [p], settings, [s])]


def _generate_frames(frame: pd.DataFrame, settings: GenerationSettings, loader: Callable,
                     carry: Sequence[str] = ()) -> Iterator[pd.DataFrame]:
    """The completions of a frame's prompts, in frames of about ``FRAME_CHARS`` characters."""
    model, n = loader(settings.model), settings.num_return_sequences
    prompts, tasks = frame["prompt"].tolist(), frame[KEY].tolist()
    carried = [frame[c].tolist() for c in carry]
    columns, rows, chars = [KEY, *carry, "sequence_index", "generated_text", "error"], [], 0
    filled = sorted((i for i, p in enumerate(prompts) if isinstance(p, str) and p), key=lambda i: len(prompts[i]))
    for some in batched(filled, PROMPTS_PER_CALL):
        seeds = [[row_seed(settings.seed, tasks[i], 0 if settings.greedy else j) for j in range(n)] for i in some]
        for i, texts in zip(some, _completed(model, [prompts[i] for i in some], settings, seeds), strict=True):
            extra = [c[i] for c in carried]
            if isinstance(texts, Exception):
                rows += [(tasks[i], *extra, j, None, f"{type(texts).__name__}: {texts}") for j in range(n)]
            else:
                rows += [(tasks[i], *extra, j, text, None) for j, text in enumerate(texts)]
                chars += sum(map(len, texts))
            if chars >= FRAME_CHARS:
                yield pd.DataFrame(rows, columns=columns)
                rows, chars = [], 0
    for i in set(range(len(prompts))).difference(filled):
        rows += [(tasks[i], *(c[i] for c in carried), j, None, "empty prompt") for j in range(n)]
    yield pd.DataFrame(rows, columns=columns)


def generate(prompts: DataFrame, settings: GenerationSettings = GenerationSettings(),
             loader: Callable = load_model, partitions: int | None = None,
             carry: Sequence[str] = ()) -> DataFrame:
    """Completions for every (task_id, prompt) row: ``num_return_sequences`` rows each.

    Columns named in ``carry`` are passed through after task_id.
    """
    spark = prompts.sparkSession
    ensure_importable_on_workers(spark)
    partitions = partitions or spark.sparkContext.defaultParallelism
    carry = tuple(carry)
    spread = prompts.select(KEY, "prompt", *carry).repartition(partitions, KEY, "prompt", *carry)
    carried_types = {f.name: f.dataType.simpleString() for f in spread.schema.fields}
    schema = ", ".join(
        [f"{KEY} string"] + [f"{c} {carried_types[c]}" for c in carry]
        + ["sequence_index int", "generated_text string", "error string"]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            yield from _generate_frames(frame, settings, loader, carry)

    return spread.mapInPandas(run, schema)


def generation_sweep(prompts: DataFrame, settings_table: DataFrame, loader: Callable = load_model,
                     partitions: int | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Completions for every prompt under every configuration, tagged with config_id and model.

    Columns named in ``carry`` are passed through after task_id.

    The configurations are a settings table, read once. Every partition goes through them in turn, so
    it loads each model once and holds one at a time.
    """
    settings = {r["config_id"]: GenerationSettings.from_row(r) for r in settings_table.collect()}
    spark = prompts.sparkSession
    ensure_importable_on_workers(spark)
    partitions = partitions or spark.sparkContext.defaultParallelism
    carried = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in prompts.select(*carry).schema.fields)
    schema = "config_id long, model string, " + OUTPUT_SCHEMA.replace("sequence_index", carried + "sequence_index")
    if not settings:
        return spark.createDataFrame([], schema)
    # Models stay together, whatever the order of the configurations.
    turns = sorted(settings.values(), key=lambda s: (s.model, s.config_id))
    turn = F.posexplode(F.array(*(F.lit(s.config_id) for s in turns))).alias("turn", "config_id")
    spread = prompts.select(KEY, "prompt", *carry).repartition(partitions, KEY, "prompt")
    spread = spread.select(KEY, "prompt", turn, *carry).sortWithinPartitions("turn")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for config_id, own in frame.groupby("config_id", sort=False):
                for out in _generate_frames(own, settings[config_id], loader, carry):
                    out.insert(0, "model", settings[config_id].model)
                    out.insert(0, "config_id", config_id)
                    yield out

    return spread.mapInPandas(run, schema)


def settings_for(settings_table: DataFrame, config_id: int = 1) -> GenerationSettings:
    """The settings of one configuration of a settings table."""
    row = settings_table.where(F.col("config_id") == config_id).first()
    if row is None:
        raise ValueError(f"no generation settings with config_id {config_id}")
    return GenerationSettings.from_row(row)
