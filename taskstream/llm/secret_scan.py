"""Finding secrets: all rules are compiled into one automaton that reads each byte of a text once.

The automaton reads a text from its end, so it marks where the matches of every rule begin. Only
from such a place is the rule's own automaton run forwards, to find where its match ends.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from taskstream.llm.automaton import Automaton, Positions, compile_patterns


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like.

    ``pattern`` finds the leftmost longest matches that don't overlap. Those with too short a secret
    are then dropped: a match must have ``least`` ends, counted from the shortest text that matches
    at its place. After a pattern that ends in ``[...]+``, that is the length of the last run.
    """

    kind: str
    pattern: str
    least: int = 1


#: Values given to a name such as "password", access keys of a cloud, and long hexadecimal numbers.
BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 6),
    Rule("access", "AKIA[A-Z0-9]+", 16),
    Rule("hex", "[0-9a-f]{24,}"),
)
#: Keys with a marker of their service, signed web tokens, private keys, and passwords in addresses.
SERVICE_RULES = (
    Rule("github", "gh[oprsu]_[A-Za-z0-9]+", 36),
    Rule("google", "AIza[A-Za-z0-9_-]+", 35),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", 10),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]+", 16),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 16),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
    Rule("url_password", r"://[A-Za-z0-9._~%-]+:[A-Za-z0-9._~%!$&*+=-]+@"),
)
RULES = BASE_RULES + SERVICE_RULES


class Scanner:
    """The compiled rules, as lists that plain Python steps through fastest."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        patterns = [r.pattern for r in rules]
        self.begins = self._lists(compile_patterns(Positions(patterns).backwards(), anywhere=True))
        self.ends = [self._lists(compile_patterns(Positions([p]), anywhere=False)) for p in patterns]

    @staticmethod
    def _lists(a: Automaton) -> tuple[bytes, list[list[int]], list[int], int | None]:
        return a.kind.tobytes(), a.next.tolist(), a.found.tolist(), a.dead

    def beginnings(self, text: bytes) -> list[tuple[int, int]]:
        """Where matches begin, from the first on, with a bit for each rule."""
        kind, following, found, _ = self.begins
        marks, state = [], 0
        left = len(text)
        for byte in reversed(text.translate(kind)):
            left -= 1
            state = following[state][byte]
            if found[state]:
                marks.append((left, found[state]))
        marks.reverse()
        return marks

    def end(self, rule: int, text: bytes, start: int) -> tuple[int, int]:
        """Where the longest match from ``start`` ends, and how many ends it has."""
        kind, following, found, dead = self.ends[rule]
        state, end, count = 0, start, 0
        for at in range(start, len(text)):
            state = following[state][kind[text[at]]]
            if state == dead:
                break
            if found[state]:
                end, count = at + 1, count + 1
        return end, count

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """All secrets as (start, rule, end) in bytes, sorted."""
        past, spans = [0] * len(self.rules), []
        for start, rules in self.beginnings(text):
            for i, rule in enumerate(self.rules):
                if rules >> i & 1 and start >= past[i]:
                    past[i], count = self.end(i, text, start)
                    if count >= rule.least:
                        spans.append((start, i, past[i]))
        return spans


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each document holds secrets: ``doc_id`` and ``spans`` of (``kind``, ``start``, ``end``).

    Places count characters from 0, and ``end`` is exclusive. Spans are sorted by start, then in the
    order of ``rules``. Those of one kind never overlap; those of two kinds may.

    A null or empty text has no spans. Repeated rows and null ids are returned as they come. Other
    columns are ignored.
    """
    scanner = Scanner(rules)
    kinds = pa.array([r.kind for r in rules], pa.string())

    def run(batches):
        for batch in batches:
            starts, ends, found, sizes = [], [], [], [0]
            for value in batch.column("text"):
                text = value.as_buffer().to_pybytes() if value.is_valid else b""
                spans = np.array(scanner.spans(text), np.int64).reshape(-1, 3)
                if len(spans) and not text.isascii():
                    inner = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) == 0x80)
                    spans[:, [0, 2]] -= inner[spans[:, [0, 2]] - 1] * (spans[:, [0, 2]] > 0)
                starts.append(spans[:, 0])
                found.append(spans[:, 1])
                ends.append(spans[:, 2])
                sizes.append(sizes[-1] + len(spans))
            columns = [kinds.take(pa.array(np.concatenate(found))), *(pa.array(np.concatenate(x)) for x in (starts, ends))]
            spans = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(columns, ["kind", "start", "end"]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans], ["doc_id", "spans"])

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")
