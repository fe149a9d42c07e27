"""Packing tokenized documents into sequences of a fixed length, online and in bounded space."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from taskstream.llm.tokens import encoded

OPEN_WINDOWS = 64
PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
BATCH_PIECES = 1024


@dataclass
class Piece:
    """Consecutive ids of one document."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """The first ``n`` ids and the others."""
        return (
            Piece(self.doc_id, self.start, self.ids[:n], self.doc_tokens),
            Piece(self.doc_id, self.start + n, self.ids[n:], self.doc_tokens),
        )


@dataclass(order=True)
class Window:
    """A sequence in the making; windows are ordered by the room they have."""

    room: int
    pieces: list[Piece] = field(default_factory=list, compare=False)

    def add(self, piece: Piece) -> None:
        # Ids are copied: a view would hold the whole chunk that it comes from.
        self.pieces.append(Piece(piece.doc_id, piece.start, piece.ids.copy(), piece.doc_tokens))
        self.room -= len(piece.ids)


def packed(documents: Iterable[tuple[int | None, np.ndarray]], size: int, open_windows: int) -> Iterator[list[Piece]]:
    """Sequences of at most ``size`` ids, each a list of pieces.

    Full stretches of a long document are sequences of their own. What remains goes into the open
    window with the least room that holds it whole, or into a new window. When the number of open
    windows is reached, the fullest is filled up with the beginning of the document and emitted.
    In the end the open windows are merged.
    """
    windows: list[Window] = []
    for doc_id, ids in documents:
        piece = Piece(doc_id, 0, ids, len(ids))
        while len(piece.ids) >= size:
            full, piece = piece.cut(size)
            yield [full]
        while len(piece.ids):
            at = bisect_left(windows, len(piece.ids), key=lambda w: w.room)
            if at < len(windows):
                window = windows.pop(at)
            elif len(windows) < open_windows:
                window = Window(size)
            else:
                window = windows.pop(0)
                head, piece = piece.cut(window.room)
                window.add(head)
                yield window.pieces
                continue
            window.add(piece)
            if window.room:
                insort(windows, window)
            else:
                yield window.pieces
            break
    yield from merged(windows, size)


def merged(windows: list[Window], size: int) -> Iterator[list[Piece]]:
    """Fills the fullest windows from the emptiest; the rest is dealt into powers of two, largest first."""
    windows = sorted(windows)
    while len(windows) > 1:
        window, source = windows[0], windows[-1]
        piece = source.pieces.pop()
        source.room += len(piece.ids)
        if len(piece.ids) > window.room:
            piece, rest = piece.cut(window.room)
            source.add(rest)
        window.add(piece)
        if not source.pieces:
            windows.pop()
        if not window.room:
            yield windows.pop(0).pieces
    for window in windows:
        pieces, left = window.pieces[::-1], size - window.room
        while left:
            power = 1 << (left.bit_length() - 1)
            left -= power
            sequence = []
            while power:
                piece = pieces.pop()
                if len(piece.ids) > power:
                    piece, rest = piece.cut(power)
                    pieces.append(rest)
                power -= len(piece.ids)
                sequence.append(piece)
            yield sequence


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 4096,
    end_id: int = 2,
    open_windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """Documents as pieces of token sequences, one row per piece.

    ``tokenizer`` is the definition of a word-wise tokenizer (see ``tokens.word_tokenizer``). Every
    document is its ids followed by ``end_id``; a null or empty text is ``end_id`` alone. A piece
    has its ``doc_id``, ``start`` (ids of its document before it), ``length``, ``ids`` (unsigned
    32-bit, little-endian), ``doc_tokens`` (ids of the whole document), ``sequence_id`` and
    ``offset`` in the sequence. Each id lies in one piece. Sequences are full, but for a few per
    partition whose lengths are powers of two, so none needs padding.

    Every partition is packed by itself in one pass and holds ``open_windows`` windows at most.
    Repeated rows are documents of their own, and a null id stays null. Other columns are ignored.
    """

    def run(batches):
        ending = np.array([end_id], np.uint32)

        def documents():
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                for doc_id, tokens in zip(ids, encoded(batch.column("text"), tokenizer), strict=True):
                    yield doc_id, np.concatenate([tokens, ending])

        sequence_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        for pieces in packed(documents(), size, open_windows):
            offset = 0
            for p in pieces:
                n = len(p.ids)
                rows.append((p.doc_id, p.start, n, p.ids.astype("<u4").tobytes(), p.doc_tokens, sequence_id, offset))
                offset += n
            sequence_id += 1
            if len(rows) >= BATCH_PIECES:
                yield to_batch(rows)
                rows = []
        yield to_batch(rows)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, PIECES_SCHEMA)


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of PIECES_SCHEMA as an Arrow batch."""
    names = [c.split()[0] for c in PIECES_SCHEMA.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns, strict=True)], names
    )
