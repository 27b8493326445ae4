"""Pack documents into training sequences using online, bounded-space best-fit bin packing.

Each task tokenizes its own partition and keeps a fixed number of windows (bins) open. A document
goes into the fullest window that has room for it. If none has room, the fullest is emitted. Only
the windows still open when the tasks finish have their tokens shuffled, in order to be merged.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellarsync.llm.rows import document_id, compute_group_offsets
from cellarsync.llm.tokenizing import ID_TYPE, DocumentEncoder

# Open windows are merged in groups of this many tasks, which bounds the memory used per merge.
TASKS_PER_MERGE = 128

_WINDOWS_PER_BATCH = 256

# Open windows use `open_ids` instead of `ids`, so the merge can skip reading closed windows' tokens.
_WINDOWS = (
    "task int, serial long, is_open boolean, ids binary, open_ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of up to `length` tokens, with `open_windows` windows per task.

    A window that would be emitted with more than `max_padding` unused slots is first filled with
    the start of the document that did not fit. If `max_padding` equals `length`, only documents
    longer than a sequence are split.
    """

    length: int = 2048
    open_windows: int = 32
    max_padding: int = 32


def pack_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    path: str,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack `documents` (doc_id, text), write the sequences to a new directory and read them back.

    Each sequence has a contiguous `sequence_id`, its unpadded token `ids` as little-endian uint32,
    and its `pieces`. Every token belongs to exactly one piece, including for duplicate rows and
    null document ids. Null text is treated as empty and yields only the end token; long texts span
    multiple sequences. Other columns are ignored, and empty input returns no sequences. At most
    one sequence per merge group has more than `max_padding` unused slots.
    """
    spark = documents.sparkSession
    schema = to_arrow_schema(StructType.fromDDL(_WINDOWS))

    def write_and_reload(windows: DataFrame, name: str) -> DataFrame:
        windows.write.options(**_OPTIONS).parquet(f"{path}/{name}")
        return spark.read.schema(_WINDOWS).parquet(f"{path}/{name}")

    def merge_group(key: tuple[pa.Scalar, ...], open_windows: pa.Table) -> pa.Table:
        return _merge_leftovers(packing, schema, key[0].as_py(), open_windows)

    texts = documents.select(document_id(), "text")
    packed = write_and_reload(
        texts.mapInArrow(partial(_pack_partition, encoder, packing, schema), _WINDOWS),
        "packed",
    )
    open_windows = packed.where("is_open").drop("ids")
    # Merge groups use negative ids to avoid colliding with task ids.
    merge_groups = open_windows.groupBy(
        expr(f"-1 - task DIV {TASKS_PER_MERGE} AS merge")
    )
    merged = write_and_reload(
        merge_groups.applyInArrow(merge_group, _WINDOWS), "merged"
    )
    sequences = packed.where("NOT is_open").union(merged)
    with_offsets = sequences.join(
        compute_group_offsets(sequences, "task", lit(1)), "task"
    )
    return with_offsets.selectExpr(
        "group_start + serial AS sequence_id", "ids", "pieces"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with `ids` sliced to that piece's tokens.

    `start` is the piece's token offset in its document, and `offset` its offset in the sequence.
    """
    byte_start = col("offset") * ID_TYPE.itemsize + 1
    byte_length = col("length") * ID_TYPE.itemsize
    pieces = sequences.select("sequence_id", inline("pieces"), "ids")
    return pieces.withColumn(
        "ids", substring("ids", byte_start.cast("int"), byte_length.cast("int"))
    )


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, size: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(start=self.start + size, ids=self.ids[size:])
        return self._replace(ids=self.ids[:size]), remainder


@dataclass
class PackingWindow:
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Add as much of `piece` as fits, and return the remainder."""
        head, remainder = piece.cut(min(self.free, len(piece.ids)))
        self.pieces.append(head)
        self.free -= len(head.ids)
        return remainder


class OpenWindowPool:
    """Windows that still accept pieces, sorted by remaining capacity (fullest first)."""

    def __init__(self, packing: PackingConfig, windows: Iterable[PackingWindow] = ()):
        self._packing = packing
        self.windows = sorted(windows, key=attrgetter("free"))

    def place(self, piece: Piece, max_open: int) -> Iterator[PackingWindow]:
        """Add a piece while keeping at most `max_open` windows open, and yield any that close."""
        while len(piece.ids):
            best_fit_index = bisect_left(
                self.windows, len(piece.ids), key=attrgetter("free")
            )
            if best_fit_index < len(self.windows):
                window = self.windows.pop(best_fit_index)
            elif len(self.windows) < max_open or len(piece.ids) >= self._packing.length:
                window = PackingWindow(self._packing.length)
            else:
                window = self.windows.pop(0)
                if window.free <= self._packing.max_padding:
                    yield window
                    continue
            piece = window.take(piece)
            if window.free:
                insort(self.windows, window, key=attrgetter("free"))
            else:
                yield window

    def drain(self) -> Iterator[PackingWindow]:
        """Close all windows by repeatedly repacking the emptiest window's pieces into the others."""
        while len(self.windows) > 1:
            emptiest = self.windows.pop()
            max_open = len(self.windows)
            for piece in emptiest.pieces:
                yield from self.place(piece, max_open)
        yield from self.windows


def _pack_partition(
    encoder: DocumentEncoder,
    packing: PackingConfig,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def generate_windows() -> Iterator[tuple[PackingWindow, bool]]:
        pool = OpenWindowPool(packing)
        for doc_id, token_ids in encoder.documents(batches):
            for window in pool.place(
                Piece(doc_id, 0, len(token_ids), token_ids), packing.open_windows
            ):
                yield window, False
        for window in pool.windows:
            yield window, True

    return _windows_to_batches(
        generate_windows(), TaskContext.get().partitionId(), schema
    )


def _merge_leftovers(
    packing: PackingConfig, schema: pa.Schema, task_id: int, open_windows: pa.Table
) -> pa.Table:
    windows = []
    for row in open_windows.sort_by(
        [("task", "ascending"), ("serial", "ascending")]
    ).to_pylist():
        token_ids = np.frombuffer(row["open_ids"], ID_TYPE)
        pieces = [
            Piece(
                meta["doc_id"],
                meta["start"],
                meta["doc_tokens"],
                token_ids[meta["offset"] :][: meta["length"]],
            )
            for meta in row["pieces"]
        ]
        windows.append(PackingWindow(packing.length - len(token_ids), pieces))
    closed_windows = (
        (window, False) for window in OpenWindowPool(packing, windows).drain()
    )
    return pa.Table.from_batches(
        _windows_to_batches(closed_windows, task_id, schema), schema
    )


def _windows_to_batches(
    windows: Iterable[tuple[PackingWindow, bool]], task_id: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (
        (task_id, serial, is_open, *_serialize_window(window, is_open))
        for serial, (window, is_open) in enumerate(windows)
    )
    for batch_rows in batched(rows, _WINDOWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)


def _serialize_window(
    window: PackingWindow, is_open: bool
) -> tuple[bytes | None, bytes | None, list[tuple]]:
    piece_metadata, offset = [], 0
    for piece in window.pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    token_bytes = b"".join(piece.ids for piece in window.pieces)
    return (
        (None, token_bytes, piece_metadata)
        if is_open
        else (token_bytes, None, piece_metadata)
    )
