"""Online, bounded-space bin packing of documents into training sequences.

Each task tokenizes its partition and keeps a bounded number of windows (bins) open. A document is
placed in the best-fitting window; if none has space, the fullest is evicted and emitted. Only the
windows still open at the end are shuffled, to be merged with those of a few other tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import count, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.arrays import split_batches
from tillhouse.llm.frames import select_id_and_text, stored
from tillhouse.llm.tokens import BATCH_BYTES, ID_BYTES, LibraryEncoder

# Number of tasks whose leftover windows are repacked together in one merge group.
MERGED_TASKS = 8

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _NUMERIC_COLUMNS)
    + ", ids binary, leftover boolean"
)
_ARROW_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _NUMERIC_COLUMNS),
        ("ids", pa.binary()),
        ("leftover", pa.bool_()),
    ]
)
# Sequence id bit layout: the partition or merge group id, a flag set for merges, and a counter.
_TASK_SHIFT, _MERGE_BIT = 33, 1 << 32


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, stop: int) -> "Piece":
        ids = self.ids[start * ID_BYTES : stop * ID_BYTES]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


class OpenWindows:
    """Up to ``most_open`` partially filled windows, sorted by ascending free space."""

    def __init__(self, length: int, most_open: int, most_padding: int):
        self._length = length
        self._most_open = most_open
        self._most_padding = most_padding
        self._open: list[tuple[int, list[Piece]]] = []

    def fill(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the pieces in input order, yielding each window as it closes."""
        for piece in pieces:
            for start in range(0, piece.length, self._length):
                yield from self._place(piece.part(start, start + self._length))

    def leftovers(self) -> list[list[Piece]]:
        return [window for _, window in self._open]

    def drain(self) -> Iterator[list[Piece]]:
        """Flush all windows, moving tokens from the emptiest into those over the padding limit."""
        while self._open:
            free_space, window = self._open.pop(0)
            while free_space > self._most_padding and self._open:
                donor_free_space, donor = self._open.pop()
                piece = donor.pop()
                window.append(head := piece.part(0, free_space))
                free_space -= head.length
                if head.length < piece.length:
                    donor.append(piece.part(head.length, piece.length))
                if donor:
                    self._open.append((donor_free_space + head.length, donor))
            yield window

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        if piece.length == self._length:
            yield [piece]
            return
        if len(self._open) == self._most_open and piece.length > self._open[-1][0]:
            free_space, fullest = self._open.pop(0)
            if free_space > self._most_padding:
                fullest.append(piece.part(0, free_space))
                piece = piece.part(free_space, piece.length)
            yield fullest
        best_fit = bisect_left(self._open, piece.length, key=itemgetter(0))
        free_space, window = (
            self._open.pop(best_fit)
            if best_fit < len(self._open)
            else (self._length, [])
        )
        window.append(piece)
        if free_space == piece.length:
            yield window
        else:
            insort(self._open, (free_space - piece.length, window), key=itemgetter(0))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 2048,
    eos_id: int = 1,
    open_windows: int = 128,
    most_padding: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize the documents, append ``eos_id`` to each, and pack all tokens into sequences.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and ``ids``. Sequence ids are unique but have gaps.

    A document is split if it is longer than a sequence, or if its prefix is needed to fill a window
    that would otherwise close with more than ``most_padding`` padding tokens. Only the last
    sequence of each merge group can exceed that limit. Set ``most_padding`` to ``length`` to avoid
    splitting documents that fit in one sequence.

    Null or empty text produces only the EOS token. Ties between windows go to the one that reached
    that amount of free space first. Null ids and duplicate rows are packed like any other row,
    other columns are ignored, and empty input produces empty output.
    """
    if length < 1 or open_windows < 1 or most_padding < 0:
        raise ValueError(
            "length and open_windows must be positive, and most_padding not negative"
        )
    encoder = LibraryEncoder(tokenizer_path)
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encode = encoder.start()
        for batch in split_batches(batches, "text", BATCH_BYTES):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"]).to_pylist()
            ):
                yield Piece(doc_id, 0, len(ids) // ID_BYTES + 1, ids + eos_bytes)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = OpenWindows(length, open_windows, most_padding)
        sequence_ids = count(TaskContext.get().partitionId() << _TASK_SHIFT)
        yield from _to_record_batches(
            windows.fill(tokenize_batches(batches)), sequence_ids
        )
        yield from _to_record_batches(windows.leftovers(), sequence_ids, leftover=True)

    def merge_leftovers(group_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        longest_first = table.sort_by(
            [
                ("length", "descending"),
                ("sequence_id", "ascending"),
                ("offset", "ascending"),
            ]
        )
        pieces = (
            Piece(**row) for row in longest_first.select(Piece._fields).to_pylist()
        )
        windows = OpenWindows(length, open_windows * MERGED_TASKS, most_padding)
        merged = [*windows.fill(pieces), *windows.drain()]
        sequence_ids = count(group_key[0].as_py() << _TASK_SHIFT | _MERGE_BIT)
        return pa.Table.from_batches(
            _to_record_batches(merged, sequence_ids), _ARROW_SCHEMA
        )

    # Packing depends on row order, so materialize the result to prevent recomputation.
    texts_df = select_id_and_text(docs, id_column, text_column)
    packed_df = stored(texts_df.mapInArrow(pack_partition, _SCHEMA), "packed")
    merge_group_id = expr(f"shiftright(sequence_id, {_TASK_SHIFT}) DIV {MERGED_TASKS}")
    leftovers_df = packed_df.filter("leftover").withColumn("merge_no", merge_group_id)
    repacked_df = leftovers_df.groupBy("merge_no").applyInArrow(
        merge_leftovers, _SCHEMA
    )
    return packed_df.filter("NOT leftover").unionByName(repacked_df).drop("leftover")


def assemble_sequences(
    pieces_df: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``.

    The ids are padded to ``length`` unless the token count is a power of two.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    n_tokens = col("n_tokens")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(length).cast("int")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences_df.select(
        "sequence_id",
        n_tokens,
        col("pieces.offset").alias("offsets"),
        rpad(ids, padded_length * ID_BYTES, padding).alias("ids"),
    )


def _to_record_batches(
    windows: Iterable[list[Piece]], sequence_ids: Iterator[int], leftover: bool = False
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for window, sequence_id in zip(windows, sequence_ids):
            offset = 0
            for piece in window:
                doc_id, start, doc_tokens, ids = piece
                yield doc_id, start, piece.length, doc_tokens, sequence_id, offset, ids, leftover
                offset += piece.length

    rows = iter_rows()
    while chunk := list(islice(rows, 1024)):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], schema=_ARROW_SCHEMA
        )
