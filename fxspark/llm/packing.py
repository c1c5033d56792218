"""Best-fit packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.llm.storage import stored
from fxspark.llm.tokens import ColumnEncoder, tokenizer_file

#: Items that one task packs together; about 100 bytes each.
ITEMS_PER_BLOCK = 200_000


def _pieces(batches: Iterator[pa.RecordBatch], path: str | None, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = ColumnEncoder(tokenizer_file(path))
    for batch in batches:
        for row, _, ids, offsets in encoder.encode(batch.column(1)):
            ids = np.insert(ids, offsets[1:], np.uint32(end_id)).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            length = np.diff(offsets)
            count = -(-length // capacity)
            text = np.repeat(np.arange(len(length)), count)
            piece = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
            # Only the first piece may be short, so the others start at whole capacities from the end.
            start = np.maximum(length[text] - (count[text] - piece) * capacity, 0)
            size = length[text] - (count[text] - piece - 1) * capacity - start
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(text + row)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(size),
                    pa.Array.from_buffers(
                        pa.binary(),
                        len(size),
                        [None, pa.py_buffer(np.concatenate(([0], 4 * np.cumsum(size))).astype(np.int32)), pa.py_buffer(ids)],
                    ),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )


def tokenised_pieces(
    documents: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise documents and cut those longer than ``capacity``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``end_id`` follows every document, so a null or empty text is one id. Every
    piece but a document's first has exactly ``capacity`` ids. Returns
    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (unsigned 32-bit, little-endian). ``tokenizer`` is a
    file that every executor can open; by default it lies in ``TOKENIZER_DIR``.
    """
    texts = documents.select("doc_id", "text")
    schema = texts.select("doc_id").schema.simpleString()[7:-1]
    return texts.mapInArrow(
        lambda batches: _pieces(batches, tokenizer, capacity, end_id),
        f"{schema}, piece int, start bigint, length bigint, ids binary",
    )


def _narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [np.frombuffer(x, "<u4") for x in batch.column("ids").to_pylist()]
        ids = [(x.astype("<u2") if len(x) and x.max() < 1 << 16 else x).tobytes() for x in ids]
        yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(ids, pa.binary()))


def _widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch.column("ids").to_pylist(), batch.column("length").to_pylist())
        ids = [np.frombuffer(x, "<u2").astype("<u4").tobytes() if len(x) == 2 * n else x for x, n in rows]
        yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(ids, pa.binary()))


def narrow_ids(pieces: DataFrame) -> DataFrame:
    """Write ``ids`` with two bytes each where all of a piece fit, to store or shuffle them."""
    return pieces.mapInArrow(_narrow, pieces.schema)


def widen_ids(pieces: DataFrame) -> DataFrame:
    """Undo ``narrow_ids``; needs ``length``."""
    return pieces.mapInArrow(_widen, pieces.schema)


def best_fit(length: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item, largest first, each into the fullest bin with room."""
    bins, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some bin has r places left
    for item in np.argsort(-length, kind="stable").tolist():
        size = int(length[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            into = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, into, used = capacity, used, used + 1
        bins[item], offset[item] = into, capacity - room
        open_bins[room - size].append(into)
        rooms |= 1 << (room - size)
    return bins, offset


def _packed(batches: Iterator[pa.RecordBatch], capacity: int, round_number: int) -> Iterator[pa.RecordBatch]:
    """Pack the partition's items (last column: length) in blocks; bins get ids unique to task and round."""
    next_bin = (round_number << 56) + (TaskContext.get().partitionId() << 32)
    block: list[pa.RecordBatch] = []

    def packed() -> pa.RecordBatch:
        nonlocal next_bin
        table = pa.Table.from_batches(block).combine_chunks()
        bins, offset = best_fit(table.column("length").to_numpy(), capacity)
        total = np.bincount(bins, table.column("length").to_numpy()).astype(np.int64)
        table = table.append_column("bin", pa.array(bins + next_bin)).append_column("offset", pa.array(offset))
        next_bin += len(total)
        block.clear()
        return table.append_column("bin_length", pa.array(total[bins])).to_batches()[0]

    for batch in batches:
        for at in range(0, batch.num_rows, ITEMS_PER_BLOCK):
            part = batch.slice(at, ITEMS_PER_BLOCK)
            if block and sum(x.num_rows for x in block) + part.num_rows > ITEMS_PER_BLOCK:
                yield packed()
            block.append(part)
    if sum(x.num_rows for x in block):
        yield packed()


def _round(items: DataFrame, capacity: int, number: int) -> DataFrame:
    schema = ", ".join(f"`{name}` {kind}" for name, kind in items.dtypes)
    return stored(
        items.mapInArrow(
            lambda batches: _packed(batches, capacity, number), f"{schema}, bin bigint, offset bigint, bin_length bigint"
        ),
        "packed",
    )


def pack(pieces: DataFrame, capacity: int = 2048, nearly_full: float = 0.998) -> DataFrame:
    """Place pieces into as few sequences of at most ``capacity`` tokens as it can.

    ``pieces`` needs ``length`` (1 to ``capacity``); its other columns are
    carried along, so leave out wide ones. Returns it with ``sequence_id`` and
    ``offset``; the pieces of a sequence follow each other without gaps.

    Every partition packs its own pieces by best fit, largest first. Bins filled
    to ``nearly_full`` are done. The others are items of the next round, dealt
    to fewer tasks, until one task holds them all or a round saves nothing. A
    task packs blocks of bounded size, whatever the input.
    """
    placed = _round(pieces, capacity, 0)
    done = placed.withColumnRenamed("bin", "sequence_id")
    underfull = (
        placed.where(F.col("bin_length") < capacity * nearly_full)
        .where("offset = 0")
        .select(F.col("bin").alias("item"), F.col("bin_length").alias("length"))
    )
    left, number = underfull.count(), 1
    while left > 1:
        tasks = -(-left // ITEMS_PER_BLOCK)
        moved = _round(underfull.repartition(tasks), capacity, number)
        done = (
            done.join(moved.select(F.col("item").alias("sequence_id"), "bin", F.col("offset").alias("shift")), "sequence_id", "left")
            .withColumn("sequence_id", F.coalesce("bin", "sequence_id"))
            .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0)))
            .drop("bin", "shift")
        )
        underfull = (
            moved.where(F.col("bin_length") < capacity * nearly_full)
            .where("offset = 0")
            .select(F.col("bin").alias("item"), F.col("bin_length").alias("length"))
        )
        before, left, number = left, underfull.count(), number + 1
        if tasks == 1 or left >= before:
            break
    return done.select(*pieces.columns, "sequence_id", "offset")
