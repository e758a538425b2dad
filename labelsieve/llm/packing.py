"""Best-fit packing of documents into training sequences of several lengths.

The pieces of a task's documents are placed from the longest down, each into the
open sequence that it fills best. When none has room, a sequence is opened in
the length that costs least for each token it can expect to hold. In the end
every sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITIES = (2_048, 4_096, 8_192)
# Documents packed together; only the last sequences of each such lot stay part empty.
DOCUMENTS_AT_ONCE = 50_000


def sequence_cost(capacity: int) -> float:
    """The cost of training on a sequence: linear layers, and attention over its square."""
    return capacity * (1 + capacity / 65_536)


def pack(docs: DataFrame, length_column: str, id_column: str = "doc_id", capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """One row per piece of a document: its id, piece (from 0), start (tokens of
    the document before it), length, sequence, capacity and offset (place in the
    sequence).

    A document longer than the greatest capacity is cut into full sequences and
    a rest. A length that is null or below 1 gives one piece of length 0, in no
    sequence. Rows that share an id are packed as documents of their own.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.greatest(F.coalesce(length_column, F.lit(0)), F.lit(0)).cast("long").alias("length"))
    kind = dict(rows.dtypes)["id"]
    lots = max(1, -(-docs.count() // DOCUMENTS_AT_ONCE))
    packed = rows.repartition(lots).mapInArrow(
        lambda batches: _packed(batches, tuple(sorted(capacities))),
        f"id {kind}, piece int, start long, length long, sequence long, capacity int, offset int")
    return packed.withColumnRenamed("id", id_column)


def pack_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """``pack`` for a byte-level model, whose tokens are the bytes of a text and an
    end mark, with the ``bytes`` of each piece. The end mark is no byte: the last
    piece of a document has one byte less than its length. A null text is empty.
    """
    largest = max(capacities)
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    # Ids can repeat, so a text is found by its digest as well.
    rows = docs.select(F.struct(F.col(id_column).alias("id"), F.unhex(F.md5(text)).alias("digest")).alias("row"), text.alias("text"))
    packed = pack(rows.select("row", (F.length("text") + 1).alias("n_tokens")), "n_tokens", "row", capacities)
    # Cut before the join, so that no row is longer than a sequence.
    cut = F.transform(F.sequence(F.lit(0), F.floor(F.length("text") / largest).cast("int")),
                      lambda i: F.substring(F.col("text"), i * largest + 1, F.lit(largest)))
    pieces = rows.select("row", F.posexplode(cut).alias("piece", "bytes")).dropDuplicates(["row", "piece"])
    return packed.join(pieces, ["row", "piece"]).select(
        F.col("row.id").alias(id_column), "piece", "start", "length", "sequence", "capacity", "offset", "bytes")


def _packed(batches: Iterator[pa.RecordBatch], capacities: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if rows is None or not len(rows):
        return
    largest = capacities[-1]
    total = rows["length"].to_numpy()
    pieces = np.maximum(1, -(-total // largest))
    row = np.repeat(np.arange(len(total)), pieces)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    length = np.minimum(largest, total[row] - piece * largest)
    sequence, capacity, offset = best_fit(length, capacities)
    sequence = sequence + (TaskContext.get().partitionId() << 40)
    empty = length == 0
    table = pa.table({
        "id": rows["id"].take(pa.array(row)), "piece": pa.array(piece, pa.int32()), "start": piece * largest, "length": length,
        "sequence": pa.array(sequence, mask=empty), "capacity": pa.array(capacity, pa.int32(), mask=empty),
        "offset": pa.array(offset, pa.int32(), mask=empty)})
    yield from table.to_batches(max_chunksize=10_000)


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its sequence, that sequence's final capacity, and its offset there."""
    order = np.argsort(-lengths, kind="stable")
    down = lengths[order]
    after = np.append(np.cumsum(down[::-1])[::-1], 0)  # tokens from each piece on
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room_of: list[int] = []
    size_of: list[int] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while an open sequence has room r
    for k, (i, length) in enumerate(zip(order.tolist(), down.tolist())):
        if not length:
            break
        above = rooms >> length
        if above:
            room = length + (above & -above).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            def cost(capacity: int) -> tuple[float, int]:
                later = after[max(k + 1, np.searchsorted(-down, length - capacity))]
                return sequence_cost(capacity) / (length + min(capacity - length, later)), -capacity

            room = min((c for c in capacities if c >= length), key=cost)
            own = len(room_of)
            room_of.append(room)
            size_of.append(room)
        sequence[i], offset[i] = own, size_of[own] - room
        room_of[own] = room - length
        if room > length:
            by_room.setdefault(room - length, []).append(own)
            rooms |= 1 << (room - length)
    used = np.array(size_of, np.int64) - np.array(room_of, np.int64)
    final = np.array(capacities)[np.searchsorted(capacities, used)]
    return sequence, final[sequence] if len(final) else sequence, offset
