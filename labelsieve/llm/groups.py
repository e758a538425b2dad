"""Linking the members of groups inside tasks, whatever the size of a group.

A group is handled in one task only up to a bound. A larger one is cut into
blocks, and every pair of blocks becomes a group of its own, so each pair of
members still meets. Tasks return spanning forests, never all linked pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_COLUMNS = ["block_a", "block_b"]


def in_block_pairs(df: DataFrame, blocks: Column, member: str) -> DataFrame:
    """``df`` with ``block_a`` and ``block_b``: its group is cut into ``blocks``
    by a hash of ``member``, and each row is repeated for every pair of blocks
    that holds its own, which ``block`` names. A group of one block is not repeated."""
    own = F.pmod(F.xxhash64(F.lit("block"), member), F.col("_blocks"))
    others = F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)
    pairs = F.transform(others, lambda x: F.struct(
        F.least(x, F.col("_own")).alias("block_a"), F.greatest(x, F.col("_own")).alias("block_b")))
    return (
        df.withColumn("_blocks", F.greatest(F.lit(1), blocks).cast("long"))
        .withColumn("_own", own)
        .withColumn("_pair", F.explode(pairs))
        .select(*df.columns, F.col("_own").alias("block"), "_pair.block_a", "_pair.block_b")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from batches sorted by the ``keys``, each with the
    bounds of its groups: group i is rows bounds[i] to bounds[i + 1]. Holds one
    batch and one group."""

    def cut(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table), bool)
        new[:1] = True
        for k in keys:
            v = table[k].to_numpy()
            new[1:] |= v[1:] != v[:-1]
        return np.flatnonzero(new)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and all(held[0][k][0] == batch[k][len(batch) - 1] for k in keys):
            held.append(batch)
            continue
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        starts = cut(table)
        if starts[-1]:
            yield table.slice(0, starts[-1]), starts
        held = table.slice(starts[-1]).to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, np.array([0, len(table)])


def forest(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Edges of a spanning forest over ``n`` members, as (member, members found
    from it). ``linked(v, others)`` tells which of ``others`` link with v. Members
    already reached are not compared again, so a dense group costs little more
    than its size."""
    rest = np.arange(n)
    while len(rest) > 1:
        front, rest = [int(rest[0])], rest[1:]
        while front and len(rest):
            v = front.pop()
            hit = linked(v, rest)
            if hit.any():
                yield v, rest[hit]
                front.extend(rest[hit].tolist())
                rest = rest[~hit]


def fixed_bytes(column: pa.ChunkedArray | pa.Array, dtype: str) -> np.ndarray:
    """A column of equally long binary values as a two-dimensional array."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks)
    if not len(array):
        return np.zeros((0, 0), dtype)
    offsets = np.frombuffer(array.buffers()[1], np.int32)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(array.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype).reshape(len(array), -1)
