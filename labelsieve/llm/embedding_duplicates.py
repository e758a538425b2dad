"""Near-duplicate embeddings by product quantisation.

Vectors are scaled to length one and put into the inverted list of the nearest
coarse centre; the rest is coded in subspaces. A vector visits the ``PROBES`` lists
with the nearest centres, as far as they can hold a neighbour, which the distance
to the plane between two centres tells. There, table lookups give its distance to
each coded vector; those that can be near enough, given how far each lies from its
code, are compared exactly. So a pair is lost only if neither vector visits the
other's list; without a limit on the lists, none is.

The centres and codes are fitted on a bounded sample, for each length of vectors;
every vector is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelsieve.llm.components import connected_components
from labelsieve.llm.groups import BLOCK_COLUMNS, fixed_bytes, in_block_pairs, whole_groups
from labelsieve.llm.worktables import WorkTables

MIN_COSINE = 0.93
SAMPLE_ROWS = 50_000
ROWS_PER_CENTRE = 20
SUBSPACES = 8
CODES = 256
BLOCK_ROWS = 4_096
PROBES = 6
QUERIES_AT_ONCE = 256

# Vectors of length one with at least the least cosine are at most this far apart.
REACH = float(np.sqrt(2 - 2 * MIN_COSINE)) + 1e-6


class Index(NamedTuple):
    """Coarse centres, the dimensions of each subspace, and its codes."""

    centres: np.ndarray
    parts: list[np.ndarray]
    codes: list[np.ndarray]


def embedding_duplicates(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                         label_column: str = "label", probes: int | None = PROBES) -> DataFrame:
    """One row per vector: its id, n_links (other vectors with the same label and
    a cosine of ``MIN_COSINE`` or more), component_id (smallest id reachable over
    links) and kept (it is that id).

    ``probes`` is the number of lists that a vector visits; None visits all that can
    hold a neighbour, which finds every link but moves far more data.

    A null label or vector, a vector of zeros, or one with a null or non-finite value
    links with nothing, and vectors of different lengths never link. Repeated
    rows are copies that link with each other. A null id is passed over when
    the smallest id is chosen.
    """
    tables = WorkTables(vectors.sparkSession, "embedding-duplicates")
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).cast("string").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    indexes = fit_indexes(rows)
    coded = tables.keep(rows.mapInArrow(
        lambda batches: _coded(batches, indexes),
        f"id {dict(rows.dtypes)['id']}, label string, node binary, width int, list int, error double, code binary, vector binary"),
        "coded")
    nodes = tables.keep(coded.where("list is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"),
        *[F.first(c).alias(c) for c in ("label", "width", "list", "error", "code", "vector")]), "nodes")

    present = nodes.mapInArrow(
        lambda batches: _visits(batches, indexes, probes),
        "label string, width int, list int, at_home boolean, node binary, copies long, error double, code binary, vector binary")
    sizes = nodes.groupBy("label", "width", "list").agg(F.count("*").alias("members"))
    dealt = in_block_pairs(present.join(sizes, ["label", "width", "list"]), F.ceil(F.col("members") / BLOCK_ROWS), "node")
    group = ["group", "width", "list", *BLOCK_COLUMNS]
    dealt = dealt.withColumn("group", F.xxhash64("label")).drop("label", "members")
    found = tables.keep(dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(
        lambda batches: _linked(batches, indexes), "a binary, b binary, links long"), "found")

    links = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("b is not null").select("a", "b"), tables)
    smallest = nodes.select("node", "id").join(groups, "node").groupBy("component").agg(F.min("id").alias("_linked"))
    classes = (
        nodes.select("node", "id", "copies").join(links, "node", "left")
        .join(groups.join(smallest, "component").select("node", "_linked"), "node", "left")
        .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("_linked", "id").alias("component_id")))
    component = F.when(F.col("node").isNotNull(), F.col("component_id")).otherwise(F.col("id"))
    return coded.select("id", "node").join(classes, "node", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def fit_indexes(rows: DataFrame) -> dict[int, Index]:
    """Centres and codes by length of vector, from the ``SAMPLE_ROWS`` vectors that come
    first in hash order. The number of lists grows with the root of the table's rows,
    as far as the sample can support it. A length that the sample lacks has one list."""
    usable = rows.where("label is not null and vector is not null")
    sample = usable.orderBy(F.xxhash64("id", "vector")).select("vector").limit(SAMPLE_ROWS).toArrow()["vector"]
    counts = {r.width: r.n for r in usable.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n")).collect()}
    return {width: _fitted(_unit_vectors(sample, width), width, n) for width, n in counts.items() if width}


def _fitted(vectors: tuple[np.ndarray, np.ndarray], width: int, rows: int) -> Index:
    unit = vectors[0][vectors[1]] if vectors[1].any() else np.ones((1, width)) / np.sqrt(width)
    lists = int(max(1, min(np.sqrt(rows), len(unit) // ROWS_PER_CENTRE)))
    centres = _centres(unit, lists)
    left = unit - centres[_nearest(unit, centres)]
    parts = np.array_split(np.arange(width), min(SUBSPACES, width))
    return Index(centres, parts, [_centres(left[:, p], min(CODES, len(left))) for p in parts])


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * x @ centres.T, axis=1)


def _centres(x: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly spaced rows; a centre that loses all its rows stays."""
    centres = x[np.linspace(0, len(x) - 1, n).astype(int)].copy()
    for _ in range(rounds):
        near = _nearest(x, centres)
        order = np.argsort(near, kind="stable")
        own, starts = np.unique(near[order], return_index=True)
        centres[own] = np.add.reduceat(x[order], starts) / np.diff(np.append(starts, len(x)))[:, None]
    return centres


def _unit_vectors(column: pa.Array | pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length one, and which rows have one."""
    out, good = np.zeros((len(column), width)), np.zeros(len(column), bool)
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    at = 0
    for chunk in chunks:
        sizes = chunk.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
        fits = np.flatnonzero(sizes == width)
        if len(fits):
            out[at + fits] = chunk.take(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            good[at + fits] = True
        at += len(chunk)
    good &= np.isfinite(out).all(1)
    largest = np.abs(np.where(good[:, None], out, 0)).max(1, initial=0)
    good &= largest > 0
    out[~good] = 0
    out[good] /= largest[good, None]  # first, so that squares neither overflow nor vanish
    out[good] /= np.linalg.norm(out[good], axis=1, keepdims=True)
    return out, good


def _of_each_width(batch: pa.RecordBatch, widths: np.ndarray) -> Iterator[tuple[int, pa.RecordBatch]]:
    for width in np.unique(widths).tolist():
        yield width, batch.take(pa.array(np.flatnonzero(widths == width)))


def _coded(batches: Iterator[pa.RecordBatch], indexes: dict[int, Index]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["vector"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        for width, rows in _of_each_width(batch, np.where(np.isin(lengths, list(indexes)), lengths, 0)):
            yield _coded_rows(rows, width, indexes.get(width))


def _coded_rows(batch: pa.RecordBatch, width: int, index: Index | None) -> pa.RecordBatch:
    names, kinds = ["node", "width", "list", "error", "code", "vector"], [
        pa.binary(), pa.int32(), pa.int32(), pa.float64(), pa.binary(), pa.binary()]
    rows: list[tuple] = [(None,) * len(names)] * len(batch)
    if index is not None:
        unit, good = _unit_vectors(batch["vector"], width)
        near = _nearest(unit, index.centres)
        left = unit - index.centres[near]
        codes = np.zeros((len(unit), len(index.parts)), np.uint8)
        for s, (part, book) in enumerate(zip(index.parts, index.codes)):
            codes[:, s] = _nearest(left[:, part], book)
            left[:, part] -= book[codes[:, s]]
        error = np.linalg.norm(left, axis=1)
        rows = [(xxhash.xxh3_128_digest(label.encode() + b"\0" + v.tobytes()), width, int(n), float(e), c.tobytes(), v.tobytes())
                if ok and label is not None else (None,) * len(names)
                for ok, label, n, e, c, v in zip(good, batch["label"].to_pylist(), near, error, codes, unit)]
    own = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
    return pa.RecordBatch.from_arrays([batch["id"], batch["label"], *own], names=["id", "label", *names])


def _visits(batches: Iterator[pa.RecordBatch], indexes: dict[int, Index], probes: int | None) -> Iterator[pa.RecordBatch]:
    """Each vector in its own list, and in the nearest others that can hold a neighbour."""
    for batch in batches:
        for width, rows in _of_each_width(batch, batch["width"].to_numpy()):
            for at in range(0, len(rows), QUERIES_AT_ONCE * 4):
                yield _visited_lists(rows.slice(at, QUERIES_AT_ONCE * 4), indexes[width].centres, probes)


def _visited_lists(rows: pa.RecordBatch, centres: np.ndarray, probes: int | None) -> pa.RecordBatch:
    unit, home = fixed_bytes(rows["vector"], "<f8"), rows["list"].to_numpy()
    squares = (centres**2).sum(1)
    to = squares - 2 * unit @ centres.T
    gap = np.sqrt(np.maximum(0, squares[home][:, None] + squares - 2 * centres[home] @ centres.T))
    near = to - to[np.arange(len(to)), home][:, None] <= 2 * gap * REACH + 1e-9
    if probes is not None and probes < len(centres):
        near &= to <= np.partition(to, probes - 1, axis=1)[:, probes - 1 : probes]
    near[np.arange(len(to)), home] = True
    row, visited = np.nonzero(near)
    picked = rows.take(pa.array(row))
    kept = ("node", "copies", "error", "code", "vector")
    return pa.RecordBatch.from_arrays(
        [picked["label"], picked["width"], pa.array(visited, pa.int32()), pa.array(home[row] == visited), *[picked[c] for c in kept]],
        names=["label", "width", "list", "at_home", *kept])


def _linked(batches: Iterator[pa.RecordBatch], indexes: dict[int, Index]) -> Iterator[pa.RecordBatch]:
    """For each vector its links in a list (b null), and edges that span them."""
    for table, bounds in whole_groups(batches, ["group", "width", "list", *BLOCK_COLUMNS]):
        rows: list[tuple] = []
        for start, end in zip(bounds, bounds[1:]):
            group = table.slice(start, end - start).combine_chunks()
            rows += _links_of_group(group, indexes[group["width"][0].as_py()])
        a, b, n = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary()), pa.array(n, pa.int64())],
                                         names=["a", "b", "links"])


def _links_of_group(group: pa.Table, index: Index) -> list[tuple]:
    home = np.flatnonzero(group["at_home"].to_numpy())
    if not len(home) or len(group) < 2:
        return []
    unit, codes = fixed_bytes(group["vector"], "<f8"), fixed_bytes(group["code"], "u1")[home]
    copies, error, block = (group[c].to_numpy() for c in ("copies", "error", "block"))
    within = group["block_a"][0] == group["block_b"][0]
    nodes = group["node"].combine_chunks()
    left = unit - index.centres[group["list"][0].as_py()]
    roots, out = np.arange(len(unit)), []
    for at in range(0, len(unit), QUERIES_AT_ONCE):
        queries = np.arange(at, min(at + QUERIES_AT_ONCE, len(unit)))
        squared = np.zeros((len(queries), len(home)))
        for s, (part, book) in enumerate(zip(index.parts, index.codes)):
            lookup = ((left[queries][:, None, part] - book[None]) ** 2).sum(2)
            squared += lookup[:, codes[:, s]]
        near = squared <= (REACH + error[home]) ** 2
        near &= queries[:, None] != home[None]
        if not within:
            near &= block[queries][:, None] != block[home][None]
        some, others = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        exact = near[np.ix_(some, others)] & (unit[queries[some]] @ unit[home[others]].T >= MIN_COSINE)
        for row, hits in zip(queries[some], exact):
            if hits.any():
                linked = home[others[hits]]
                out.append((nodes[int(row)].as_py(), None, int(copies[linked].sum())))
                for root in np.setdiff1d(roots[linked], roots[row]):
                    joined = linked[roots[linked] == root][0]
                    out.append((nodes[int(row)].as_py(), nodes[int(joined)].as_py(), None))
                    roots[roots == root] = roots[row]
    return out
