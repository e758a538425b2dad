"""Near-duplicate documents by word shingles.

Each document becomes a signature of MinHash values cut to 16 bits. The
signatures are split into chunks: two that differ in at most ``MAX_DISTANCE``
places have a chunk with at most ``MAX_DISTANCE // CHUNKS`` differences, so
indexing every chunk once for each choice of places left out makes all such
pairs meet. What meets and is close enough forms coarse groups; inside them,
links are confirmed on the full shingle sets.

Copies of a set are one node throughout, and tasks pass on spanning forests,
so a group of any number of copies costs in proportion to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelsieve.llm.components import connected_components
from labelsieve.llm.groups import BLOCK_COLUMNS, fixed_bytes, forest, in_block_pairs, whole_groups
from labelsieve.llm.words import mixed, pieces, split_words, word_hashes
from labelsieve.llm.worktables import WorkTables

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

PLACES = 32
CHUNKS = 8
# Pairs up to this distance always meet. At a similarity of 0.75 a pair lies
# beyond it once in 400, and then still meets but for one case in 50,000.
MAX_DISTANCE = 15
# Pairs that have met are followed up to this distance.
FOLLOWED_DISTANCE = 20

# Different signatures of one bucket, and shingles of one coarse group, that a block holds.
BUCKET_BLOCK = 8_192
SHINGLE_BLOCK = 1 << 20

_FACTORS = mixed(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_shingles, component_id (the smallest id
    reachable over links of similarity 0.75 or more) and kept (it is that id).

    A-Z count as a-z. A text of fewer than five words is one shingle. A null
    text, or one without words, has none and links with nothing. Repeated rows
    are copies like any other. A null id is passed over when the smallest id
    is chosen; a group without any id has a null component, and its rows are kept.
    """
    tables = WorkTables(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = tables.keep(docs.mapInArrow(
        _sketches, f"id {dict(docs.dtypes)['id']}, n_shingles long, node binary, signature binary"), "sketches")
    nodes = sketches.where("n_shingles > 0").groupBy("node").agg(
        F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
    nodes = tables.keep(nodes, "nodes")

    coarse = connected_components(_close_signatures(nodes), tables)
    links = _confirmed_links(docs, nodes, coarse)
    groups = connected_components(links, tables)

    smallest = (
        nodes.select("node", "id").join(groups, "node").groupBy("component").agg(F.min("id").alias("component_id")))
    linked = groups.join(smallest, "component").select("node", F.col("component_id").alias("_linked"))
    classes = nodes.join(linked, "node", "left").select("node", F.coalesce("_linked", "id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (
        sketches.select("id", "n_shingles", "node").join(classes, "node", "left")
        .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                F.col("id").eqNullSafe(component).alias("kept"))
    )


def chunk_keys() -> list:
    """For each chunk of the signature, a key for every choice of places left out."""
    size, errors = PLACES // CHUNKS, MAX_DISTANCE // CHUNKS
    keys = []
    for chunk in range(CHUNKS):
        places = range(chunk * size, (chunk + 1) * size)
        for kept in combinations(places, size - errors):
            keys.append(F.xxhash64(F.lit(str(kept)), *[F.substring("signature", 2 * p + 1, 2) for p in kept]))
    return keys


def _close_signatures(nodes: DataFrame) -> DataFrame:
    keys = nodes.select("node", F.explode(F.array(*chunk_keys())).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = keys.join(shared, "key").join(nodes.select("node", "signature"), "node")
    dealt = in_block_pairs(met, F.ceil(F.col("n") / BUCKET_BLOCK), "node").select(
        "key", *BLOCK_COLUMNS, "node", "signature")
    group = ["key", *BLOCK_COLUMNS]
    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(
        _signature_forests, "a binary, b binary").distinct()


def _confirmed_links(docs: DataFrame, nodes: DataFrame, coarse: DataFrame) -> DataFrame:
    members = coarse.join(nodes.select("node", "id", "n_shingles"), "node")
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    dealt = in_block_pairs(members.join(sizes, "component"), F.ceil(F.col("total") / SHINGLE_BLOCK), "node").select(
        F.xxhash64("component").alias("group"), *BLOCK_COLUMNS, "node", F.col("id").alias("_id"))
    group = ["group", *BLOCK_COLUMNS]
    texts = docs.join(dealt, F.col("id").eqNullSafe(F.col("_id"))).select(*group, "node", "text")
    return texts.repartition(*group).sortWithinPartitions(*group).mapInArrow(_shingle_forests, "a binary, b binary")


def _shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes."""
    words = split_words(texts, lower=True)
    hashes = mixed(word_hashes(words.distinct))[words.codes]
    flat = np.zeros(max(0, len(hashes) - SHINGLE_WORDS + 1), np.uint64)
    for i in range(SHINGLE_WORDS):
        flat = (flat ^ hashes[i : i + len(flat)]) * np.uint64(0x9E3779B97F4A7C15)
        flat ^= flat >> np.uint64(29)
    sets = []
    for a, b in zip(words.starts, words.starts[1:]):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(flat[a : b - SHINGLE_WORDS + 1]))
        else:
            short = [xxhash.xxh3_64_intdigest(hashes[a:b].tobytes())] if b > a else []
            sets.append(np.array(short, np.uint64))
    return sets


def _node(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    sizes = np.array([len(s) for s in sets])
    out = np.zeros((len(sets), PLACES), "<u2")
    filled = sizes > 0
    if filled.any():
        flat = np.concatenate(sets)
        starts = (np.cumsum(sizes) - sizes)[filled]
        for place, factor in enumerate(_FACTORS):
            out[filled, place] = mixed(np.minimum.reduceat(flat * factor, starts)) & np.uint64(0xFFFF)
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        sets = _shingle_sets(piece["text"])
        yield pa.RecordBatch.from_arrays(
            [piece["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_node, sets), pa.binary()),
             pa.array([s.tobytes() for s in _signatures(sets)], pa.binary())],
            names=["id", "n_shingles", "node", "signature"])


def _edges(pairs: list[tuple[list, list]]) -> pa.RecordBatch:
    a, b = ([x for p in pairs for x in p[side]] for side in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["a", "b"])


def _signature_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_groups(batches, ["key", *BLOCK_COLUMNS]):
        signatures, nodes = fixed_bytes(table["signature"], "<u2"), table["node"].combine_chunks()
        starts, sizes = bounds[:-1], np.diff(bounds)
        two = starts[sizes == 2]
        two = two[(signatures[two] != signatures[two + 1]).sum(1) <= FOLLOWED_DISTANCE]
        found = [(nodes.take(pa.array(two)).to_pylist(), nodes.take(pa.array(two + 1)).to_pylist())]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            own = signatures[start : start + size]
            for v, near in forest(size, lambda v, rest: (own[rest] != own[v]).sum(1) <= FOLLOWED_DISTANCE):
                found.append(([nodes[int(start + v)].as_py()] * len(near), nodes.take(pa.array(near + start)).to_pylist()))
        yield _edges(found)


def _similar_forest(sets: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Spanning forest over links of the full sets."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    marks = np.zeros(codes.max() + 1, bool)
    held = {"rest": None, "flat": codes, "starts": None}

    def linked(v: int, rest: np.ndarray) -> np.ndarray:
        if held["rest"] is None or len(held["rest"]) != len(rest):  # only ever shrinks
            held["rest"] = rest
            held["flat"] = np.concatenate([codes[ends[i] - sizes[i] : ends[i]] for i in rest])
            held["starts"] = np.cumsum(sizes[rest]) - sizes[rest]
        own = codes[ends[v] - sizes[v] : ends[v]]
        marks[own] = True
        common = np.add.reduceat(marks[held["flat"]], held["starts"], dtype=np.int64)
        marks[own] = False
        return 100 * common >= MIN_SIMILARITY_PERCENT * (sizes[rest] + sizes[v] - common)

    yield from forest(len(sets), linked)


def _shingle_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_groups(batches, ["group", *BLOCK_COLUMNS]):
        found = []
        for start, end in zip(bounds, bounds[1:]):
            # Rows that share an id with the wanted one, but not its text, are passed over, and so are repeats.
            rows = table.slice(start, end - start)
            sets = {}
            for piece in pieces(iter(rows.to_batches())):
                for node, own in zip(piece["node"].to_pylist(), _shingle_sets(piece["text"])):
                    if node not in sets and _node(own) == node:
                        sets[node] = own
            nodes = list(sets)
            if len(nodes) > 1:
                for v, near in _similar_forest(list(sets.values())):
                    found.append(([nodes[v]] * len(near), [nodes[i] for i in near]))
        yield _edges(found)
