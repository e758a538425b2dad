"""Documents as token ids in binary record files, with an offset index.

Documents are dealt to tasks by ranges of their id; each task writes one file.
The index is a table of its own: a reader that shuffles picks records by file
and offset. A task that runs again writes a new file, and the index names only
the files of the tasks that counted. Files are written and read through
Arrow's file systems, so the folder may be local, on HDFS or in an object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labelsieve.llm.record_files import HEAD, TAIL, framed, unframed
from labelsieve.llm.word_tokens import WordTokens, separate_words
from labelsieve.llm.words import pieces

# Words given to the tokenizer as one text; more cost it more than their share.
WORDS_AT_ONCE = 200
# Bytes of a file read at once.
READ_BYTES = 16 << 20

_encoders: dict[str, WordTokens] = {}


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Writes every text's ids, then ``end_id``, in ascending order of the id
    column, and returns the index: id, file, part (files in order), offset,
    n_tokens, before (ids in the same file that come first), width (bytes an id:
    two if the vocabulary allows it, or four).

    ``tokenizer_json`` is the content of a tokenizer file; the tokenizer must drop white space. A null text has no ids but the end.
    Null ids come first; rows that share an id follow each other.
    Compute the index once: each computation writes files.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = dict(rows.dtypes)["id"]
    return rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(
        lambda batches: _written(batches, tokenizer_json, folder, end_id),
        f"id {kind}, file string, part int, offset long, n_tokens long, before long, width int")


def read_token_files(index: DataFrame) -> DataFrame:
    """One row per record of the index, read back from the files: id, start (ids
    of all records before it), n_tokens and ids (little-endian, four bytes each)."""
    parts = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("total"))
    first = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = parts.select("file", F.coalesce(first, F.lit(0)).alias("first"))
    dealt = index.repartition(max(1, parts.count()), "file").sortWithinPartitions("file", "offset")
    kind = dict(index.dtypes)["id"]
    records = dealt.mapInArrow(_read, f"id {kind}, file string, before long, n_tokens long, ids binary")
    # One row per file, which is one per task that wrote.
    return records.join(F.broadcast(firsts), "file").select(
        "id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids")


def _library_encoder(tokenizer_json: str) -> WordTokens:
    """The tokenizer, loaded once in a process."""

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at : at + WORDS_AT_ONCE]
            encoding = tokenizer.encode(" ".join(some), add_special_tokens=False)
            starts = np.cumsum([0] + [len(w) + 1 for w in some[:-1]])
            begins = np.fromiter((a for a, _ in encoding.offsets), np.int64, len(encoding))
            counts.append(np.bincount(np.searchsorted(starts, begins, "right") - 1, minlength=len(some)))
            ids.append(np.array(encoding.ids, np.uint32))
        return np.concatenate(ids), np.concatenate(counts)

    if tokenizer_json not in _encoders:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _encoders[tokenizer_json] = WordTokens(encode, tokenizer.get_vocab_size() - 1)
    return _encoders[tokenizer_json]


def _written(batches: Iterator[pa.RecordBatch], tokenizer_json: str, folder: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    encoder = _library_encoder(tokenizer_json)
    width = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
    file = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.records"
    out, offset, before = None, 0, 0
    for piece in pieces(batches):
        if out is None:
            system, path = fs.FileSystem.from_uri(file)
            system.create_dir(path.rpartition("/")[0], recursive=True)
            out = system.open_output_stream(path)
        ids, bounds = encoder.of_texts(separate_words(piece["text"]))
        ids = np.insert(ids, bounds[1:], end_id).astype(f"<u{width}")
        bounds = bounds + np.arange(len(bounds))
        data, starts = framed(ids.view(np.uint8), bounds * width)
        out.write(data)
        n = len(starts)
        yield pa.RecordBatch.from_arrays(
            [piece["id"], pa.array([file] * n), pa.array([part] * n, pa.int32()), pa.array(starts + offset),
             pa.array(np.diff(bounds)), pa.array(bounds[:-1] + before), pa.array([width] * n, pa.int32())],
            names=["id", "file", "part", "offset", "n_tokens", "before", "width"])
        offset, before = offset + len(data), before + len(ids)
    if out is not None:
        out.close()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of the index rows, which come sorted by file and offset."""
    for batch in batches:
        files = batch["file"].to_pylist()
        offsets, tokens = batch["offset"].to_numpy(), batch["n_tokens"].to_numpy()
        ends = offsets + HEAD + TAIL + tokens * batch["width"].to_numpy()
        at = 0
        while at < len(files):
            upto = at + 1
            while upto < len(files) and files[upto] == files[at] and ends[upto] - offsets[at] <= READ_BYTES:
                upto += 1
            system, path = fs.FileSystem.from_uri(files[at])
            with system.open_input_file(path) as source:
                data = np.frombuffer(source.read_at(int(ends[upto - 1] - offsets[at]), int(offsets[at])), np.uint8)
            records, bounds = unframed(data, offsets[at:upto] - offsets[at])
            rows = batch.slice(at, upto - at)
            width = rows["width"][0].as_py()  # the same for a whole file
            wide = records.view(f"<u{width}").astype("<u4")
            ends_of = pa.py_buffer((bounds * 4 // width).astype(np.int64))
            ids = pa.Array.from_buffers(pa.large_binary(), upto - at, [None, ends_of, pa.py_buffer(wide)])
            yield pa.RecordBatch.from_arrays([rows["id"], rows["file"], rows["before"], rows["n_tokens"], ids.cast(pa.binary())],
                                             names=["id", "file", "before", "n_tokens", "ids"])
            at = upto
