"""A corpus as token ids: one long id array in document order, with Elias-Fano coded document ends.

The array is stored in segments, one row each of a Parquet table, so that
Spark commits, lists and reads them on any file system:

    part, segment   place of the segment in document order
    first           ids before it within its part
    doc_ids         the documents in it
    ids             their ids, little-endian, 2 bytes each where the vocabulary allows, else 4
    ends            Elias-Fano code of the end of each document in ``ids``
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import elias_fano
from furrow.llm.merges import byte_symbols
from furrow.llm.store import map_columns, slices

END_ID = 0
# How byte-level tokenizer files of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEGMENT_IDS = 4_000_000
_SEGMENT = "part int, segment int, first long, doc_ids array<long>, ids binary, ends binary"


class ByteTokenizer:
    """Encodes texts as a byte-level tokenizer file says.

    The file's vocabulary is handed to a library with the same merge rule
    that returns ids as an array. Special tokens in a text become their ids.
    """

    def __init__(self, spec: str):
        spec = json.loads(spec)
        byte = {symbol: b for b, symbol in enumerate(byte_symbols())}
        ranks = {bytes([byte[c] for c in token]): i for token, i in spec["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.coder = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.kind = np.dtype("<u2" if self.coder.max_token_value < 1 << 16 else "<u4")

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text in the file's width; a null text is empty."""
        return self.coder.encode_to_numpy(text or "", allowed_special="all").astype(self.kind)


_ENCODERS: dict[int, ByteTokenizer] = {}


def _write(batches: Iterator[pa.RecordBatch], spec, end_id: int) -> Iterator[pa.RecordBatch]:
    key = hash(spec.value)
    encoder = _ENCODERS.get(key) or _ENCODERS.setdefault(key, ByteTokenizer(spec.value))
    end = np.array([end_id], encoder.kind)
    part, number, first = TaskContext.get().partitionId(), 0, 0
    docs: list[int | None] = []
    ids: list[np.ndarray] = []
    held = 0

    def segment() -> pa.RecordBatch:
        ends = np.cumsum([len(i) for i in ids[::2]]) + np.arange(1, len(docs) + 1)
        row = {"part": part, "segment": number, "first": first, "doc_ids": docs, "ids": np.concatenate(ids).tobytes(), "ends": elias_fano.encode(ends)}
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], names=list(row))

    for batch in batches:
        for rows in slices(batch):
            for doc, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                docs.append(doc)
                ids += [encoder.encode(text), end]
                held += len(ids[-2]) + 1
                if held >= SEGMENT_IDS:
                    yield segment()
                    number, first, held, docs, ids = number + 1, first + held, 0, [], []
    if docs:
        yield segment()


def write_token_file(spark: SparkSession, docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and store the ids at ``path`` in ascending doc_id order.

    ``end_id`` follows each document, also an empty or null one. Rows that
    repeat an id stand side by side, ordered by a hash of their text; rows
    without doc_id come first.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("h"))
    ordered = rows.repartitionByRange("doc_id", "h").sortWithinPartitions("doc_id", "h").select("doc_id", "text")
    ordered.mapInArrow(lambda batches: _write(batches, spec, end_id), _SEGMENT).write.parquet(path)


def _read(cols: dict, before: dict[int, int]) -> dict:
    out: dict[str, list] = {"doc_id": [], "start": [], "token_ids": []}
    columns = [cols[n].to_pylist() for n in ("part", "first", "doc_ids", "ids", "ends")]
    for part, first, docs, ids, code in zip(*columns):
        ends = elias_fano.EliasFano(code).values()
        wide = np.frombuffer(ids, "<u2" if len(ids) == 2 * int(ends[-1]) else "<u4").astype("<u4")
        starts = np.concatenate([[0], ends[:-1]])
        out["doc_id"] += docs
        out["start"] += (starts + before[part] + first).tolist()
        out["token_ids"] += [wide[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
    return {
        "doc_id": pa.array(out["doc_id"], pa.int64()),
        "start": pa.array(out["start"], pa.int64()),
        "n_tokens": pa.array([len(t) // 4 for t in out["token_ids"]], pa.int64()),
        "ids_crc32": pa.array([zlib.crc32(t) for t in out["token_ids"]], pa.int64()),
        "token_ids": pa.array(out["token_ids"], pa.binary()),
    }


def read_token_file(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a token file: doc_id, start (ids before it in the whole corpus), n_tokens, ids_crc32, token_ids.

    Only one total per part is gathered to find where each part starts.
    """
    stored = spark.read.schema(_SEGMENT).parquet(path)
    totals = stored.select("part", "ends")
    sizes = map_columns(totals, _sizes, "part int, size long").groupBy("part").agg(F.sum("size").alias("size"))
    before, total = {}, 0
    for part, size in sorted(map(tuple, sizes.collect())):
        before[part] = total
        total += size
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_columns(stored, _read, schema + (", token_ids binary" if with_ids else ""), before)


def _sizes(cols: dict) -> dict:
    return {"part": cols["part"], "size": pa.array([elias_fano.EliasFano(e).top for e in cols["ends"].to_pylist()], pa.int64())}
