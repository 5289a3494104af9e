"""Token ids as length-delimited binary records, with an index of offsets for shuffled reads.

A record is an unsigned 64-bit length, the masked CRC-32C of those eight bytes, the payload
and the masked CRC-32C of the payload, all little-endian (the TFRecord framing). A payload
is the ids of one document as unsigned integers of 16 bits where the vocabulary fits, else 32. Shards hold documents in ascending
id order; the index, a Parquet table beside them, says where each record begins, so that a
reader can visit any documents in any order.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.batches import text_slices
from strata.llm.pieces import piece_encoder

BLOCK = 64
READ_BYTES = 8 << 20
COLUMNS = ["doc_id", "shard", "file", "offset", "length", "before", "n_tokens", "width"]
INDEX_TYPE = "doc_id long, shard int, file string, offset long, length long, before long, n_tokens long, width int"


@lru_cache(maxsize=1)
def _crc_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """What each byte of a block adds to its checksum, and what 64, 128, 256 ... zero bytes do to one."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> 1) ^ np.where(step & 1, np.uint32(0x82F63B78), np.uint32(0))
    places = [step]
    for _ in range(BLOCK - 1):
        places.append(step[places[-1] & 255] ^ (places[-1] >> 8))
    lanes = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for _ in range(BLOCK):
        lanes = step[lanes & 255] ^ (lanes >> 8)
    shifts = [lanes]
    for _ in range(40):
        shifts.append(_shifted(shifts[-1], shifts[-1]))
    return np.stack(places[::-1]), shifts


def _shifted(lanes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return lanes[0][sums & 255] ^ lanes[1][(sums >> 8) & 255] ^ lanes[2][(sums >> 16) & 255] ^ lanes[3][sums >> 24]


def masked_checksums(payloads: list[bytes]) -> np.ndarray:
    """Masked CRC-32C of payloads, all at once.

    Zeros in front of a message do not change a checksum that starts at 0, so every payload is
    padded there to whole blocks. Blocks are summed side by side and then moved to their places.
    """
    places, shifts = _crc_tables()
    blocks = np.array([max(1, -(-len(p) // BLOCK)) for p in payloads], np.int64)
    ends = np.cumsum(blocks)
    data = np.zeros(int(ends[-1]) * BLOCK, np.uint8)
    for payload, end in zip(payloads, (ends * BLOCK).tolist(), strict=True):
        data[end - len(payload) : end] = np.frombuffer(payload, np.uint8)
        data[end - len(payload) : min(end, end - len(payload) + 4)] ^= 255
    data = data.reshape(-1, BLOCK)
    sums = np.zeros(len(data), np.uint32)
    for k in range(BLOCK):
        sums ^= places[k][data[:, k]]
    after = np.repeat(ends, blocks) - 1 - np.arange(len(data))
    for bit in range(int(after.max()).bit_length()):
        moved = np.flatnonzero(after >> bit & 1)
        sums[moved] = _shifted(shifts[bit], sums[moved])
    crc = ~np.bitwise_xor.reduceat(sums, ends - blocks)
    for i in np.flatnonzero([len(p) < 4 for p in payloads]):  # too short for the start value to sit in their bytes
        short = 0xFFFFFFFF
        for byte in payloads[i]:
            short = int(places[-1][(short ^ byte) & 255]) ^ (short >> 8)
        crc[i] = short ^ 0xFFFFFFFF
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)


def frames(payloads: list[bytes]) -> list[bytes]:
    """Payloads as records."""
    heads = [struct.pack("<Q", len(p)) for p in payloads]
    return [b"".join((h, struct.pack("<I", a), p, struct.pack("<I", b))) for h, a, p, b in
            zip(heads, masked_checksums(heads).tolist(), payloads, masked_checksums(payloads).tolist(), strict=True)]


def unframed(records: list[bytes]) -> list[bytes]:
    """Payloads of records; raises ValueError where a length or checksum does not hold."""
    payloads = [r[12:-4] for r in records]
    if frames(payloads) != records:
        raise ValueError("a record's length or checksum does not match its content")
    return payloads


def write_token_records(
    docs: DataFrame, tokenizer_file: str, folder: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0
) -> DataFrame:
    """Encode whole texts, append ``end_id`` to each, write shards and index under ``folder``; return the index.

    ``folder`` must be new and reachable from every executor. Index columns: doc_id, shard
    (ascending with doc_id), file, offset and length of the record, ids before it in its shard,
    n_tokens, bytes of an id. Null ids come first; repeated ids are ordered by text; a null or empty text is
    the end id alone. A task that runs twice leaves a second file, which no index row names.
    """
    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId()
        encoder = piece_encoder(tokenizer_file)
        width = 2 if max(encoder.vocabulary, end_id + 1) <= 1 << 16 else 4
        end = end_id.to_bytes(width, "little")
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"ids-{shard:06d}-{uuid.uuid4().hex}.records"
        out, offset, before = None, 0, 0
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                out = out or store.open_output_stream(f"{path}/{name}")
                ids, sizes = encoder.text_ids(batch.column(1).slice(a, b - a))
                data, bounds = ids.astype(f"<u{width}").tobytes(), [0, *(width * np.cumsum(sizes)).tolist()]
                records = frames([data[i:j] + end for i, j in pairwise(bounds)])
                out.write(b"".join(records))
                lengths = np.array([len(r) for r in records], np.int64)
                tokens = (lengths - 16) // width
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(np.full(b - a, shard), pa.int32()), pa.array([name] * (b - a)),
                     pa.array(offset + np.cumsum(lengths) - lengths), pa.array(lengths),
                     pa.array(before + np.cumsum(tokens) - tokens), pa.array(tokens),
                     pa.array(np.full(b - a, width), pa.int32())], names=COLUMNS)
                offset, before = offset + int(lengths.sum()), before + int(tokens.sum())
        if out:
            out.close()

    ordered.mapInArrow(write, INDEX_TYPE).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """The index rows given, in their order, each with its ``ids`` as unsigned 32-bit integers (binary).

    Checks every record.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            files, offsets, lengths, widths = (batch.column(i).to_pylist() for i in (2, 3, 4, 7))
            at = 0
            while at < len(batch):
                to, size = at, 0
                while to < len(batch) and files[to] == files[at] and (to == at or (
                        offsets[to] == offsets[to - 1] + lengths[to - 1] and size + lengths[to] <= READ_BYTES)):
                    size += lengths[to]
                    to += 1
                if files[at] != name:
                    name, source = files[at], store.open_input_file(f"{path}/{files[at]}")
                data = source.read_at(size, offsets[at])
                ids = unframed([data[offsets[i] - offsets[at] : offsets[i] - offsets[at] + lengths[i]]
                                for i in range(at, to)])
                ids = [np.frombuffer(x, f"<u{w}").astype("<u4").tobytes() for x, w in zip(ids, widths[at:to], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(at, to - at).columns, pa.array(ids, pa.binary())], names=[*COLUMNS, "ids"])
                at = to

    return index.select(*COLUMNS).mapInArrow(read, f"{INDEX_TYPE}, ids binary")


def with_corpus_starts(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``start``: ids of all documents before this one, over all shards.

    Only the shards' totals, one row each, are summed in order.
    """
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    return rows.join(firsts, "shard").withColumn("start", F.col("first") + F.col("before")).drop("first")

