"""Store a corpus as token ids in compressed, independently readable blocks.

A folder holds two Parquet tables.  ``frequencies`` has the one table of symbol
frequencies that all blocks share.  ``blocks`` has a row per block of whole documents, in
ascending order of id: coded ids, a CRC-32 of the plain ids, and the resume point: the
part of the order it belongs to and the ids before it in that part.  Any set of blocks
can be decoded in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarebird.llm.fixed_tables import summed
from rarebird.llm.range_coder import Coder, scaled_frequencies
from rarebird.llm.text_arrays import chunks
from rarebird.llm.word_tokens import word_tokens
from rarebird.session import work_path
from rarebird.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
BLOCK_IDS = 1 << 19
PART_IDS = 1 << 24
CHUNK = 1 << 20
_BLOCK = (
    "part int, block int, ids_before long, n_ids long, crc long, states binary, words binary, doc_ids array<long>, doc_sizes array<int>"
)


def tokenized(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit integers, closed by ``end_id``) of each document."""

    def encode(texts: pa.Array) -> pa.Array:
        out = [pa.array([], pa.binary())]
        for chunk in chunks(texts, CHUNK):
            ids, sizes = word_tokens(tokenizer, end_id).encode(chunk)
            offsets = np.concatenate([[0], np.cumsum(sizes) * 4]).astype(np.int32)
            out.append(pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]))
        return pa.concat_arrays(out)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.arrow_udf(encode, "binary")("text").alias("ids"))


def _flat(column: pa.Array) -> np.ndarray:
    """All values of a binary column of 32-bit integers, end to end."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view("<u4") if len(column) else np.zeros(0, "<u4")


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenize ``documents`` (``doc_id``, ``text``) and write them to the new folder ``path``.

    Null and empty texts are just the end id.  Documents of equal id stand next to each
    other, ordered by their ids' bytes; null ids come first.  A document is never split:
    one of more than a block's size is a block of its own.
    """
    spark = documents.sparkSession
    plain = f"{path}/plain"
    tokenized(documents, tokenizer, end_id).write.option("compression", "zstd").parquet(plain)
    ids = spark.read.parquet(plain)

    from tokenizers import Tokenizer

    size = max(Tokenizer.from_file(tokenizer).get_vocab_size(with_added_tokens=True), end_id + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_flat(batch["ids"]), minlength=size)
        return total

    counts = summed(ids.select("ids"), count, size, "int64")
    frequencies = scaled_frequencies(counts)
    table = pa.table({"symbol": np.arange(size), "frequency": frequencies.astype(np.int64)})
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/frequencies")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, block, before = Coder(frequencies), TaskContext.get().partitionId(), 0, 0
        held: list[pa.RecordBatch] = []

        def flush() -> pa.RecordBatch:
            nonlocal block, before
            flat = np.concatenate([_flat(b["ids"]) for b in held])
            sizes = [n // 4 for b in held for n in np.diff(np.frombuffer(b["ids"].buffers()[1], np.int32)[b["ids"].offset :][: len(b) + 1]).tolist()]
            states, words = coder.encode(flat)
            row = {
                "part": part, "block": block, "ids_before": before, "n_ids": len(flat), "crc": zlib.crc32(flat), "states": states.tobytes(),
                "words": words.tobytes(), "doc_ids": [d for b in held for d in b["doc_id"].to_pylist()], "doc_sizes": sizes,
            }
            block, before = block + 1, before + len(flat)
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema)

        size = 0
        for batch in batches:
            bounds = np.frombuffer(batch["ids"].buffers()[1], np.int32)[batch["ids"].offset :][: len(batch) + 1] // 4
            at = 0
            while at < len(batch):
                stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK_IDS - size, side="right")) - 1)
                held.append(batch.slice(at, stop - at))
                size += int(bounds[stop] - bounds[at])
                at = stop
                if size >= BLOCK_IDS or at < len(batch):
                    yield flush()
                    size = 0
        if held:
            yield flush()

    schema = pa.schema([
        ("part", pa.int32()), ("block", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("crc", pa.int64()),
        ("states", pa.binary()), ("words", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int32())),
    ])
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(counts.sum()) // PART_IDS)
    ordered = ids.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(pack, _BLOCK).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode every block: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    table = spark.read.parquet(f"{path}/frequencies").toArrow().sort_by("symbol")
    frequencies = table["frequency"].to_numpy()
    blocks = spark.read.schema(_BLOCK).parquet(f"{path}/blocks")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for row in range(len(batch)):
                get = {name: batch[name][row] for name in batch.schema.names}
                states, words = (np.frombuffer(get[k].as_buffer(), t) for k, t in (("states", np.uint64), ("words", np.uint32)))
                ids = coder.decode(states, words, get["n_ids"].as_py()).astype("<u4")
                if zlib.crc32(ids) != get["crc"].as_py():
                    raise ValueError(f"block {get['block']} of part {get['part']} in {path} is damaged")
                upto = np.concatenate([[0], np.cumsum(get["doc_sizes"].values.to_numpy())])
                yield pa.RecordBatch.from_arrays([
                    get["doc_ids"].values, pa.array(upto[:-1] + get["base"].as_py() + get["ids_before"].as_py()),
                    pa.Array.from_buffers(pa.binary(), len(upto) - 1, [None, pa.py_buffer((upto * 4).astype(np.int32)), pa.py_buffer(ids)]),
                ], ["doc_id", "start", "ids"])

    return blocks.join(parts, "part").mapInArrow(unpack, "doc_id long, start long, ids binary")


def stored_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write ``documents`` as token files, read them back and describe each: position, size and CRC-32."""
    path = work_path(documents.sparkSession, "token_files")
    write_token_files(documents, path, tokenizer)
    back = read_token_files(documents.sparkSession, path)
    return back.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def documents_as_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents``, as read back from its token files."""
    return stored_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
