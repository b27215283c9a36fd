"""Token-id files: documents in ascending id, each as control bytes and coded bytes.

Ids are numbered by frequency over the whole corpus (most frequent first), and each number takes
as many whole bytes as it needs. The byte counts stand apart from the bytes, four to a control
byte, so a reader finds every value with a 256-row table instead of testing bits one by one.

A written folder holds ``documents`` (shard, doc_id, start within the shard, n_tokens, control,
coded) and ``ranks`` (rank, id), both Parquet. Shards follow each other in ascending doc_id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from tokenizers import Tokenizer

from flowmatch.llm.batches import binary_column, stored, text_slices, values_of
from flowmatch.llm.classifiers import row_sums
from flowmatch.llm.token_ids import shared_encoder
from flowmatch.workers import ship_package

#: For each control byte, the byte counts of its four values.
SIZES = np.array([[1 + (control >> 2 * i & 3) for i in range(4)] for control in range(256)], np.uint8)


def _kept(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes of each row, and which of their four-value places hold a value."""
    groups = -(-counts // 4)
    held, ends = np.ones(4 * int(groups.sum()), bool), 4 * np.cumsum(groups)
    for place in (1, 2, 3):
        held[ends[-counts % 4 >= place] - place] = False
    return groups, held


def encode_rows(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code rows of unsigned 32-bit values, ``counts`` in each.

    Returns all control bytes with each row's number of them, then all coded bytes with theirs.
    """
    values = np.ascontiguousarray(values, "<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    groups, held = _kept(counts)
    padded = np.zeros(len(held), np.uint8)
    padded[held] = extra
    control = padded[0::4] | padded[1::4] << 2 | padded[2::4] << 4 | padded[3::4] << 6
    coded = values.view(np.uint8).reshape(-1, 4)[np.arange(4, dtype=np.uint8) <= extra[:, None]]
    sizes = row_sums(extra, np.concatenate([[0], np.cumsum(counts)])) + counts
    return control, groups, coded, sizes


def decode_rows(control: np.ndarray, coded: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All values of rows that ``encode_rows`` coded."""
    sizes = SIZES[control].ravel()[_kept(counts)[1]]
    begin = np.cumsum(sizes, dtype=np.int64) - sizes
    coded = np.concatenate([coded, np.zeros(3, np.uint8)])
    values = coded[begin].astype(np.uint32)
    for place in (1, 2, 3):
        longer = np.flatnonzero(sizes > place)
        values[longer] |= coded[begin[longer] + place].astype(np.uint32) << np.uint32(8 * place)
    return values


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int | None, dtype: str) -> DataFrame:
    """doc_id, n_tokens and the ids of every whole text as little-endian ``dtype`` values.

    A null text counts as empty. Repeated rows stay; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def encode(batches):
        encoder = shared_encoder(tokenizer_path, end_id)
        for part in text_slices(batches):
            ids, counts = encoder.encode(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts), binary_column(ids.astype(dtype), counts)],
                names=["doc_id", "n_tokens", "ids"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids binary"))


def _id_counts(tokens: DataFrame, dtype: str) -> DataFrame:
    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(values_of(batch.column("ids"), dtype)[0])
            if len(found) > len(total):
                total, found = found, total
            total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    return (tokens.select("ids").mapInArrow(count, "id bigint, n bigint")
            .groupBy("id").agg(F.sum("n").alias("n")))


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int | None = None) -> None:
    """Tokenize whole texts and write them to ``path`` in ascending doc_id.

    A null text is an empty one. Rows with one doc_id stay separate, shorter ones first; null ids come first. An
    empty table gives empty files.
    """
    spark = docs.sparkSession
    highest = max(end_id or 0, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
    dtype = "<u2" if highest < 1 << 16 else "<u4"  # of intermediate values
    tokens = stored(tokenized(docs, tokenizer_path, end_id, dtype), "tokens")
    counts = _id_counts(tokens, dtype).collect()  # one row for each vocabulary entry at most
    ids = [row.id for row in sorted(counts, key=lambda row: (-row.n, row.id))]
    rank_of = np.zeros(max(ids, default=0) + 1, np.uint32)
    rank_of[ids] = np.arange(len(ids))
    spark.createDataFrame(list(enumerate(ids)), "rank bigint, id bigint").coalesce(1).write.parquet(f"{path}/ranks")

    def encode(batches):
        shard, start = TaskContext.get().partitionId(), 0
        for part in text_slices(batches, "ids"):
            ids, first = values_of(part.column("ids"), dtype)
            counts = np.diff(first)
            control, groups, coded, sizes = encode_rows(rank_of[ids], counts)
            ends = start + np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(counts), shard, np.int32)), part.column("doc_id"),
                 pa.array(ends - counts), pa.array(counts),
                 binary_column(control, groups), binary_column(coded, sizes)],
                names=["shard", "doc_id", "start", "n_tokens", "control", "coded"])
            start = int(ends[-1])

    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", F.crc32("ids"))
     .mapInArrow(encode, "shard int, doc_id bigint, start bigint, n_tokens bigint, control binary, coded binary")
     .write.option("compression", "zstd").parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of written token files.

    ``ids`` holds little-endian unsigned 32-bit values.
    """
    ship_package(spark)
    ranks = spark.read.parquet(f"{path}/ranks").collect()
    id_of = np.zeros(len(ranks), np.uint32)
    id_of[[row.rank for row in ranks]] = [row.id for row in ranks]
    docs = spark.read.parquet(f"{path}/documents")
    shards = docs.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)  # one row for each file
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))

    def decode(batches):
        for part in text_slices(batches, "coded"):
            counts = part.column("n_tokens").to_numpy()
            ids = id_of[decode_rows(values_of(part.column("control"), np.uint8)[0],
                                    values_of(part.column("coded"), np.uint8)[0], counts)]
            start = pc.add(part.column("start"), part.column("shard_start"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), start, part.column("n_tokens"), binary_column(ids, counts)],
                names=["doc_id", "start", "n_tokens", "ids"])

    return (docs.join(F.broadcast(shards), "shard")
            .select("doc_id", "start", "n_tokens", "control", "coded", "shard_start")
            .mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))
