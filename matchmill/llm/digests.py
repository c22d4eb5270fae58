"""Compute digests of id lists that may be too large to fit in a single row."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ids that differ only in this many low bits form one chunk, which is sorted and concatenated in a single row.
RUN_BITS = 12
_ROWS_PER_BATCH = 10_000


def compute_id_list_digests(rows: DataFrame, key: str, ids: str) -> DataFrame:
    """Return ``<key>, digest``: the SHA-256 of each string key's distinct integer ids, ascending and comma-separated.

    Chunks of adjacent ids are serialized in parallel. SHA-256 is sequential, so the chunks of each key are then
    streamed in order through a single task, which holds at most one batch of them in memory.
    """
    joined_ids = F.array_join(
        F.sort_array(F.collect_set(ids)).cast("array<string>"), ","
    )
    chunks = (
        rows.groupBy(key, F.shiftright(ids, RUN_BITS))
        .agg(joined_ids)
        .toDF("key", "run", "ids")
        .dropna(subset="run")
    )
    sorted_chunks = chunks.repartition("key").sortWithinPartitions("key", "run")
    return sorted_chunks.mapInArrow(_digest_batches, "key string, digest string").toDF(
        key, "digest"
    )


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch["key"].to_pylist(), batch["ids"].to_pylist())
    )
    digests = (
        (key, _digest_id_chunks(ids for _, ids in group))
        for key, group in groupby(chunks, itemgetter(0))
    )
    while batch_rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column, pa.string()) for column in zip(*batch_rows)],
            ["key", "digest"],
        )


def _digest_id_chunks(chunks: Iterator[str]) -> str:
    digest = hashlib.sha256(next(chunks).encode())
    for chunk in chunks:
        digest.update(f",{chunk}".encode())
    return digest.hexdigest()
