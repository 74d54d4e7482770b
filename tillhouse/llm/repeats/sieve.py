"""Determine, for each hashed probe, whether its key repeats and whether its contexts differ.

This is equivalent to a `groupBy(key)` joined back to its input, for keys too numerous and too small
to justify a Spark row each. Each input chunk (`portion`) first does a map-side combine, so even a
hot key costs only one record per chunk. Records are shuffled to their key's bucket as one packed
row per bucket, and only those with repeated keys are sent back to the chunk.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    run_start_mask,
)
from tillhouse.session import shuffle_parallelism

REPEATED = np.uint8(1)
VARIED = np.uint8(2)

PROBES_PER_BUCKET = 400_000
CHUNK_BYTES = 6 << 20

# The bucket encodes a key's upper bits. Key collisions only cause unnecessary checks.
_RECORD_DTYPE = np.dtype(
    [("key", "<u4"), ("context", "<u8"), ("state", "u1"), ("probe", "<u4")]
)
_CONTEXT_BITS = 48
_MESSAGE_SCHEMA = "bucket long, portion long, payload binary"

type Notes = dict[str, np.ndarray]


@dataclass(frozen=True)
class Probes:
    """The probes for one chunk.

    `states` holds the flags already known. `notes` holds metadata needed to interpret responses.
    """

    keys: np.ndarray
    contexts: np.ndarray
    states: np.ndarray
    notes: Notes


def resolve_probes(
    df: DataFrame,
    n_probes: int,
    build_probes: Callable[[pa.RecordBatch], Probes],
    build_result: Callable[[Notes, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Build probes for each chunk of `df` and pass their resolved states to `build_result`.

    Rows are chunked by the size of `text`. `n_probes` is an estimate used to size the buckets.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_buckets = max(n_probes // PROBES_PER_BUCKET, 2 * cores)
    n_tasks = min(min_buckets, shuffle_parallelism(df.sparkSession))
    n_buckets = n_tasks * math.ceil(min_buckets / n_tasks)

    def emit_requests(batches):
        chunk_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for chunk in chunk_slices(batch["text"], CHUNK_BYTES):
                yield _build_requests(
                    build_probes(batch[chunk]), next(chunk_ids), n_buckets
                )

    def finalize_chunk(messages: pa.Table) -> pa.Table:
        return build_result(*_merge_responses(messages))

    # Sort so that a retried task assigns the same probe ids.
    requests = df.sortWithinPartitions(*df.columns).mapInArrow(
        emit_requests, _MESSAGE_SCHEMA
    )
    # Buckets are equally sized, so assign them round-robin; hash partitioning would cause skew.
    partition_key = F.when(F.col("bucket") < 0, F.xxhash64("bucket")).otherwise(
        F.col("bucket")
    )
    assigned = requests.withColumn(
        "task", F.pmod(partition_key, F.lit(n_tasks)).cast("int")
    )
    buckets = assigned.repartitionById(n_tasks, "task").groupBy("task", "bucket")
    responses = buckets.applyInArrow(
        lambda bucket: _build_responses(bucket.drop_columns("task")), _MESSAGE_SCHEMA
    )
    return responses.groupBy("portion").applyInArrow(finalize_chunk, schema)


def _combine_by_key(keys: np.ndarray, contexts: np.ndarray, states: np.ndarray):
    """Aggregate probes by key.

    Returns a representative probe index and the combined state for each distinct key, in key
    order, followed by each probe's key index.
    """
    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    states = states[order]
    states |= ~is_first * (REPEATED | VARIED * run_start_mask(contexts[order]))
    key_indices = np.empty_like(order)
    key_indices[order] = np.cumsum(is_first) - 1
    return (
        order[is_first],
        np.bitwise_or.reduceat(states, np.flatnonzero(is_first)),
        key_indices,
    )


def _build_requests(probes: Probes, chunk_id: int, n_buckets: int) -> pa.RecordBatch:
    """Build one request row per bucket, plus a chunk metadata row with a negative bucket id."""
    representatives, states, key_indices = _combine_by_key(
        probes.keys, probes.contexts, probes.states
    )
    keys = probes.keys[representatives]
    records = np.empty(len(representatives), _RECORD_DTYPE)
    records["key"], records["state"], records["probe"] = keys, states, representatives
    records["context"] = probes.contexts[representatives] >> (64 - _CONTEXT_BITS)
    buckets = (keys >> 32) * n_buckets >> 32
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    payloads = _pack_records(records, np.diff(bucket_starts, append=len(records)))

    representative_by_probe = representatives[key_indices]
    is_duplicate = representative_by_probe != np.arange(len(representative_by_probe))
    metadata = io.BytesIO()
    np.savez(
        metadata,
        follows=is_duplicate,
        leaders=representative_by_probe[is_duplicate].astype("u4"),
        **probes.notes,
    )
    return pa.record_batch(
        {
            "bucket": np.append(buckets[bucket_starts].astype(np.int64), -1 - chunk_id),
            "portion": np.full(len(bucket_starts) + 1, chunk_id, np.int64),
            "payload": pa.concat_arrays(
                [payloads, pa.array([metadata.getvalue()], payloads.type)]
            ),
        }
    )


def _build_responses(requests: pa.Table) -> pa.Table:
    if requests["bucket"][0].as_py() < 0:
        return requests
    records, lengths = _unpack_records(requests["payload"].combine_chunks())
    _, states, key_indices = _combine_by_key(
        records["key"], records["context"], records["state"]
    )
    states = states[key_indices]
    responses = RaggedArray.of_lengths(records["probe"] << 2 | states, lengths)
    responses = responses.where(states & REPEATED > 0)
    return requests.set_column(2, "payload", responses.to_binary()).filter(
        responses.lengths > 0
    )


def _merge_responses(messages: pa.Table) -> tuple[Notes, np.ndarray]:
    metadata, *responses = messages.sort_by("bucket")["payload"].to_pylist()
    notes = dict(np.load(io.BytesIO(metadata)))
    responses = np.frombuffer(b"".join(responses), "<u4")
    is_duplicate = notes.pop("follows")
    representatives = notes.pop("leaders")
    states = np.zeros(len(is_duplicate), np.uint8)
    states[responses >> 2] = responses & 3
    states[is_duplicate] = states[representatives]
    return notes, states


def _pack_records(records: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Serialize records into binary payloads, with `lengths` giving each one's record count."""
    data = np.empty(records.nbytes, np.uint8)
    for plane, positions in _iter_byte_planes(records, lengths):
        data[positions] = plane
    return RaggedArray.of_lengths(data, lengths * _RECORD_DTYPE.itemsize).to_binary()


def _unpack_records(payloads: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    packed = RaggedArray.of_bytes(payloads)
    lengths = packed.lengths // _RECORD_DTYPE.itemsize
    records = np.empty(lengths.sum(), _RECORD_DTYPE)
    for plane, positions in _iter_byte_planes(records, lengths):
        plane[:] = packed.values[positions]
    return records, lengths


def _iter_byte_planes(
    records: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a view of each byte plane (the nth byte of every record) and its packed positions.

    A payload stores its planes consecutively so that unused bytes compress well. The work is
    vectorized across payloads because they get smaller and more numerous as the corpus grows.
    """
    base_positions = concat_ranges(
        lengths_to_offsets(lengths)[:-1] * _RECORD_DTYPE.itemsize, lengths
    )
    strides = np.repeat(lengths, lengths)
    for plane_index, plane in enumerate(
        records.view(np.uint8).reshape(-1, _RECORD_DTYPE.itemsize).T
    ):
        yield plane, base_positions + plane_index * strides
