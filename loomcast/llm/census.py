"""Corpus-wide aggregations over high-cardinality hashed keys, up to one key per word.

Each shard of documents builds requests for its distinct keys (`ask`). One shuffle groups equal keys into a bucket, and
a second returns only the relevant responses (`answer`). Keys are pre-aggregated, so each is shuffled once per shard no
matter how many documents contain it. All keys from one sender to one receiver are packed into a single row, so a key
costs a few bytes with no per-row overhead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from loomcast.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    unique_with_counts,
    lookup_values,
    is_run_start,
)

MESSAGE_SCHEMA = "sender int, receiver int, keys binary, figures binary"
NO_OWNER_ID = np.iinfo(np.int64).max


def _pack_messages(
    sender: int, receivers: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.Table:
    order = np.argsort(receivers, kind="stable")
    starts = np.flatnonzero(is_run_start(receivers[order]))
    offsets = np.append(starts, len(order))
    return pa.table(
        {
            "sender": np.full(len(starts), sender, np.int32),
            "receiver": receivers[order[starts]].astype(np.int32),
            "keys": to_binary_array(keys[order], offsets),
            "figures": to_binary_array(values[order], offsets),
        }
    )


def _unpack_messages(
    messages: pa.Table, key_type: type, value_type: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sender, key and value of each packed entry."""
    keys, offsets = to_byte_buffer(messages["keys"])
    senders = np.repeat(
        messages["sender"].to_numpy(), np.diff(offsets) // np.dtype(key_type).itemsize
    )
    return (
        senders,
        keys.view(key_type),
        to_byte_buffer(messages["figures"])[0].view(value_type),
    )


def _reduce_by_key(
    reducer: np.ufunc, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Aggregate values by key and return each entry's group aggregate, in input order."""
    order = np.argsort(keys)
    is_start = is_run_start(keys[order])
    aggregates = np.empty(len(keys), np.int64)
    aggregates[order] = reducer.reduceat(
        values[order], np.flatnonzero(is_start), dtype=np.int64
    )[np.cumsum(is_start) - 1]
    return aggregates


@dataclass(frozen=True)
class HashFrequencyCounter:
    """Counts the records that contain each hash. Collisions can overcount, but never undercount.

    A hash is identified by its bucket plus 32 bits, so roughly one in several thousand collides with another.
    """

    buckets: int

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * self.buckets >> 32 << 32 | hashes & 0xFFFFFFFF

    def ask(self, shard: int, hashes: np.ndarray) -> pa.Table:
        """Build a shard's `MESSAGE_SCHEMA` requests. Each hash must be listed once per record that contains it."""
        slots, counts = unique_with_counts(self._slots(hashes))
        return _pack_messages(
            shard, slots >> 32, slots.astype(np.uint32), counts.astype(np.uint32)
        )

    def answer(self, requests: DataFrame) -> GroupedData:
        """Return the total counts greater than one, grouped by requesting shard."""

        def sum_counts(messages: pa.Table) -> pa.Table:
            shards, keys, counts = _unpack_messages(messages, np.uint32, np.uint32)
            totals = (
                _reduce_by_key(np.add, keys, counts)
                .clip(max=0xFFFFFFFF)
                .astype(np.uint32)
            )
            is_shared = totals > 1
            return _pack_messages(
                messages["receiver"][0].as_py(),
                shards[is_shared],
                keys[is_shared],
                totals[is_shared],
            )

        return (
            requests.groupBy("receiver")
            .applyInArrow(sum_counts, MESSAGE_SCHEMA)
            .groupBy("receiver")
        )

    def holders(self, responses: pa.Table, hashes: np.ndarray) -> np.ndarray:
        buckets, keys, totals = _unpack_messages(responses, np.uint32, np.uint32)
        return lookup_values(
            buckets.astype(np.uint64) << 32 | keys, totals, self._slots(hashes), 1
        )


@dataclass(frozen=True)
class FingerprintOwnerIndex:
    """Finds the owner of each fingerprint: the minimum ID among the records that contain it.

    Buckets are assigned by an independent hash, so a 64-bit fingerprint only needs to be unique within one bucket of
    bounded size.
    """

    buckets: int

    def ask(
        self,
        shard: int,
        fingerprints: np.ndarray,
        partition_hashes: np.ndarray,
        ids: np.ndarray,
    ) -> pa.Table:
        """Build a shard's `MESSAGE_SCHEMA` requests with each fingerprint's minimum ID and, if different, its maximum."""
        order = np.argsort(fingerprints)
        starts = np.flatnonzero(is_run_start(fingerprints[order]))
        min_ids = np.minimum.reduceat(ids[order], starts)
        max_ids = np.maximum.reduceat(ids[order], starts)
        indices = order[np.concatenate([starts, starts[max_ids > min_ids]])]
        return _pack_messages(
            shard,
            partition_hashes[indices] % self.buckets,
            fingerprints[indices],
            np.append(min_ids, max_ids[max_ids > min_ids]),
        )

    def answer(self, requests: DataFrame) -> GroupedData:
        """Return owner IDs grouped by shard, for fingerprints that the shard has under an ID larger than the owner's."""

        def resolve_owners(messages: pa.Table) -> pa.Table:
            shards, fingerprints, ids = _unpack_messages(messages, np.uint64, np.int64)
            owners = _reduce_by_key(np.minimum, fingerprints, ids)
            is_duplicate = ids > owners
            return _pack_messages(
                messages["receiver"][0].as_py(),
                shards[is_duplicate],
                fingerprints[is_duplicate],
                owners[is_duplicate],
            )

        return (
            requests.groupBy("receiver")
            .applyInArrow(resolve_owners, MESSAGE_SCHEMA)
            .groupBy("receiver")
        )

    def owners(self, responses: pa.Table, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's owner ID, or `NO_OWNER_ID` if this shard has no occurrence with a larger ID."""
        _, keys, owners = _unpack_messages(responses, np.uint64, np.int64)
        return lookup_values(keys, owners, fingerprints, NO_OWNER_ID)


@dataclass(frozen=True)
class HashCooccurrenceIndex:
    """Finds records that share a hash. As in `HashFrequencyCounter`, collisions cause only rare false positives."""

    buckets: int

    def ask(self, hashes: np.ndarray, record_ids: np.ndarray) -> pa.Table:
        """Build `MESSAGE_SCHEMA` requests from hashes listed once per record. No response is routed to the sender."""
        return _pack_messages(
            0, (hashes >> 32) * self.buckets >> 32, hashes.astype(np.uint32), record_ids
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return a join key (`place`) and record ID (`holder`) for each occurrence of a hash shared by several records."""

        def filter_shared_hashes(messages: pa.Table) -> pa.Table:
            _, keys, record_ids = _unpack_messages(messages, np.uint32, np.int64)
            is_shared = _reduce_by_key(np.add, keys, np.ones(len(keys), np.int8)) > 1
            join_keys = messages["receiver"][0].as_py() << 32 | keys[is_shared].astype(
                np.int64
            )
            return pa.table({"place": join_keys, "holder": record_ids[is_shared]})

        return requests.groupBy("receiver").applyInArrow(
            filter_shared_hashes, "place long, holder long"
        )
