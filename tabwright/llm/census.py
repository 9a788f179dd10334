"""Corpus-wide aggregation of the fingerprints in each document shard, shuffling only a few bytes per fingerprint.

One row per word n-gram would make the shuffle many times larger than the corpus. Instead, each shard pre-aggregates
its fingerprints and sends them as sorted, compressed arrays, one per key range. The reducer for a range aggregates the
arrays from all shards and returns the totals in request order, so no row identifiers need to be shuffled.

A shard sends at most ``FAN_OUT`` arrays. With more shards than that, the arrays pass through additional shuffles and are
aggregated at each hop. This bounds skew: even a fingerprint in every document reaches a reducer at most ``FAN_OUT`` times.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64, zeroifnull

from tabwright.llm.arrays import ValueGroups, lengths_to_offsets, run_start_mask
from tabwright.runtime import get_shuffle_partitions

SHARD_BYTES = 6 * 1024 * 1024
FAN_OUT = 2048
MESSAGE_SCHEMA = "shard long, sender long, payload binary"

# Shard size is reduced by up to this factor so that every shuffle partition gets work.
_SHRINK = 32
_METADATA_SENDER = -1


@dataclass(frozen=True)
class ShardExchange:
    fan_out: int
    hops: int

    @property
    def n_shards(self) -> int:
        return self.fan_out**self.hops

    def shard_of(self, *keys: Column) -> Column:
        return pmod(xxhash64(*keys), lit(self.n_shards)).alias("shard")

    def shortened(self, fingerprints: np.ndarray) -> np.ndarray:
        """Truncate fingerprints to cheaper keys. About one in a few thousand collides, so counts may be too high."""
        dropped_bits = np.uint64(max(32 - self.n_shards.bit_length(), 0))
        return fingerprints >> dropped_bits << dropped_bits

    def ask(
        self, shard: int, keys: np.ndarray, values: np.ndarray, note: np.ndarray
    ) -> pa.Table:
        """Build the requests for a shard's sorted, distinct keys. ``note`` is metadata returned with the totals."""
        return pa.concat_tables(
            [
                self._route(shard, keys, values, 0),
                _build_message_table(
                    [shard], _METADATA_SENDER, [_compress_array(note)]
                ),
            ]
        )

    def answer(self, requests: DataFrame, reducer: np.ufunc, hop: int = 0) -> DataFrame:
        """Aggregate the requests and return response messages with the totals for each shard's keys."""

        def forward_requests(key: tuple, messages: pa.Table) -> pa.Table:
            reports = _KeyRangeReports(messages)
            return self._route(
                key[0].as_py(), reports.groups.keys, reports.totals(reducer), hop + 1
            )

        def aggregate_and_reply(key: tuple, messages: pa.Table) -> pa.Table:
            reports = _KeyRangeReports(messages)
            return reports.reply(key[0].as_py(), reports.totals(reducer))

        def relay_responses(
            key: tuple, messages: pa.Table, answers: pa.Table
        ) -> pa.Table:
            return _KeyRangeReports(messages).reply(
                key[0].as_py(), read_totals(answers)
            )

        by_shard = requests.groupBy("shard")
        if hop == self.hops - 1:
            return by_shard.applyInArrow(aggregate_and_reply, MESSAGE_SCHEMA)
        responses = self.answer(
            by_shard.applyInArrow(forward_requests, MESSAGE_SCHEMA), reducer, hop + 1
        )
        return by_shard.cogroup(responses.groupBy("shard")).applyInArrow(
            relay_responses, MESSAGE_SCHEMA
        )

    def _route(
        self, shard: int, keys: np.ndarray, values: np.ndarray, hop: int
    ) -> pa.Table:
        """Route keys one hop by replacing one base-``fan_out`` digit of the sender's ID with that of the key's range."""
        stride = self.fan_out ** (self.hops - 1 - hop)
        range_ids = (
            (keys >> np.uint64(32)) * np.uint64(self.n_shards) >> np.uint64(32)
        ).view(np.int64) // stride
        range_starts = np.flatnonzero(run_start_mask(range_ids))
        receivers = (
            shard
            + (range_ids[range_starts] % self.fan_out - shard // stride % self.fan_out)
            * stride
        )
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[range_starts] = keys[range_starts]
        deltas, bounds = deltas.view(np.int64), [*range_starts, len(keys)]
        payloads = [
            _compress_array(np.concatenate([deltas[a:b], values[a:b]]))
            for a, b in zip(bounds, bounds[1:])
        ]
        return _build_message_table(receivers, shard, payloads)


def build_shard_exchange(documents: DataFrame, n_bytes: Column) -> ShardExchange:
    """Build an exchange whose shards hold at most about ``SHARD_BYTES`` of text, given each document's size."""
    full_shards = (
        documents.agg(F.sum(zeroifnull(n_bytes).cast("long") + 64)).first()[0] or 1
    ) / SHARD_BYTES
    n_shards = math.ceil(
        max(
            full_shards,
            min(get_shuffle_partitions(documents.sparkSession), _SHRINK * full_shards),
        )
    )
    hops = max(1, math.ceil(math.log(n_shards, FAN_OUT)))
    return ShardExchange(math.ceil(n_shards ** (1 / hops)), hops)


def read_totals(answers: pa.Table) -> np.ndarray:
    """Return the aggregated value of each key a shard requested, in request order."""
    payloads = (
        answers.filter(pc.field("sender") != _METADATA_SENDER)
        .sort_by("sender")["payload"]
        .to_pylist()
    )
    return np.concatenate([np.empty(0, np.int64), *map(_decompress_array, payloads)])


def read_exchange_metadata(answers: pa.Table) -> np.ndarray:
    return _decompress_array(
        answers.filter(pc.field("sender") == _METADATA_SENDER)["payload"][0].as_py()
    )


class _KeyRangeReports:
    """The decoded keys and values received from all senders for one key range."""

    def __init__(self, messages: pa.Table):
        self.notes = messages.filter(pc.field("sender") == _METADATA_SENDER)[
            "payload"
        ].to_pylist()
        reports = messages.filter(pc.field("sender") != _METADATA_SENDER)
        blocks = [
            _decompress_array(payload).reshape(2, -1)
            for payload in reports["payload"].to_pylist()
        ]
        for deltas, _ in blocks:
            np.cumsum(deltas, out=deltas)
        keys, self.values = np.concatenate(
            [np.empty((2, 0), np.int64), *blocks], axis=1
        )
        self.groups = ValueGroups(keys.view(np.uint64))
        self.senders = reports["sender"].to_pylist()
        self.bounds = lengths_to_offsets([block.shape[1] for block in blocks])

    def totals(self, reducer: np.ufunc) -> np.ndarray:
        return self.groups.reduce(reducer, self.values)

    def reply(self, shard: int, totals: np.ndarray) -> pa.Table:
        totals = self.groups.spread(totals)
        payloads = [
            _compress_array(totals[a:b]) for a, b in zip(self.bounds, self.bounds[1:])
        ]
        metadata = _build_message_table(
            [shard] * len(self.notes), _METADATA_SENDER, self.notes
        )
        return pa.concat_tables(
            [_build_message_table(self.senders, shard, payloads), metadata]
        )


def _build_message_table(
    receivers: np.ndarray | list[int], sender: int, payloads: list[bytes]
) -> pa.Table:
    senders = np.full(len(payloads), sender, np.int64)
    columns = [
        pa.array(receivers, pa.int64()),
        senders,
        pa.array(payloads, pa.binary()),
    ]
    return pa.table(columns, ["shard", "sender", "payload"])


def _compress_array(array: np.ndarray) -> bytes:
    """Compress integers with zstd, grouping bytes by significance so that unused bytes take almost no space."""
    return zstandard.compress(
        np.ascontiguousarray(array, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_array(payload: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(payload), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .ravel()
    )
