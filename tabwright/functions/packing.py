"""Serialise arrays to compressed bytes so millions of numbers can be shuffled as a single binary value."""

import pickle
import sys
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LENGTH_BYTES = 8


def serialize_compressed(value: Any) -> bytes:
    pickled = cloudpickle.dumps(value)
    return len(pickled).to_bytes(_LENGTH_BYTES) + pa.compress(
        pickled, "zstd", asbytes=True
    )


def unpacked(data: bytes) -> Any:
    return pickle.loads(
        pa.decompress(
            memoryview(data)[_LENGTH_BYTES:],
            int.from_bytes(data[:_LENGTH_BYTES]),
            "zstd",
        )
    )
