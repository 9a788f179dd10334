"""Persist fitted dataclasses in MLlib's directory layout so they can be reloaded without the training data."""

import dataclasses
import importlib
import json
from typing import Any

from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from tabwright.runtime import create_local_df
from tabwright.sources.files import write_text

_BLOB_SCHEMA = "position int, data binary"


class Saveable(MLWritable, MLReadable):
    """A dataclass whose fields are JSON values, DataFrames, MLlib models, saveables, or lists of saveables or bytes.

    Regardless of nesting depth, all bytes are stored in one Parquet table and all JSON values in one metadata file.
    """

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


def _resolve_saveable_class(qualified_name: str) -> type[Saveable]:
    module_name, _, class_name = qualified_name.rpartition(".")
    cls = getattr(importlib.import_module(module_name), class_name)
    if not issubclass(cls, Saveable):
        raise TypeError(f"{qualified_name} is not a class that can be loaded")
    return cls


class _Writer(MLWriter):
    def __init__(self, instance: Saveable):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        self.blobs = []
        metadata = self._describe(self.instance, path) | {"has_blobs": bool(self.blobs)}
        if self.blobs:
            create_local_df(
                self.sparkSession, enumerate(self.blobs), _BLOB_SCHEMA
            ).write.parquet(f"{path}/blobs")
        write_text(
            self.sparkSession, f"{path}/metadata/part-00000", json.dumps(metadata)
        )

    def _describe(self, value: Any, path: str) -> dict[str, Any]:
        """Serialize ``value`` to JSON metadata, writing DataFrames and MLlib models under ``path``."""
        if isinstance(value, Saveable):
            names = [field.name for field in dataclasses.fields(value)]
            fields = {
                name: self._describe(getattr(value, name), f"{path}/{name}")
                for name in names
            }
            return {
                "class": f"{type(value).__module__}.{type(value).__name__}",
                "fields": fields,
            }
        if isinstance(value, list) and any(
            isinstance(item, MLWritable) for item in value
        ):
            return {
                "items": [
                    self._describe(item, f"{path}/{index}")
                    for index, item in enumerate(value)
                ]
            }
        if isinstance(value, list) and any(isinstance(item, bytes) for item in value):
            self.blobs += value
            return {"blobs": [len(self.blobs) - len(value), len(self.blobs)]}
        if isinstance(value, DataFrame):
            value.write.parquet(path)
            return {"stored": "table"}
        if isinstance(value, MLWritable):
            value.save(path)
            return {"stored": "model"}
        return {"value": value}


class _Reader(MLReader):
    def load(self, path: str) -> Saveable:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        if metadata.get("has_blobs"):
            blobs_df = self.sparkSession.read.schema(_BLOB_SCHEMA).parquet(
                f"{path}/blobs"
            )
            self.blobs = blobs_df.toArrow().sort_by("position")["data"].to_pylist()
        return self._restore(metadata, path)

    def _restore(self, metadata: dict[str, Any], path: str) -> Any:
        match metadata:
            case {"class": class_name, "fields": fields}:
                kwargs = {
                    name: self._restore(field, f"{path}/{name}")
                    for name, field in fields.items()
                }
                return _resolve_saveable_class(class_name)(**kwargs)
            case {"items": items}:
                return [
                    self._restore(item, f"{path}/{index}")
                    for index, item in enumerate(items)
                ]
            case {"blobs": [start, end]}:
                return self.blobs[start:end]
            case {"stored": "table"}:
                return self.sparkSession.read.parquet(path)
            case {"stored": "model"}:
                return DefaultParamsReader.loadParamsInstance(path, self.sparkSession)
        return metadata["value"]
