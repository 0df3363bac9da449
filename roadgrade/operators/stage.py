"""Base class for fitted pipeline stages: dataclasses that act as `pyspark.ml` transformers."""

from __future__ import annotations

import json
from dataclasses import dataclass, fields
from typing import Any

from pyspark.ml import Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from roadgrade.sources import files

# PipelineModel.load reads a stage's class name from the metadata directory.
METADATA_FILE = "metadata/part-00000"


@dataclass(eq=False)
class Stage(Transformer, MLWritable, MLReadable):
    """A fitted pipeline stage that can be saved and loaded, standalone or in a `PipelineModel`.

    DataFrame and transformer fields are saved in their own subdirectories; all other fields are serialized as JSON.
    """

    def __post_init__(self) -> None:
        Transformer.__init__(self)

    def save_state(self, spark: SparkSession, path: str) -> dict[str, Any]:
        """Return the fields to save. Subclasses write fields of unsupported types under `path` and omit them here."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @classmethod
    def load_state(cls, spark: SparkSession, path: str) -> dict[str, Any]:
        """Load the fields that `save_state` omitted."""
        return {}

    def write(self) -> MLWriter:
        """Return the writer used by `save` and `PipelineModel`."""
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the reader used by `load` and `PipelineModel`."""
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage_cls = type(self.stage)
        spark = self.sparkSession
        metadata = {
            "class": f"{stage_cls.__module__}.{stage_cls.__name__}",
            "tables": [],
            "transformers": [],
            "values": {},
        }
        for name, value in self.stage.save_state(spark, path).items():
            if isinstance(value, DataFrame):
                value.write.parquet(f"{path}/{name}")
                metadata["tables"].append(name)
            elif isinstance(value, MLWritable):
                value.write().session(spark).save(f"{path}/{name}")
                metadata["transformers"].append(name)
            else:
                metadata["values"][name] = value
        files.write_text(spark, f"{path}/{METADATA_FILE}", json.dumps(metadata))


class _StageReader(MLReader):
    def __init__(self, kind: type[Stage]) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Stage:
        spark = self.sparkSession
        metadata = json.loads(files.read_text(spark, f"{path}/{METADATA_FILE}"))
        state = metadata["values"] | self.kind.load_state(spark, path)
        for name in metadata["tables"]:
            state[name] = spark.read.parquet(f"{path}/{name}")
        for name in metadata["transformers"]:
            state[name] = DefaultParamsReader.loadParamsInstance(
                f"{path}/{name}", spark
            )
        return self.kind(**state)
