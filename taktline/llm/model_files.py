"""Save and load fitted classifiers so they can be reused on later crawls without retraining.

Each model is stored as a single JSON file on any Spark-accessible file system. The file contains only data, so loading
it does not execute code. File size depends on the model configuration, not on the corpus size.
"""

import base64
import json
import zlib
from collections.abc import Collection
from dataclasses import fields, is_dataclass
from typing import Any, get_args, get_origin

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from taktline.errors import MissingInputError
from taktline.llm.language_id import LanguageModel
from taktline.llm.quality import QualityModel
from taktline.llm.toxicity import ToxicityModel
from taktline.sources.filesystem import SharedPath

# Bump this whenever features or fields change, since older files would then produce incorrect scores.
FORMAT_VERSION = 1

Model = ToxicityModel | QualityModel | LanguageModel


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Atomically write a model to a new file. Raise ``FileExistsError`` if the path already exists."""
    model_file = SharedPath(spark, path)
    payload = {
        "format": FORMAT_VERSION,
        "kind": type(model).__name__,
        "model": _encode(model),
    }
    if model_file.exists() or not model_file.create_text(json.dumps(payload)):
        raise FileExistsError(f"{path} exists already")


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a saved model. It produces exactly the same scores as the original."""
    model_file = SharedPath(spark, path)
    if not model_file.exists():
        raise MissingInputError(f"there is no model at {path}")
    payload = json.loads(model_file.read_text())
    model_classes = {cls.__name__: cls for cls in get_args(Model)}
    if (
        payload.get("format") != FORMAT_VERSION
        or payload.get("kind") not in model_classes
    ):
        raise ValueError(f"{path} is not a model of format {FORMAT_VERSION}")
    return _decode(payload["model"], model_classes[payload["kind"]])


def _encode(value: Any) -> Any:
    if is_dataclass(value):
        return {
            field.name: _encode(getattr(value, field.name)) for field in fields(value)
        }
    if isinstance(value, np.ndarray):
        data = base64.b64encode(zlib.compress(value.tobytes())).decode()
        return {"dtype": value.dtype.str, "shape": value.shape, "data": data}
    if isinstance(value, pa.Array):
        return value.to_pylist()
    if isinstance(value, tuple):
        return [_encode(item) for item in value]
    return sorted(value) if isinstance(value, set | frozenset) else value


def _decode(value: Any, target_type: Any) -> Any:
    if is_dataclass(target_type):
        return target_type(
            **{
                field.name: _decode(value[field.name], field.type)
                for field in fields(target_type)
            }
        )
    if target_type is np.ndarray:
        return np.frombuffer(
            zlib.decompress(base64.b64decode(value["data"])), value["dtype"]
        ).reshape(value["shape"])
    if target_type is pa.Array:
        return pa.array(value, pa.string())
    if get_origin(target_type) in (tuple, Collection):
        return tuple(_decode(item, get_args(target_type)[0]) for item in value)
    return target_type(value)
