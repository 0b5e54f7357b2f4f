"""Save and load fitted models, so that a model trained in one job can be reused by later jobs.

Models are stored as NumPy archives of plain arrays, so loading one cannot execute arbitrary code.
"""

import io
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from aislewise.llm.learning import Parameters
from aislewise.llm.quality_classifier import QualityModel
from aislewise.llm.toxicity import OrdinalModel
from aislewise.sources.files import SharedPath

Model = Parameters | QualityModel | OrdinalModel

_MODEL_TYPES = {"main-text": dict, "quality": QualityModel, "toxicity": OrdinalModel}


def get_model_kind(model: Model) -> str:
    """Return the model's kind: 'main-text', 'quality' or 'toxicity'."""
    return {model_type: kind for kind, model_type in _MODEL_TYPES.items()}[type(model)]


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model atomically. Raises `FileExistsError` instead of overwriting a file."""
    archive = io.BytesIO()
    arrays = model if isinstance(model, dict) else asdict(model)
    np.savez_compressed(archive, kind=get_model_kind(model), **arrays)
    SharedPath(spark, path).create([archive.getvalue()])


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by `save_model`. Raises `ValueError` if the archive is not a model."""
    with np.load(io.BytesIO(SharedPath(spark, path).read_bytes())) as archive:
        fields = {
            name: value if value.ndim else value.item()
            for name, value in archive.items()
        }
    kind = fields.pop("kind", None)
    if kind not in _MODEL_TYPES:
        raise ValueError(f"{path}: not a model file")
    return _MODEL_TYPES[kind](**fields)
