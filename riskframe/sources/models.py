"""Model folders: saving fitted pipelines by version, and one pointer to the current one.

Every save goes to a folder of its own, so a model that a job is reading is never replaced
under it. Only when a model is stored completely is the pointer switched to it. A job that
loads during a save, or after one that failed, therefore gets the model from before.
"""

from __future__ import annotations

import os
import uuid
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from riskframe.sources import pointers


def model_folder_name(name: str) -> str:
    """``best_model_<name>``, the name in lower case with spaces as underscores."""
    return "best_model_" + name.lower().replace(" ", "_")


def store_model(model: PipelineModel, root: str, name: str) -> str:
    """Write ``model`` to a new folder ``<root>/<version>/best_model_<name>`` and return its path.

    A failed write raises; a job must not report a model it could not store.
    """
    path = os.path.join(root, f"version-{uuid.uuid4().hex}", model_folder_name(name))
    model.write().save(path)
    return path


def release_model(spark: SparkSession, root: str, path: str, **facts: Any) -> None:
    """Make the stored model at ``path`` the current one of ``root``; ``facts`` are kept with it."""
    pointers.switch_to(spark, os.path.join(root, "current"), {"path": path, **facts})


def current_model(spark: SparkSession, root: str) -> dict[str, Any] | None:
    """``path`` and facts of the current model, or None if none was released."""
    return pointers.current(spark, os.path.join(root, "current"))


def save_model(model: PipelineModel, root: str, name: str, **facts: Any) -> str:
    """Store ``model`` and make it the current one of ``root``, in place of an older one."""
    path = store_model(model, root, name)
    release_model(SparkSession.active(), root, path, model=name, **facts)
    return path


def load_model(path: str) -> PipelineModel:
    """Restore a fitted pipeline from its folder."""
    return PipelineModel.load(path)
