"""Stored model versions and the pointer to the current one."""

import os

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer

from riskframe.sources import models


def fitted(spark, number):
    return Pipeline(stages=[SQLTransformer(statement=f"SELECT *, {number} AS n FROM __THIS__")]).fit(spark.range(1))


def number_of(spark, root):
    return models.load_model(models.current_model(spark, root)["path"]).transform(spark.range(1)).first().n


def test_pointer_moves_only_when_a_model_is_stored(spark, scratch):
    assert models.current_model(spark, scratch) is None
    first = models.save_model(fitted(spark, 1), scratch, "Random Forest", year=2024)
    assert os.path.basename(first) == "best_model_random_forest"
    assert models.current_model(spark, scratch) == {"path": first, "model": "Random Forest", "year": 2024}

    class Broken:
        """A model whose writing fails half way."""

        def write(self):
            return self

        def save(self, path):
            os.makedirs(path)
            raise OSError("no space left")

    with pytest.raises(OSError):
        models.save_model(Broken(), scratch, "Random Forest")
    assert number_of(spark, scratch) == 1

    # A version stored but not released, as during a save, changes nothing for readers.
    models.store_model(fitted(spark, 2), scratch, "Random Forest")
    assert number_of(spark, scratch) == 1
    for number in range(3, 14):
        models.save_model(fitted(spark, number), scratch, "Logistic Regression")
    assert number_of(spark, scratch) == 13 and models.load_model(first).transform(spark.range(1)).first().n == 1
