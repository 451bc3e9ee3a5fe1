"""Category indices, one-hot slots, scaling and z-scores."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.operators import encode


def cats(spark, rows):
    return spark.createDataFrame(rows, "AgeGroup string, AgeBand string, LifestyleProfile string")


def test_index_orders_by_count_then_binary_string(spark):
    df = cats(spark, [("b", "x", "H"), ("a", "x", "H"), ("B", "y", "M"), ("b", "y", "M"), ("a", "z", "M")])
    got = {(r.column_name, r.category): r.idx for r in encode.string_index_counts(df).collect()}
    assert got[("AgeGroup", "a")] == 0 and got[("AgeGroup", "b")] == 1 and got[("AgeGroup", "B")] == 2
    model = encode.indexer().fit(df)
    assert model.labelsArray[0] == ["a", "b", "B"]


def test_one_hot_has_k_slots_and_unseen_is_zero(spark):
    train = cats(spark, [("a", "x", "H"), ("b", "x", "M"), ("b", "y", "M")])
    fitted = Pipeline(stages=[encode.indexer(), encode.one_hot_encoder()]).fit(train)
    test = cats(spark, [("b", "x", "H"), ("zz", None, "M")])
    rows = fitted.transform(test).select(vector_to_array("AgeGroup_onehot").alias("g"),
                                         vector_to_array("AgeBand_onehot").alias("b")).collect()
    assert rows[0].g == [1.0, 0.0] and rows[0].b == [1.0, 0.0]
    assert rows[1].g == [0.0, 0.0] and rows[1].b == [0.0, 0.0]


def test_scaled_layout_divides_by_sample_stddev(spark, small_dir):
    from riskframe.plans.survey import prepared_survey

    prepared = prepared_survey(spark, small_dir)
    model = encode.fit_layout(prepared, "scaled")
    out = model.transform(prepared).select(vector_to_array("features").alias("s"),
                                           vector_to_array("_raw_features").alias("r")).collect()
    raw = np.array([r.r for r in out])
    scaled = np.array([r.s for r in out])
    sd = raw.std(axis=0, ddof=1)
    want = np.where(sd > 0, raw / np.where(sd > 0, sd, 1), 0.0)
    assert raw.shape[1] == 15 + 13 + 5 + 3
    assert np.allclose(scaled, want)


def test_zscore_uses_population_stddev_and_guards_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    z = encode.zscore_transformer(df, ["a", "b"])
    rows = z.transform(df).select("a_z", "b_z").collect()
    assert [r.a_z for r in rows] == [-1.0, 1.0] and [r.b_z for r in rows] == [0.0, 0.0]


def test_layouts_have_the_documented_slot_order(spark, small_dir):
    from riskframe.plans.survey import prepared_survey

    prepared = prepared_survey(spark, small_dir)
    one_hot = encode.fit_layout(prepared, "one_hot")
    names = encode.slot_names(one_hot, "one_hot")
    assert names[:13] == [f"AgeGroup={x}" for x in sorted(spec.AGE_GROUP_LABELS)]
    assert names[-15:] == spec.NUMERIC_INPUTS
    width = one_hot.transform(prepared).select(F.size(vector_to_array("features"))).first()[0]
    assert width == 36
