"""Risk analytics on tabular health-survey data, built on Spark DataFrames and MLlib.

The package profiles and cleans survey answers, derives demographic and lifestyle risk
features, splits and encodes rows for training, fits and compares three classifiers,
evaluates logged scores, and scores whole tables of intake forms.

Layout:
    functions/  Column -> Column expressions (features, intake rules, missing values)
    sources/    reading and writing tables, schemas, model folders, the shared work folder
    operators/  DataFrame -> DataFrame building blocks (cleaning, profiling, metrics, ...)
    plans/      end-to-end jobs taking (spark, data_dir) that read the raw tables
    streaming/  incremental jobs over Structured Streaming with checkpointed progress
"""

__version__ = "0.2.0"
