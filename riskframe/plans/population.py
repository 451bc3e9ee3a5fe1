"""Jobs that set the survey against the population of postcode areas, and publish it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions.features import age_group, bmi_category
from riskframe.operators import disclosure, population
from riskframe.operators.latest import latest_response
from riskframe.plans.survey import sites_table, survey_table
from riskframe.sources import survey as schemas
from riskframe.sources.tables import load_table
from riskframe.sources.workspace import run_dir


def _at_home(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Respondents with a known group and a listed home area, the listed areas, and their residents."""
    areas = load_table(spark, data_dir, "postcode_areas", schemas.AREAS_SCHEMA)
    homes = population.home_areas(load_table(spark, data_dir, "home_areas", schemas.HOME_AREAS_SCHEMA))
    people = population.with_group(latest_response(survey_table(spark, data_dir))).select("response_id", *population.GROUP, spec.LABEL)
    people = people.join(homes, "response_id").join(areas.select("area_id", "region"), "area_id")
    residents = load_table(spark, data_dir, "area_population", schemas.POPULATION_SCHEMA)
    return people, areas, residents.join(areas.select("area_id", "region"), "area_id")


def survey_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each respondent's weight, so that rates speak for all residents by region, age and sex.

    Weights are written to a table, with the greatest remaining deviation from the residents
    in a table beside it. The job fails if no weights meet both margins.
    """
    people, _, residents = _at_home(spark, data_dir)
    out = run_dir(spark, data_dir, "survey_weights")
    weighted, deviation = population.population_weights(people, residents)
    weighted.select("response_id", "region", *population.GROUP, "weight").write.parquet(os.path.join(out, "weights"))
    spark.createDataFrame([(deviation,)], "greatest_deviation double").write.json(os.path.join(out, "report"))
    return spark.read.parquet(os.path.join(out, "weights"))


def area_disease_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcode areas whose respondents have more heart disease than their age and sex explain,
    and the cases to expect among all residents."""
    people, areas, residents = _at_home(spark, data_dir)
    labelled = people.where(F.col(spec.LABEL).isin(0.0, 1.0))
    return population.area_rates(labelled, residents, areas, F.col(spec.LABEL) == 1)


#: Answers that outside researchers get as they are; age and BMI are published as classes only.
PUBLISHED = [c for c in spec.SURVEY_COLUMNS if c not in ("BMI", "Sex", "Age")]


def public_use_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey's answers for outside researchers, nobody singled out by region, age, sex and weight class.

    Written to a table, with the numbers of respondents who lost their region or were
    withheld in a table beside it.
    """
    sites = F.broadcast(sites_table(spark, data_dir).select("site_code", "region"))  # one row per site
    people = latest_response(survey_table(spark, data_dir)).join(sites, "site_code", "left").select(
        F.coalesce("region", F.lit("unknown")).alias("region"), age_group("Age").alias("AgeGroup"), "Sex", bmi_category("BMI").alias("BMI_Category"),
        *PUBLISHED)
    out = run_dir(spark, data_dir, "public_use")
    people.write.parquet(os.path.join(out, "respondents"))
    people = spark.read.parquet(os.path.join(out, "respondents"))
    coarser = disclosure.coarsened(people, ["region", "AgeGroup", "Sex", "BMI_Category"], "region")
    coarser.write.parquet(os.path.join(out, "coarser"))
    coarser = spark.read.parquet(os.path.join(out, "coarser"))
    published = disclosure.in_large_cells(coarser, ["region", "AgeGroup", "Sex", "BMI_Category"])
    published.write.parquet(os.path.join(out, "published"))
    published = spark.read.parquet(os.path.join(out, "published"))
    numbers = [(coarser.where("region = '*'").count(), coarser.count() - published.count())]
    spark.createDataFrame(numbers, "lost_region bigint, withheld bigint").write.json(os.path.join(out, "report"))
    return published
