"""Respondents against the residents of their home areas: weights and expected cases.

A group is an age code and a sex, 26 in all. Counts per region and group form a small table
whose size depends on the number of regions alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.operators.latest import latest_per_key

GROUP = ["age_code", "sex"]


def home_areas(reports: DataFrame) -> DataFrame:
    """``response_id, area_id``: each respondent's latest reported area, ties to the greatest id."""
    known = reports.where("area_id is not null").select("response_id", "area_id", "reported_ts")
    return latest_per_key(known, "response_id", ["reported_ts", "area_id"]).select("response_id", "area_id")


def with_group(people: DataFrame) -> DataFrame:
    """Respondents whose age code and sex the survey knows, with both as integers."""
    known = F.col("Age").isin(*map(float, range(1, len(spec.AGE_GROUP_LABELS) + 1))) & F.col("Sex").isin(0.0, 1.0)
    return people.where(known).withColumns({"age_code": F.col("Age").cast("int"), "sex": F.col("Sex").cast("int")})


def matching_factors(counts: np.ndarray, rows: np.ndarray, columns: np.ndarray, tolerance: float = 1e-9,
                     rounds: int = 100_000) -> tuple[np.ndarray, np.ndarray, float]:
    """Factors per row and column that make weighted ``counts`` add up to both margins.

    Each margin is met in turn until both are. Also returns the greatest remaining deviation
    as a share of its margin. Raises ``ValueError`` if no such factors are found.
    """

    def needed(margin: np.ndarray, held: np.ndarray) -> np.ndarray:
        if ((held == 0) & (margin > 0)).any():
            raise ValueError("residents of a region or group can't be represented by any respondent")
        return np.divide(margin, held, out=np.zeros(len(margin)), where=margin > 0)

    down = np.ones(len(columns))
    deviation = np.inf
    for _ in range(rounds):
        across = needed(rows, counts @ down)
        down = needed(columns, across @ counts)
        held = across * (counts @ down)
        deviation = float(np.max(np.abs(held - rows) / np.maximum(rows, 1), initial=0))
        if deviation <= tolerance:
            return across, down, deviation
    raise ValueError(f"no weights meet the residents of all regions and groups; the closest miss some by {deviation:.3%}")


def population_weights(people: DataFrame, residents: DataFrame) -> tuple[DataFrame, float]:
    """Weight respondents so that every region and every group adds up to its residents.

    ``people`` has ``region`` and the group of each respondent, ``residents`` also
    ``persons``. Residents whose region or group has no respondent are left out. Returns
    ``people`` with ``weight``, and the greatest remaining deviation.
    """
    # One row for each region and group.
    counted = people.groupBy("region", *GROUP).count().collect()
    persons = residents.groupBy("region", *GROUP).agg(F.sum("persons").alias("persons")).collect()
    regions, groups = sorted({row.region for row in counted}), sorted({(row.age_code, row.sex) for row in counted})
    counts, wanted = np.zeros((2, len(regions), len(groups)))
    at_region, at_group = ({key: i for i, key in enumerate(keys)} for keys in (regions, groups))
    for table, found in ((counts, counted), (wanted, persons)):
        for region, age, sex, number in found:
            if region in at_region and (age, sex) in at_group:
                table[at_region[region], at_group[age, sex]] = number
    across, down, deviation = matching_factors(counts, wanted.sum(axis=1), wanted.sum(axis=0))
    cells = [(region, int(age), int(sex), float(across[i] * down[j]))
             for i, region in enumerate(regions) for j, (age, sex) in enumerate(groups)]
    factors = people.sparkSession.createDataFrame(cells, "region string, age_code int, sex int, weight double")
    return people.join(F.broadcast(factors), ["region", *GROUP]), deviation


def area_rates(people: DataFrame, residents: DataFrame, areas: DataFrame, positive: Column) -> DataFrame:
    """Each area's positives against those that the age and sex of its respondents explain.

    ``people`` and ``residents`` have ``area_id`` and a group; a group's rate is that of all
    areas together. ``expected_cases`` carries the rates over to the residents.
    """
    cells = people.groupBy("area_id", *GROUP).agg(F.count("*").alias("n"), F.count_if(positive).alias("positives"))
    # One row for each group.
    rates = F.broadcast(cells.groupBy(*GROUP).agg((F.sum("positives") / F.sum("n")).alias("rate")))
    expected, chance = F.col("n") * F.col("rate"), F.col("n") * F.col("rate") * (1 - F.col("rate"))
    surveyed = cells.join(rates, GROUP).groupBy("area_id").agg(
        F.sum("n").alias("respondents"), F.sum("positives").alias("positives"), F.sum(expected).alias("expected"), F.sum(chance).alias("chance"))
    living = residents.join(rates, GROUP, "left").groupBy("area_id").agg(
        F.sum("persons").alias("residents"), F.sum(F.col("persons") * F.coalesce("rate", F.lit(0.0))).alias("expected_cases"))
    found = areas.select("area_id", "area_name", "region").join(surveyed, "area_id", "left").join(living, "area_id", "left")
    found = found.fillna(0, ["respondents", "positives", "expected", "chance", "residents", "expected_cases"])
    return found.select(
        "area_id", "area_name", "region", "respondents", "positives", "expected",
        F.when(F.col("expected") > 0, F.col("positives") / F.col("expected")).alias("ratio"),
        F.when(F.col("chance") > 0, (F.col("positives") - F.col("expected")) / F.sqrt("chance")).alias("z"),
        "residents", "expected_cases")
