"""Loading delivered CSV extracts: exact values, and damaged records set aside."""

import datetime
import math
import random

from pyspark.sql import types as T

from riskframe.sources.csv import csv_records, load_extract

KINDS = T.StructType().add("id", "long").add("name", "string").add("at", "timestamp").add("size", "double")


def test_values_survive_and_damaged_records_are_set_aside(spark, scratch):
    # Records made up for this test; four of them are damaged on purpose.
    delivered = scratch + "/delivered.csv"
    with open(delivered, "w", encoding="utf-8", newline="") as file:
        file.write(
            'id,name,at,size\n'
            '1,"Plain",2024-01-02T03:04:05.678901Z,1.5\n'
            '2,"",,\n'
            '3,,2024-01-02T03:04:05Z,NaN\n'
            '4," two\nlines, a ""quote"" \\ and\r\nspaces ",,-0.0\n'
            '4," two\nlines, a ""quote"" \\ and\r\nspaces ",,-0.0\n'
            '5,"short"\n'
            '6,"long",,1,2\n'
            '7,"wrong",,n/a\n'
            'x,"wrong",,1\n')
    found = load_extract(spark, delivered, KINDS, scratch + "/loaded")
    assert found.rows.schema.names == KINDS.names and (found.loaded_count, found.quarantined_count) == (5, 4)
    rows = sorted(found.rows.collect(), key=lambda r: r.id)
    assert rows[0].at == datetime.datetime(2024, 1, 2, 3, 4, 5, 678901) and rows[0].size == 1.5
    assert (rows[1].name, rows[1].at, rows[1].size) == ("", None, None)
    assert rows[2].name is None and math.isnan(rows[2].size)
    assert rows[3] == rows[4] and rows[3].name == ' two\nlines, a "quote" \\ and\r\nspaces '
    records = {r.record.strip() for r in found.quarantined.collect()}
    assert records == {'5,"short"', '6,"long",,1,2', '7,"wrong",,n/a', 'x,"wrong",,1'}


def test_one_file_is_parsed_by_many_tasks(spark, scratch):
    """Records of one to thirty lines, and one longer than several tasks' pieces of the file."""
    rng = random.Random(4)
    rows = [(i, "\n".join(rng.choice(["", "plain", 'a "quoted" word', ","]) for _ in range(rng.choice([1, 1, 1, 2, 30]))), i / 4) for i in range(3000)]
    rows[1500] = (1500, "long line\n" * 2000, 375.0)
    delivered = scratch + "/delivered.csv"
    with open(delivered, "w", encoding="utf-8", newline="") as file:
        file.write("id,name,at,size\n")
        file.writelines('{},"{}",,{}\n'.format(i, name.replace('"', '""'), size) for i, name, size in rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        assert csv_records(spark, delivered).rdd.getNumPartitions() > 20
        found = load_extract(spark, delivered, KINDS, scratch + "/loaded")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found.quarantined_count == 0
    assert sorted((r.id, r.name, r.size) for r in found.rows.collect()) == rows


def test_extract_without_records(spark, scratch):
    with open(scratch + "/empty.csv", "w", encoding="utf-8") as file:
        file.write("id,name,at,size\n")
    found = load_extract(spark, scratch + "/empty.csv", KINDS, scratch + "/loaded")
    assert (found.rows.count(), found.loaded_count, found.quarantined_count) == (0, 0, 0)
