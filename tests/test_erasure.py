"""Erased respondents leave storage, stay out of later deliveries, and take nobody with them."""

import datetime
import os

import pyarrow.parquet as pq
import pytest

from riskframe.streaming import erasure, upserts
from tests.rows import T0, survey_frame


def stored_ids(root):
    """Every response_id in any data file below ``root``, whether readers get it or not."""
    files = [os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")]
    return {i for file in files for i in pq.ParquetFile(file).read(["response_id"])["response_id"].to_pylist()}


def asked(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "response_id bigint")


@pytest.fixture()
def store(spark, scratch):
    log, listed = upserts.respondent_log(f"{scratch}/table"), f"{scratch}/withdrawn"
    log.write(survey_frame(spark, [dict(response_id=1), dict(response_id=1), dict(response_id=2, BMI=None)]), 0)
    log.write(survey_frame(spark, [dict(response_id=i) for i in (None, 3, 3, 4, 1)]), 1)
    return log, listed


def erased(spark, log, listed):
    return tuple(erasure.erase_withdrawn(spark, {"lines": log}, listed).first())


def test_only_requested_respondents_leave_and_leave_for_good(spark, store):
    log, listed = store
    rest = log.read(spark).where("response_id is null or response_id not in (1, 4)")
    rest = spark.createDataFrame(rest.collect(), rest.schema)
    assert erased(spark, log, listed) == ("lines", 8, 0, 0, 8, [])
    erasure.withdraw(asked(spark, 1, 1, 4, 99, None), listed)
    assert erased(spark, log, listed) == ("lines", 8, 4, 2, 4, [])
    assert log.read(spark).exceptAll(rest).isEmpty() and rest.exceptAll(log.read(spark)).isEmpty()
    assert stored_ids(log.path) == {None, 2, 3}

    erasure.withdraw(asked(spark, 1, 4), listed)
    assert sorted(i for i, in erasure.withdrawn_ids(spark, listed).collect()) == [1, 4, 99]
    assert erased(spark, log, listed) == ("lines", 4, 0, 0, 4, [])

    late = survey_frame(spark, [dict(response_id=i, loaded_ts=T0 + datetime.timedelta(days=9)) for i in (1, 5, 99, None)])
    log.write(erasure.without_withdrawn(late, listed), 2)
    assert stored_ids(log.path) == {None, 2, 3, 5}


@pytest.mark.parametrize("step", ["pointers.switch_to", "BatchLog.remove_superseded"])
def test_a_stopped_run_is_completed_by_the_next(spark, store, monkeypatch, step):
    log, listed = store
    erasure.withdraw(asked(spark, 1), listed)

    def stopped(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(f"riskframe.streaming.batch_log.{step}", stopped)
        with pytest.raises(OSError):
            erased(spark, log, listed)
    assert erased(spark, log, listed)[4:] == (5, [])
    assert stored_ids(log.path) == {None, 2, 3, 4}


def test_folders_of_earlier_runs_are_named_and_kept(spark, store):
    log, listed = store
    erasure.withdraw(asked(spark, 1), listed)
    later_run = upserts.respondent_log(log.path)
    older = erased(spark, later_run, listed)[5]
    assert sorted(map(os.path.basename, older)) == ["batch_id=0", "batch_id=1"] and all(map(os.path.isdir, older))
    assert later_run.read(spark).where("response_id = 1").isEmpty()


def test_merged_deliveries_leave_erased_respondents_out(spark, scratch, small_dir):
    first = upserts.survey_load_merge(spark, small_dir).agg({"response_id": "min"}).first()[0]
    erasure.withdraw(asked(spark, first), f"{scratch}/withdrawn")
    merge = upserts.merge_survey_lines(spark, small_dir, f"{scratch}/table", f"{scratch}/state", withdrawn=f"{scratch}/withdrawn")
    upserts.run_until_caught_up(merge)
    table = upserts.respondent_table(spark, f"{scratch}/table")
    assert table.where(table.response_id == first).isEmpty() and not table.isEmpty()
