"""A compacted table gives readers the same rows, whatever is written again or stops."""

import datetime

import pytest

from riskframe.operators.latest import latest_response
from riskframe.plans import sql
from riskframe.streaming import upserts
from tests.frames import differences, duck_connection, normalise, spark_rows
from tests.rows import T0, survey_frame


def table(spark, log):
    frame = latest_response(log.read(spark))
    return normalise(spark_rows(frame, frame.columns))


def batches(spark):
    later = T0 + datetime.timedelta(days=1)
    return [
        survey_frame(spark, [dict(response_id=1, BMI=20.0), dict(response_id=2, BMI=21.0), dict(response_id=2, BMI=21.0)]),
        survey_frame(spark, [dict(response_id=2, BMI=25.0, loaded_ts=later), dict(response_id=3, BMI=None)]),
        survey_frame(spark, [dict(response_id=4)]),
    ]


def test_merging_again_and_compacting_twice_change_nothing(spark, scratch):
    log, (first, second, third) = upserts.respondent_log(scratch), batches(spark)
    log.compact(spark, latest_response)  # nothing stored yet
    assert log.read(spark).count() == 0
    log.write(first, 0)
    log.write(second, 1)
    before = table(spark, log)
    assert log.read(spark).count() == 5 and len(before) == 3
    for _ in range(2):
        log.compact(spark, latest_response)
        assert table(spark, log) == before and log.read(spark).count() == 3
    log.write(first, 0)
    assert table(spark, log) == before
    log.write(third, 2)
    assert len(table(spark, log)) == 4
    log.compact(spark, latest_response)
    assert log.read(spark).count() == 4


def test_a_stop_during_compaction_loses_and_repeats_nothing(spark, scratch, monkeypatch):
    log, (first, second, _) = upserts.respondent_log(scratch), batches(spark)
    log.write(first, 0)
    log.compact(spark, latest_response)
    log.write(second, 1)
    before, stored = table(spark, log), log.read(spark).count()

    def stopped(*_):
        raise OSError("stopped before the new base became current")

    with monkeypatch.context() as patched:
        patched.setattr("riskframe.streaming.batch_log.pointers.switch_to", stopped)
        with pytest.raises(OSError):
            log.compact(spark, latest_response)
    assert table(spark, log) == before and log.read(spark).count() == stored
    log.compact(spark, latest_response)
    assert table(spark, log) == before and log.read(spark).count() == len(before)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_quarters_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    diff = differences(upserts.quarterly_compaction(spark, data_dir), duck_connection(data_dir), sql.QUARTERLY_COMPACTION)
    assert not diff, "\n".join(diff)


def test_respondents_are_counted_without_their_answers(spark, small_dir, monkeypatch):
    widths = []

    def watched(rows):
        widths.append(len(rows.columns))
        return latest_response(rows)

    monkeypatch.setattr(upserts, "latest_response", watched)
    quarters = upserts.quarterly_compaction(spark, small_dir).count()
    assert quarters > 1 and widths.count(2) == quarters
