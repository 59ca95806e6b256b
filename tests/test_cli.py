import pytest

from opsmetrics.__main__ import resolve, run
from opsmetrics.plans import trips
from opsmetrics.runtime import work_dir
from tests.oracle import assert_same_rows


def test_run_writes_a_job_result(spark, data_root):
    data = f"{data_root}/sf0.01"
    out = f"{work_dir(spark, 'cli')}/peak"
    written = run(spark, "plans.trips.peak_pickup_hours", data, out)
    assert assert_same_rows(written, trips.PEAK_PICKUP_HOURS_SQL, data) > 0


def test_resolve_rejects_unknown_jobs():
    with pytest.raises(ValueError):
        resolve("plans.trips.no_such_job")
    with pytest.raises(ValueError):
        resolve("peak_pickup_hours")
