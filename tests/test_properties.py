"""Generated runs: the exact rule credits each closed run its whole length, never more than an hour."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linepulse.operators import minutes as M
from linepulse.operators.intervals import expand_to_hours

START = datetime(2024, 1, 1)
runs_strategy = st.lists(
    st.tuples(st.integers(0, 72 * 3600 * 1000), st.integers(0, 50 * 3600 * 1000), st.booleans()),
    min_size=1, max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(runs_strategy)
def test_exact_minutes_sum_to_run_length(spark, runs):
    rows = []
    for i, (start_ms, length_ms, on_hour) in enumerate(runs):
        start = START + timedelta(milliseconds=start_ms)
        if on_hour:
            start = start.replace(minute=0, second=0, microsecond=0)
        rows.append((i, "1", start, start + timedelta(milliseconds=length_ms), 0, 0))
    df = spark.createDataFrame(rows, "job long, line string, start_time timestamp_ntz, finish_time timestamp_ntz, "
                                     "setup_time int, active_time long")
    hours = M.with_time_micros(expand_to_hours(df), datetime(2030, 1, 1))
    credited = hours.groupBy("job").agg(F.sum(M.running_micros_exact()).alias("us"),
                                        F.max(M.running_micros_exact()).alias("most"))
    got = {r.job: (r.us, r.most) for r in credited.collect()}
    for i, (start_ms, length_ms, _) in enumerate(runs):
        us, most = got[i]
        start, finish = rows[i][2], rows[i][3]
        assert us == (finish - start) // timedelta(microseconds=1)
        assert most <= 3600 * 1_000_000
