"""Plant times have no zone: results are the same in a session whose clocks change."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from linepulse.functions import timecalc as T


def test_hours_that_a_zone_skips_or_repeats(spark):
    first = [datetime(2024, 3, 10), datetime(2024, 11, 3)]
    times = [(day + timedelta(minutes=m, microseconds=7),) for day in first for m in range(0, 400, 10)]
    frame = spark.createDataFrame(times, "t timestamp_ntz")
    t, start = F.col("t"), T.ntz(datetime(2024, 3, 9, 1, 0, 30))

    def rows():
        return [tuple(r) for r in frame.select(t, T.nearest_hour(t), T.floor_hour(t), T.micros(t), T.minute_boundaries(start, t),
                                               T.second_boundaries(start, t)).collect()]

    epoch, hour = datetime(1970, 1, 1), timedelta(hours=1)
    want = [(at, datetime.min + (at + hour / 2 - datetime.min) // hour * hour, at.replace(minute=0, microsecond=0),
             (at - epoch) // timedelta(microseconds=1), (at - datetime(2024, 3, 9, 1)) // timedelta(minutes=1),
             (at - datetime(2024, 3, 9, 1, 0, 30)) // timedelta(seconds=1)) for at, in times]
    assert rows() == want
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
