"""Streaming jobs equal their batch counterparts, across batches and a restart from the checkpoint."""

import os
import tempfile
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linepulse.operators import counters as K
from linepulse.operators import warehouse as W
from linepulse.plans import reporting, streams
from linepulse.plans.config import REPORTING_PERIOD
from linepulse.sources.tables import load_plant_tables


def split_table(source: Path, order: str, parts: int, extra: pa.Table | None = None) -> list[pa.Table]:
    table = pq.read_table(source)
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    if extra is not None:
        chunks[-1] = pa.concat_tables([chunks[-1], extra.cast(chunks[-1].schema)])
    return chunks


def write_chunks(folder: Path, chunks: list[pa.Table], first: int = 0) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    for i, chunk in enumerate(chunks, start=first):
        pq.write_table(chunk, folder / f"part-{i:03d}.parquet")


def rows(df, order):
    return sorted(tuple(r) for r in df.select(*order).collect())


@pytest.fixture()
def scratch():
    return Path(tempfile.mkdtemp(prefix="linepulse-stream-test-"))


def test_warehouse_stream_equals_batch_after_restart(spark, data_root, scratch):
    location = data_root / "sf0.001"
    prints = pq.read_table(location / "print_log.parquet")
    replay = prints.slice(0, 3)  # replays of early prints arriving in the last batch
    chunks = split_table(location / "print_log.parquet", "logged_at", 4, extra=replay)
    incoming, root = scratch / "incoming", str(scratch / "job")
    write_chunks(incoming, chunks[:2])
    streams.streaming_warehouse_hourly(spark, str(location), root=root, source=str(incoming), max_files_per_trigger=1)
    write_chunks(incoming, chunks[2:], first=2)
    got = streams.streaming_warehouse_hourly(spark, str(location), root=root, source=str(incoming),
                                             max_files_per_trigger=1)
    want = W.warehouse_hourly(load_plant_tables(spark, str(location)).print_log)
    cols = ["line", "hour_end", "warehouse", "prints"]
    assert rows(got, cols) == rows(want, cols)


def test_counter_upsert_equals_kept_rows_after_restart(spark, data_root, scratch):
    location = data_root / "odd"
    chunks = split_table(location / "hourly_counters.parquet", "t_stamp", 3)
    incoming, root = scratch / "incoming", str(scratch / "job")
    write_chunks(incoming, chunks[:1])
    streams.streaming_counter_upsert(spark, str(location), root=root, source=str(incoming), max_files_per_trigger=1)
    write_chunks(incoming, chunks[1:], first=1)
    got = streams.streaming_counter_upsert(spark, str(location), root=root, source=str(incoming),
                                           max_files_per_trigger=1)
    cols = ["line", "hour_end", "hour", "t_stamp", "cnt", "time_stp", "time_setup", "time_break", "n_rows"]
    want = K.kept_counters(load_plant_tables(spark, str(location)).hourly_counters,
                           ["hour", "cnt", "time_stp", "time_setup", "time_break"])
    assert rows(got, cols) == rows(want, cols)


def test_missing_hour_alerts_equal_batch_for_closed_windows(spark, data_root, scratch):
    location = data_root / "sf0.001"
    chunks = split_table(location / "hourly_counters.parquet", "t_stamp", 3)
    incoming, root = scratch / "incoming", str(scratch / "job")
    write_chunks(incoming, chunks[:2])
    streams.streaming_missing_hour_alerts(spark, str(location), root=root, source=str(incoming),
                                          max_files_per_trigger=1)
    write_chunks(incoming, chunks[2:], first=2)
    got = streams.streaming_missing_hour_alerts(spark, str(location), root=root, source=str(incoming),
                                                max_files_per_trigger=1)
    assert got.groupBy("line", "hour_end").count().where("count > 1").count() == 0
    t = load_plant_tables(spark, str(location))
    latest = K.snap_to_hour(t.hourly_counters).agg(F.max("hour_end")).first()[0]
    windows = reporting.shift_windows(spark, str(location)).where(
        F.col("last_hour_end") <= F.lit(latest - timedelta(hours=2)))
    want = K.missing_hours(t.hourly_counters, t.shift_calendar, REPORTING_PERIOD).join(
        windows.select("line", "shift_date", "shift"), ["line", "shift_date", "shift"], "left_semi")
    cols = ["line", "hour_end", "shift_date", "shift"]
    assert rows(got, cols) == rows(want, cols)


def test_incremental_shift_reports_equal_batch_for_closed_windows(spark, data_root, scratch):
    location = data_root / "sf0.001"
    chunks = split_table(location / "hourly_counters.parquet", "t_stamp", 2)
    incoming, root = scratch / "incoming", str(scratch / "job")
    job = dict(root=root, source=str(incoming), max_files_per_trigger=1)
    write_chunks(incoming, chunks[:1])
    streams.incremental_shift_reports(spark, str(location), **job)
    write_chunks(incoming, chunks[1:], first=1)
    got = streams.incremental_shift_reports(spark, str(location), **job)
    t = load_plant_tables(spark, str(location))
    latest = K.snap_to_hour(t.hourly_counters).agg(F.max("hour_end")).first()[0]
    closed = reporting.shift_windows(spark, str(location)).where(
        F.col("window_end") <= F.lit(latest - timedelta(hours=72))).select("line", "shift_date", "shift")
    want = reporting.shift_reports_of(t, REPORTING_PERIOD).join(closed, ["line", "shift_date", "shift"], "left_semi")
    cols = ["line", "shift_date", "shift", "hours", "scheduled", "warehouse", "running", "off", "log_entries",
            "document"]
    assert got.count() > 0
    assert rows(got, cols) == rows(want, cols)


@pytest.fixture()
def late_folder(data_root, scratch):
    """The small tables with two of them stored as folders whose part files arrive latest first."""
    location = scratch / "tables"
    location.mkdir()
    for table in (data_root / "sf0.001").iterdir():
        if table.name not in ("print_log.parquet", "hourly_counters.parquet"):
            (location / table.name).symlink_to(table)
    for name, order in (("print_log", "man_t_stamp"), ("hourly_counters", "t_stamp")):
        chunks = split_table(data_root / "sf0.001" / f"{name}.parquet", order, 3)
        for i, chunk in enumerate(reversed(chunks)):
            write_chunks(location / f"{name}.parquet", [chunk], first=i)
            os.utime(location / f"{name}.parquet" / f"part-{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))
    return str(location)


def test_folder_tables_arriving_latest_first_equal_batch(spark, late_folder):
    tables = load_plant_tables(spark, late_folder)
    got = streams.streaming_warehouse_hourly(spark, late_folder, max_files_per_trigger=1)
    assert rows(got, got.columns) == rows(W.warehouse_hourly(tables.print_log), got.columns)
    got = streams.streaming_counter_upsert(spark, late_folder, max_files_per_trigger=1)
    want = K.kept_counters(tables.hourly_counters, ["hour", "cnt", "time_stp", "time_setup", "time_break"])
    assert rows(got, got.columns) == rows(want, got.columns)
    got = streams.streaming_missing_hour_alerts(spark, late_folder, max_files_per_trigger=1)
    latest = K.snap_to_hour(tables.hourly_counters).agg(F.max("hour_end")).first()[0]
    closed = reporting.shift_windows(spark, late_folder).where(F.col("last_hour_end") <= F.lit(latest - timedelta(hours=2)))
    want = K.missing_hours(tables.hourly_counters, tables.shift_calendar, REPORTING_PERIOD).join(
        closed.select("line", "shift_date", "shift"), ["line", "shift_date", "shift"], "left_semi")
    assert rows(got, got.columns) == rows(want, got.columns)


def test_line_that_first_appears_late_is_reported(spark, data_root, scratch):
    location = data_root / "sf0.001"
    counters = pq.read_table(location / "hourly_counters.parquet")
    late = pc.equal(counters["line"], counters["line"][0])
    incoming, job = scratch / "incoming", dict(root=str(scratch / "job"), max_files_per_trigger=1)
    for i, chunk in enumerate((counters.filter(pc.invert(late)), counters.filter(late))):
        write_chunks(incoming, [chunk], first=i)
        got = streams.incremental_shift_reports(spark, str(location), source=str(incoming), **job)
    want = reporting.shift_reports_of(load_plant_tables(spark, str(location)), REPORTING_PERIOD)
    latest = K.snap_to_hour(load_plant_tables(spark, str(location)).hourly_counters).agg(F.max("hour_end")).first()[0]
    closed = reporting.shift_windows(spark, str(location)).where(F.col("window_end") <= F.lit(latest - timedelta(hours=72)))
    want = want.join(closed, ["line", "shift_date", "shift"], "left_semi")
    assert rows(got, ["line", "shift_date", "shift", "hours", "running"]) == rows(
        want, ["line", "shift_date", "shift", "hours", "running"])
