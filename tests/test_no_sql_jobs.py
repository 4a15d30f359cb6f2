"""Jobs without a reference statement, checked against plain Python or by their laws."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from tidewater.plans import rides, sensors

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def test_late_message_report_matches_replay(spark, odd_dir):
    table = pq.read_table(f"{odd_dir}/ride_messages.parquet", columns=["message_id", "publish_time"])
    times = [int((t.as_py() - EPOCH).total_seconds() * 1_000_000) if t.as_py().tzinfo
             else int((t.as_py().replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds() * 1_000_000)
             for t in table.column("publish_time")]
    expected, seen = set(), None
    for i, us in enumerate(times):
        window_end = (us // 60_000_000 + 1) * 60_000_000
        if seen is not None and seen >= window_end:
            expected.add(i)
        seen = us if seen is None else max(seen, us)
    got = {r.row_index for r in rides.taxi_late_message_report(spark, odd_dir, block_rows=1000).collect()}
    assert got == expected and got


def test_outputs_written_to_their_own_folders(spark, sf001, scratch):
    routed, rejected = sensors.factory_partitions(spark, sf001, 4)
    out = f"{tempfile.mkdtemp(dir=scratch)}/by_factory"
    sensors.write_partitions(routed, out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("output_index="))
    assert folders == [f"output_index={i}" for i in range(4)]
    back = spark.read.parquet(out)
    assert back.count() == routed.count() == sensors.sensor_line_parse(spark, sf001).count() - rejected.count()

    split = rides.ride_train_test_split(spark, sf001)
    out = f"{tempfile.mkdtemp(dir=scratch)}/split"
    rides.write_train_test(split, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("split=")) == ["split=test", "split=train"]
    train = spark.read.parquet(f"{out}/split=train")
    test = spark.read.parquet(f"{out}/split=test")
    assert train.join(test, "ride_id").count() == 0
    assert train.count() + test.count() == split.count()

    tagged = sensors.sensor_tagged_outputs(spark, sf001)
    out = f"{tempfile.mkdtemp(dir=scratch)}/tags"
    sensors.write_tagged(tagged, out)
    assert {d for d in os.listdir(out) if d.startswith("tag=")} <= {"tag=main", "tag=low", "tag=negative", "tag=nan"}
    assert spark.read.parquet(f"{out}/tag=main").count() == sensors.sensor_line_parse(spark, sf001).count()
