"""Raw files: only those that uploads name are opened, and every line is read as what it is."""

from __future__ import annotations

import datetime as dt
import os

from obsledger.sources import raw_files

UPLOADS = "upload_id string, path string, seq_key string, file_name string"
# Lines made up for the tests: good, damaged and odd ones.
GOOD = '{"time":"2026-03-02T10:00:00.5","sip":"10.0.0.1","dip":"10.0.0.2","port":443,"ok":true}'
LINES = [GOOD, "", GOOD + "x", '{"time":"2026-03-02T10:00:01","sip":"a","dip":"b","port":"443","ok":1,"rtt_ms":2}', "time,sip,dip,rtt_ms",
         "2026-03-02T10:00:02Z,a,b,1.5", "2026-03-02T10:00:02,a,b,x", "2026-03-02T10:00:02,a,b", '{"time":5,"sip":"a","dip":"b"}', "[1]",
         '{"time":"10:00","sip":"a","dip":"b"}', '{"time":"2026-03-02","dip":"b"}', "{", GOOD]


def when(second, micros=0):
    return dt.datetime(2026, 3, 2, 10, 0, second, micros)


MEASURED = [(1, when(0, 500_000), "10.0.0.1", "10.0.0.2", 443, True, None), (4, when(1), "a", "b", None, None, 2.0),
            (6, when(2), "a", "b", None, None, 1.5), (14, when(0, 500_000), "10.0.0.1", "10.0.0.2", 443, True, None)]


def put(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def container(spark, path, entries):
    """A container of one file. Spark writes it as the only part of a folder."""
    rows = [(key, bytearray(data)) for key, data in entries.items()]
    spark.sparkContext.parallelize(rows, 1).saveAsSequenceFile(path + ".parts")
    os.rename(path + ".parts/part-00000", path)


def test_measurements_of_named_files(spark, scratch_dir):
    root = f"{scratch_dir}/raw files"
    data = "\n".join(LINES).encode()
    put(f"{root}/day [1]/a.csv", data)
    put(f"{root}/day [1]/unnamed.csv", data)
    container(spark, f"{root}/c,1.seq", {"x": data, "y": b"\xff\xfe\n" + GOOD.encode(), "unnamed": data, "empty": b""})
    rows = [("file", f"{root}/day [1]/a.csv", None, "a.csv"), ("again", f"{root}/day [1]/a.csv", None, "a.csv"),
            ("other name", f"{root}/day [1]/a.csv", None, "b.csv"), ("entry", f"{root}/c,1.seq", "x", None),
            ("garbage", f"{root}/c,1.seq", "y", None), ("empty", f"{root}/c,1.seq", "empty", None), ("no entry", f"{root}/c,1.seq", "z", None),
            ("no file", f"{root}/day [1]/b.csv", None, "b.csv"), ("no folder", f"{root}/day 2/b.csv", None, "b.csv")]
    found, missing = raw_files.extract_measurements(spark.createDataFrame(rows, UPLOADS), f"{scratch_dir}/out")
    got = {}
    for upload_id, *rest in sorted(map(tuple, found.collect())):
        got.setdefault(upload_id, []).append(tuple(rest))
    assert got == {"file": MEASURED, "again": MEASURED, "entry": MEASURED, "garbage": [(2, *MEASURED[0][1:])]}
    assert {r.upload_id for r in missing.collect()} == {"other name", "no entry", "no file", "no folder"}


def test_only_named_files_are_opened(spark, scratch_dir):
    """A file that can't be read doesn't matter while no upload names it."""
    put(f"{scratch_dir}/in/a.csv", GOOD.encode())
    put(f"{scratch_dir}/in/broken.seq", b"not a container")
    uploads = spark.createDataFrame([("a", f"{scratch_dir}/in/a.csv", None, "a.csv")], UPLOADS)
    found, missing = raw_files.extract_measurements(uploads, f"{scratch_dir}/out")
    assert found.count() == 1 and missing.count() == 0


def test_no_uploads(spark, scratch_dir):
    found, missing = raw_files.extract_measurements(spark.createDataFrame([], UPLOADS), f"{scratch_dir}/out")
    assert found.count() == missing.count() == 0


def test_small_containers_share_tasks(spark, scratch_dir, monkeypatch):
    """Many small containers, compressed ones and large ones are read alike, the small ones by few tasks."""
    monkeypatch.setattr(raw_files, "LARGE", 5000)
    rows = []
    for n in range(24):
        container(spark, f"{scratch_dir}/in/{n}.seq", {f"{n} " * 60: f"2026-03-02T10:00:00,a,b,{n}".encode()})
        rows.append((str(n), f"{scratch_dir}/in/{n}.seq", f"{n} " * 60, None))
    packed = spark.sparkContext.parallelize([("k", bytearray(b"2026-03-02T10:00:00,a,b,24"))], 1)
    packed.saveAsSequenceFile(f"{scratch_dir}/packed", "org.apache.hadoop.io.compress.DefaultCodec")
    large = (b" " * 99 + b"\n") * (raw_files.LARGE // 100) + b"2026-03-02T10:00:00,a,b,25"
    container(spark, f"{scratch_dir}/large/a.seq", {"k": large, "l": b""})
    name = next(n for n in os.listdir(f"{scratch_dir}/packed") if n.startswith("part-"))
    rows += [("24", f"{scratch_dir}/packed/{name}", "k", None), ("25", f"{scratch_dir}/large/a.seq", "k", None)]
    uploads = spark.createDataFrame(rows, UPLOADS)
    assert raw_files.open_named(spark, raw_files.locate(uploads).filter("upload_id < 24"))[0].rdd.getNumPartitions() < 24
    found, missing = raw_files.extract_measurements(uploads, f"{scratch_dir}/out")
    assert {r.upload_id: r.rtt_ms for r in found.collect()} == {str(n): n for n in range(26)} and missing.isEmpty()
