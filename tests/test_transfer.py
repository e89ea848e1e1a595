"""Landing files byte for byte from a source folder (files made up for the test)."""

import os
import tempfile

from triplake.sources.transfer import land_files, land_new_files


def test_land_files_copies_bytes_and_reports_missing(spark):
    run = tempfile.mkdtemp(prefix="land-test-")
    remote, landing = os.path.join(run, "remote"), os.path.join(run, "landing")
    os.makedirs(remote)
    payload = os.urandom(300_000)
    with open(os.path.join(remote, "yellow_tripdata_2023-01.parquet"), "wb") as f:
        f.write(payload)
    rows = [("yellow", "2023-01", "yellow_tripdata_2023-01.parquet"),
            ("yellow", "2023-01", "yellow_tripdata_2023-01.parquet"),
            ("green", "2023-01", "green_tripdata_2023-01.parquet")]
    manifest = spark.createDataFrame(
        [(1, c, m, n, f"file://{remote}/{n}", f"{landing}/{n}", "ok") for c, m, n in rows]
        + [(2, None, None, None, None, None, "invalid_months")],
        "request_id bigint, taxi_color string, year_month string, file_name string, url string, "
        "landing_path string, status string")
    report = {r.file_name: r for r in land_files(manifest, tasks=2).collect()}
    assert set(report) == {"yellow_tripdata_2023-01.parquet", "green_tripdata_2023-01.parquet"}
    assert report["yellow_tripdata_2023-01.parquet"].status == "landed"
    assert report["yellow_tripdata_2023-01.parquet"].bytes == len(payload)
    assert report["green_tripdata_2023-01.parquet"].status == "not_found"
    with open(os.path.join(landing, "yellow_tripdata_2023-01.parquet"), "rb") as f:
        assert f.read() == payload
    assert sorted(os.listdir(landing)) == ["yellow_tripdata_2023-01.parquet"]


def test_only_changed_files_are_copied_again(spark):
    run = tempfile.mkdtemp(prefix="land-test-")
    source = os.path.join(run, "remote", "yellow_tripdata_2023-01.parquet")
    os.makedirs(source)

    def write(part, text, seconds):
        with open(os.path.join(source, part), "w") as f:
            f.write(text)
        os.utime(os.path.join(source, part), (seconds, seconds))

    write("part-0", "first", 1)
    write("part-1", "second", 1)
    write("_SUCCESS", "", 1)
    target = f"{run}/landing/yellow_tripdata_2023-01.parquet"
    manifest = spark.createDataFrame([("yellow", "2023-01", "yellow_tripdata_2023-01.parquet", f"file://{source}", target, "ok")],
                                     "taxi_color string, year_month string, file_name string, url string, landing_path string, status string")

    def land():
        rows = land_new_files(spark, manifest, f"{run}/ledger").collect()
        return {r.landing_path.removeprefix(target): (r.status, r.bytes) for r in rows}

    assert land() == {"/part-0": ("landed", 5), "/part-1": ("landed", 6)}
    before = os.stat(f"{target}/part-1").st_mtime_ns
    write("part-0", "new", 2)  # other content
    write("part-1", "second", 2)  # the same content, sent again
    assert land() == {"/part-0": ("landed", 3), "/part-1": ("unchanged", 6)}
    assert os.stat(f"{target}/part-1").st_mtime_ns == before
    assert land() == {"/part-0": ("unchanged", 3), "/part-1": ("unchanged", 6)}
    assert sorted(os.listdir(target)) == ["part-0", "part-1"]
