"""Tests for reading delivered files, writing outputs and scratch storage, using synthetic data."""

import os
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import read_csv_parts, in_any_order, collect_sorted_rows
from tests.made_up import BOM, DST_GAP_TIMESTAMP, write_zone_file, table
from zonelake import workspace
from zonelake.key_paths import path_to_key, path_of
from zonelake.sinks.csv import write_csv
from zonelake.sinks.restore import restore_deliveries
from zonelake.sinks.snapshots import NUM_SLOTS, SnapshotStore
from zonelake.sources.csv import read_csv
from zonelake.sources.files import read_deliveries


def test_read_deliveries_recurses_and_preserves_bytes(spark, tmp_path):
    root = tmp_path / "raw zone"
    os.utime(
        write_zone_file(root, "a/b=1/x +%41.CSV", f"{BOM}one\r", "", "two\rthree"),
        (0, 1_710_037_800),
    )
    write_zone_file(root, "delivered_at=2025-01-02/a/y.csv", "maçã", encoding="latin-1")
    write_zone_file(root, "a/delivered_at=2025-01-03/empty.csv")
    write_zone_file(root, "a/notes.txt", "not a delivery")

    assert collect_sorted_rows(read_deliveries(spark, str(root))) == in_any_order(
        [
            ("a/b=1/x +%41.CSV", DST_GAP_TIMESTAMP, 1, b"\xef\xbb\xbfone\r"),
            ("a/b=1/x +%41.CSV", DST_GAP_TIMESTAMP, 2, b""),
            ("a/b=1/x +%41.CSV", DST_GAP_TIMESTAMP, 3, b"two\rthree"),
            ("a/y.csv", datetime(2025, 1, 2), 1, b"ma\xe7\xe3"),
            ("a/empty.csv", datetime(2025, 1, 3), 1, b""),
        ]
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_line_numbers_are_preserved_across_file_splits(
    spark, configure, tmp_path, threshold
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "999",
            "spark.sql.autoBroadcastJoinThreshold": threshold,
        }
    )
    write_zone_file(tmp_path, "long.csv", *range(1, 2001))
    lines = read_deliveries(spark, str(tmp_path)).collect()
    assert sorted((line.line_no, int(line.content)) for line in lines) == [
        (line_no, line_no) for line_no in range(1, 2001)
    ]


def test_large_delivery_round_trips_through_multiple_part_files(spark):
    rows = [
        ("a/ç.csv", DST_GAP_TIMESTAMP, n, b"\xef\xbb\xbf%d\xff" % n)
        for n in range(1, 501)
    ]
    root = restore_deliveries(table(spark, "raw_lines", rows))
    assert len(list(Path(urlparse(root).path).rglob("part-*"))) > 1
    assert collect_sorted_rows(read_deliveries(spark, root)) == in_any_order(rows)


@pytest.mark.parametrize(
    "key",
    [
        "a/b.csv",
        "ç😀" * 300,
        "/a//../.",
        "12:30\n%41",
        "~~+a/~~-b",
        "delivered_at=1/_zonelake/x",
    ],
)
def test_key_path_round_trips_and_stays_under_root(key):
    segments = path_of(key).split("/")
    assert path_to_key(path_of(key)) == key
    assert all(
        0 < len(segment.encode()) <= 255 and ":" not in segment for segment in segments
    )
    assert not {".", ".."} & set(segments)


def test_write_csv_preserves_special_characters_and_overwrites(spark, tmp_path):
    values = [
        'x "y", z',
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        '\\"',
        " padded ",
        "#",
        "NA",
        "😀",
    ]
    values += ['\0"', '"\0']
    rows = [(value, None) for value in values] + [(None, None)]
    write_csv(spark.range(3), str(tmp_path))
    write_csv(table(spark, "a string, b string", rows), str(tmp_path))

    written_rows = [row for part in read_csv_parts(tmp_path) for row in part[1:]]
    assert sorted(written_rows) == sorted([value or "", ""] for value, _ in rows)
    reloaded_df = read_csv(
        spark, str(tmp_path), {"a": "string", "b": "string"}, multiline=True
    )
    assert collect_sorted_rows(reloaded_df) == in_any_order(rows)


def test_failed_publish_leaves_all_tables_unchanged(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.publish(
        {"a": spark.range(1), "b": spark.range(2)}, logs={"log": spark.range(3)}
    )
    failing_df = spark.range(1).filter(F.raise_error(F.lit("lost")).isNull())
    with pytest.raises(PySparkException):
        store.publish(
            {"a": spark.range(9)}, logs={"log": spark.range(9), "other": failing_df}
        )
    counts = [
        store.read("a").count(),
        store.read("b").count(),
        store.read_log("log").count(),
    ]
    assert counts == [1, 2, 3]


def test_incremental_snapshots_use_bounded_storage(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read("a")
    for _ in range(NUM_SLOTS + 2):
        store.publish({"a": store.read_like("a", spark.range(1)).union(spark.range(1))})
    assert store.read("a").count() == NUM_SLOTS + 2
    assert len(list(tmp_path.iterdir())) == NUM_SLOTS


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    unscoped_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope(spark):
        scoped_file = Path(
            urlparse(workspace.materialize(unscoped_df).inputFiles()[0]).path
        )
        assert scoped_file.is_relative_to(
            urlparse(workspace.get_shared_root(spark)).path
        )
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
