"""Sources round-trip: JSON-lines logs and headed CSV with missing tokens."""

from __future__ import annotations

import datetime as dt

import pytest

from churnwise.operators.lineage import manifest_files
from churnwise.sources import csv_io, json_io
from churnwise.sources.schemas import DATA_VERSIONS, STAGE_RUNS
from pyspark.sql import types as T


def test_run_log_json_round_trip(spark, scratch):
    rows = [
        (1, "j", "r1", dt.datetime(2025, 1, 1, 1), "ingest", 1.5, "success", {"rows": "10"}),
        (2, "j", "r1", dt.datetime(2025, 1, 1, 2), "validate", None, "failed", {}),
    ]
    log = spark.createDataFrame(rows, STAGE_RUNS)
    json_io.write_json_lines(log, f"{scratch}/log")
    back = sorted(json_io.read_run_log(spark, f"{scratch}/log").collect())
    assert back == sorted(log.collect())


def test_manifest_files_keep_list_order(spark, scratch):
    files = [("customers", "a", 1), ("transactions", "b", 2), ("tickets", "c", None)]
    versions = spark.createDataFrame([(1, "j", "v1", dt.datetime(2025, 1, 1), None, files)], DATA_VERSIONS)
    json_io.write_json_lines(versions, f"{scratch}/m")
    flat = manifest_files(json_io.read_manifest(spark, f"{scratch}/m")).orderBy("file_position").collect()
    assert [(r.file_position, r.type, r.size) for r in flat] == [(0, "customers", 1), (1, "transactions", 2), (2, "tickets", None)]


def test_records_of_a_json_document(spark, scratch):
    with open(f"{scratch}/one.json", "w") as fh:
        fh.write("""{
          "written": "2025-01-02",
          "versions": [
            {"version_seq": 1, "job_name": "j", "version_id": "v1", "files": [{"type": "customers", "path": "a", "size": 1}]},
            {"version_seq": 2, "job_name": "j", "version_id": "v2", "files": []}
          ]
        }""")
    with open(f"{scratch}/two.json", "w") as fh:
        fh.write('{\n"other": 1}')
    got = json_io.read_json_document(spark, f"{scratch}/*.json", DATA_VERSIONS, "versions")
    assert got.schema.fieldNames() == DATA_VERSIONS.fieldNames()
    assert sorted((r.version_id, len(r.files)) for r in got.collect()) == [("v1", 1), ("v2", 0)]


def test_csv_missing_tokens_and_spaces(spark, scratch):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])
    path = f"{scratch}/in.csv"
    with open(path, "w") as fh:
        fh.write('name,n\n" padded ",1\nx,NA\ny,\nz,NaN\n')
    got = [tuple(r) for r in csv_io.read_csv(spark, path, schema).collect()]
    assert got == [(" padded ", 1), ("x", None), ("y", None), ("z", None)]
    with open(f"{scratch}/bad.csv", "w") as fh:
        fh.write("name,n\nx,seven\n")
    with pytest.raises(Exception):
        csv_io.read_csv(spark, f"{scratch}/bad.csv", schema).collect()


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_columns_are_found_by_header(spark, scratch, multi_line):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    with open(f"{scratch}/swapped.csv", "w") as fh:
        fh.write("b,other,a\nx,9,1\ny,9,2\n")
    read = lambda columns: csv_io.read_csv(spark, f"{scratch}/swapped.csv", columns, multi_line=multi_line)
    assert sorted(tuple(r) for r in read(schema).collect()) == [(1, "x"), (2, "y")]
    assert read(schema).select("a").count() == 2
    with pytest.raises(Exception):
        read(T.StructType([T.StructField("absent", T.StringType())])).collect()


def test_csv_files_with_different_headers_fail(spark, scratch):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    for name, header in (("1.csv", "a,b"), ("2.csv", "b,a")):
        with open(f"{scratch}/{name}", "w") as fh:
            fh.write(f"{header}\nx,y\n")
    with pytest.raises(Exception):
        csv_io.read_csv(spark, scratch, schema).collect()
