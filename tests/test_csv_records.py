"""Records of real CSV files: true line numbers, whatever the ranges in which Spark reads the files."""

from __future__ import annotations

import os
import tempfile

import pytest

from tripmart.schemas import TRIP_FILE_COLUMNS
from tripmart.sources import csv_text
from tripmart.sources.csv_records import read_csv_records
from tripmart.sources.csv_text import lines_by_table

HEADER = ",".join(TRIP_FILE_COLUMNS)
GOOD = "2,2023-01-26 22:46:43,2023-01-26 23:08:14,1.0,3.22,1.0,N,176,70,1,21.8,1.0,0.5,6.48,0.0,1.0,33.28,2.5,0.0"


def _with(**fields: str) -> str:
    values = dict(zip(TRIP_FILE_COLUMNS, GOOD.split(",")))
    return ",".join({**values, **fields}.values())


def _folder(files: dict[str, bytes]) -> str:
    folder = tempfile.mkdtemp(prefix="csv-records-")
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as out:
            out.write(data)
    return folder


@pytest.fixture(params=[64, 1 << 20])
def range_bytes(spark, request):
    """Small ranges cut the files in the middle of records."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield request.param
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_rejected_records_have_their_line_and_text(spark, store, range_bytes):
    long_flag = _with(store_and_fwd_flag='"a ""b"",\r\n\nc"', extra="abc")  # one record on three lines
    lines = [HEADER, GOOD, "", _with(fare_amount='"1,5"'), long_flag, _with(store_and_fwd_flag='"x\ny"'), _with(mta_tax="-"), "2,bad", GOOD]
    folder = _folder({
        "one trip+file.csv": "\n".join(lines).encode(),
        "crlf.csv": ("\r\n".join([HEADER, _with(tip_amount="x"), GOOD]) + "\r\n").encode(),
        "header.csv": HEADER.encode() + b"\n",
    })
    tables = store.replace_by_table(*lines_by_table(csv_text.read_trip_csv_lines(spark, folder)))
    got = {(r.csv_file, r.line_no): (r.line_text, r.failing_fields) for r in csv_text.reject_report(tables["quarantined_lines"]).collect()}
    assert got == {
        ("one trip+file.csv", 4): (lines[3], ["fare_amount"]),
        ("one trip+file.csv", 5): (long_flag, ["extra"]),
        ("one trip+file.csv", 10): (lines[6], ["mta_tax"]),
        ("one trip+file.csv", 11): ("2,bad", ["tpep_pickup_datetime"]),
        ("crlf.csv", 2): (_with(tip_amount="x"), ["tip_amount"]),
    }
    loaded = tables["stg_yellow_tripdata"].collect()
    assert sorted(r.store_and_fwd_flag for r in loaded) == ["N", "N", "N", "x\ny"]
    assert len({r.line_id for r in loaded}) == 4


def test_an_unclosed_quote_spoils_one_record(spark, range_bytes):
    folder = _folder({"f.csv": b'a,b\n"x\ny",1\nc,"open\nd,2\n\ne,3\n'})
    rows = read_csv_records(spark, folder).orderBy("line_no").collect()
    assert [(r.line_no, r.line_text) for r in rows] == [(1, "a,b"), (2, '"x\ny",1'), (4, 'c,"open'), (5, "d,2"), (7, "e,3")]


def test_no_rejected_lines_give_an_empty_table(spark, store):
    folder = _folder({"f.csv": f"{HEADER}\n{GOOD}\n".encode()})
    tables = store.replace_by_table(*lines_by_table(csv_text.read_trip_csv_lines(spark, folder)))
    assert tables["stg_yellow_tripdata"].count() == 1
    assert tables["quarantined_lines"].count() == 0
