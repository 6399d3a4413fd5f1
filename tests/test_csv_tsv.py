"""Delivered-CSV loads against a plain-Python parse, and lossless TSV staging."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionworks.session import run_folder
from sessionworks.sources.tables import NAME_GENDER_LINES, read_table
from sessionworks.sources.tsv import export_tsv, read_tsv
from sessionworks.warehouse.copy import copy_tables
from sessionworks.warehouse.csv_loads import bulk_load_csv, csv_to_table, dedup_by_key, load_csv_file
from sessionworks.warehouse.tables import create_table
from tests.warehouse_helpers import fresh_namespace, multiset


def python_parse(lines):
    """Plain-Python parse of ``(file_name, line_no, line)`` rows, one file at a time."""
    files: dict[str, list] = {}
    for f, n, line in lines:
        files.setdefault(f, []).append((n, line))
    parsed, rejected = {}, {}
    for f, rows in files.items():
        out = []
        for n, line in sorted(rows):
            text = line[:-1] if line.endswith("\r") else line
            if n == 0 or text == "":
                continue
            fields = next(csv.reader([text], quotechar='"', doublequote=True))
            if len(fields) != 2:
                rejected.setdefault(f, n)
                continue
            out.append((f, n, *[v if v != "" else None for v in fields]))
        parsed[f] = out
    return parsed, rejected


# Made up for the test: CRLF lines, quoted commas, an apostrophe, Hangul,
# an empty gender, an empty line, and a second file with a malformed line.
MADE_UP = [
    ("a.csv", 0, "name,gender\r"),
    ("a.csv", 1, "Ada,F\r"),
    ("a.csv", 2, "\r"),
    ("a.csv", 3, "O'Neil,M\r"),
    ("a.csv", 4, '"Lee, Jr",M\r'),
    ("a.csv", 5, "김민준,M\r"),
    ("a.csv", 6, "Sam,\r"),
    ("a.csv", 7, ""),
    ("b.csv", 0, "name,gender"),
    ("b.csv", 1, "Ada,M"),
    ("b.csv", 2, "Bad"),
    ("b.csv", 3, "x,y,z"),
    ("b.csv", 4, ""),
]


def test_single_file_load_and_failure(spark):
    ns = fresh_namespace(spark)
    lines = spark.createDataFrame(MADE_UP, NAME_GENDER_LINES)
    table = f"{ns}.name_gender"
    loaded = load_csv_file(lines, "a.csv", table)
    assert multiset(loaded) == sorted(
        [("Ada", "F"), ("O'Neil", "M"), ("Lee, Jr", "M"), ("김민준", "M"), ("Sam", None)], key=repr
    )
    with pytest.raises(Exception):
        load_csv_file(lines, "b.csv", table)
    assert multiset(spark.table(table)) == multiset(loaded)
    assert multiset(load_csv_file(lines, "a.csv", table)) == multiset(loaded)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bulk_load_and_dedup_match_python(spark, data_root, folder):
    lines = read_table(spark, f"{data_root}/{folder}", "name_gender_lines")
    parsed, rejected = python_parse([tuple(r) for r in lines.collect()])
    ns = fresh_namespace(spark)
    load = bulk_load_csv(lines, f"{ns}.lines", f"{ns}.rejected")
    want = sorted((r for f, rows in parsed.items() if f not in rejected for r in rows), key=repr)
    assert multiset(load.loaded) == want
    assert dict(multiset(load.rejected)) == rejected
    assert rejected, "the delivered files hold malformed ones"
    latest: dict = {}
    for f, n, name, gender in want:
        if name not in latest or (f, n) > latest[name][0]:
            latest[name] = ((f, n), gender)
    deduped = dedup_by_key(load.loaded, ["name"], ["file_name", "line_no"], f"{ns}.name_gender", ["name", "gender"])
    assert multiset(deduped) == sorted(((k, v[1]) for k, v in latest.items()), key=repr)


def test_bulk_load_on_made_up_lines(spark):
    lines = spark.createDataFrame(MADE_UP, NAME_GENDER_LINES)
    ns = fresh_namespace(spark)
    load = bulk_load_csv(lines, f"{ns}.lines")
    assert multiset(load.rejected) == [("b.csv", 2)]
    assert {r.file_name for r in load.loaded.collect()} == {"a.csv"}


def test_tsv_round_trip_is_lossless(spark):
    # Made up for the test: empty text, tabs, newlines, quotes, outer spaces, Hangul, long text.
    rows = [
        (1, "", None, dt.datetime(2020, 1, 1, 1, 2, 3, 456789), True),
        (2, "a\tb", "x\ny", dt.datetime(2020, 1, 1), None),
        (3, '  q"uote  ', "한글", None, False),
        (4, None, "\r\n", dt.datetime(2020, 12, 31, 23, 59, 59, 999999), True),
        (5, "x" * 3000, ",", None, None),
        (5, "x" * 3000, ",", None, None),
    ]
    df = spark.createDataFrame(rows, "id long, a string, b string, ts timestamp_ntz, f boolean")
    path = export_tsv(df, run_folder(spark, "tsv") + "/t.tsv")
    assert multiset(read_tsv(spark, path, df.schema)) == multiset(df)


def test_copy_tables_in_order(spark, data_root):
    ns = fresh_namespace(spark)
    sources = [(n, read_table(spark, f"{data_root}/odd", n)) for n in ["session_transaction", "payments"]]
    for n, df in sources:
        create_table(spark, f"{ns}.{n}", df.schema)
    counts = copy_tables(spark, sources, ns, run_folder(spark, "stage"))
    assert [tuple(r) for r in counts.collect()] == [(n, df.count()) for n, df in sources]
    for n, df in sources:
        assert multiset(spark.table(f"{ns}.{n}")) == multiset(df)


def test_copy_tables_without_staging(spark, data_root):
    ns = fresh_namespace(spark)
    source = read_table(spark, f"{data_root}/odd", "session_timestamp")
    create_table(spark, f"{ns}.session_timestamp", source.schema)
    counts = copy_tables(spark, [("session_timestamp", source)], ns, None)
    assert [tuple(r) for r in counts.collect()] == [("session_timestamp", source.count())]


def write_file(folder: str, name: str, text: str) -> str:
    import os

    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return folder


def test_csv_files_to_table(spark, tmp_path):
    # Made up for the test: a CRLF file with quotes, an apostrophe, Hangul, an empty field and an empty line.
    good = write_file(str(tmp_path / "good"), "a.csv", 'name,gender\r\nAda,F\r\n\r\nO\'Neil,M\r\n"Lee, Jr",M\r\n김민준,M\r\nSam,\r\n')
    bad = write_file(str(tmp_path / "bad"), "b.csv", "name,gender\nAda,M\nBad\n")
    ns = fresh_namespace(spark)
    table = f"{ns}.name_gender"
    loaded = csv_to_table(spark, "file://" + good, table, transform=lambda df: df.filter(F.col("name").isNotNull()))
    want = sorted([("Ada", "F"), ("O'Neil", "M"), ("Lee, Jr", "M"), ("김민준", "M"), ("Sam", None)], key=repr)
    assert multiset(loaded) == want
    with pytest.raises(Exception):
        csv_to_table(spark, "file://" + bad, table)
    assert multiset(spark.table(table)) == want
    assert multiset(csv_to_table(spark, "file://" + good, table)) == want


def test_row_checksum_detects_changes(spark):
    from sessionworks.warehouse.tables import row_checksum

    schema = "a long, b long, c string"
    base = [(1, None, "x"), (2, 3, None), (2, 3, None)]
    same = spark.createDataFrame(list(reversed(base)), schema)
    assert row_checksum(spark.createDataFrame(base, schema)) == row_checksum(same)
    variants = [
        [(1, None, "x"), (2, 3, None)],
        [(1, None, "x"), (2, 3, None), (2, 3, None), (2, 3, None)],
        [(None, 1, "x"), (2, 3, None), (2, 3, None)],
        [(1, None, "y"), (2, 3, None), (2, 3, None)],
    ]
    for rows in variants:
        assert row_checksum(spark.createDataFrame(rows, schema)) != row_checksum(same)


def test_copy_tables_with_checksum(spark, data_root):
    ns = fresh_namespace(spark)
    source = read_table(spark, f"{data_root}/odd", "payments")
    create_table(spark, f"{ns}.payments", source.schema)
    counts = copy_tables(spark, [("payments", source)], ns, run_folder(spark, "stage"), verify="checksum")
    assert [tuple(r) for r in counts.collect()] == [("payments", source.count())]
    assert multiset(spark.table(f"{ns}.payments")) == multiset(source)


def test_backslashes_survive_a_copy_and_a_bad_stage_changes_nothing(spark, monkeypatch):
    from sessionworks.session import run_folder
    from sessionworks.warehouse import copy as copying
    from sessionworks.warehouse.tables import create_table_as

    ns = fresh_namespace(spark)
    rows = spark.createDataFrame([("\\N", 1), (None, 2), ("", 3), ("a\\\\b\\", 4), ('\\"\t\n', 5)], "s string, n int")
    create_table_as(rows.limit(1), f"{ns}.t")
    copying.copy_tables(spark, [("t", rows)], ns, run_folder(spark, "stage"))
    assert multiset(spark.table(f"{ns}.t")) == multiset(rows)
    read = copying.read_tsv
    monkeypatch.setattr(copying, "read_tsv", lambda *a: read(*a).where("n > 1"))
    for verify in ("exact", "checksum"):
        with pytest.raises(RuntimeError):
            copying.copy_tables(spark, [("t", rows)], ns, run_folder(spark, "stage"), verify)
    assert multiset(spark.table(f"{ns}.t")) == multiset(rows)
