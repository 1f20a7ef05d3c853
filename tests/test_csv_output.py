"""CSV output: bytes equal to Python's ``csv.writer``, encodings, skip and replace.

The rows below are made up for the tests; they carry separators, quotes,
line breaks, padding, empty text, NULLs and timestamps with and without
microseconds.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pytest
from pyspark.sql import types as T

from concept_usage.plans.export import dump_tables
from concept_usage.sinks.csv import FOLDER, UnencodableTextError, read_csv_text, write_csv

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("flag", T.IntegerType()),
        T.StructField("at", T.TimestampNTZType()),
    ]
)

AT = dt.datetime(2020, 1, 2, 3, 4, 5)
AT_MICROS = dt.datetime(2021, 12, 31, 23, 59, 59, 123456)

ROWS = [
    (1, "plain", 0, AT),
    (2, "comma, inside", 1, AT_MICROS),
    (3, 'say "hi"', None, None),
    (4, "  padded  ", 0, AT),
    (5, "", 0, AT),
    (6, None, 0, AT),
    (7, "tab\there", 0, AT),
    (8, "semi;colon", 0, AT),
]

LINE_BREAK_ROW = (9, "line\nbreak", 0, AT)

PYTHON_DIALECTS = {"unix": csv.unix_dialect, "excel": csv.excel, "excel-tab": csv.excel_tab}


def python_csv(rows, dialect_name: str) -> bytes:
    out = io.StringIO(newline="")
    writer = csv.writer(out, dialect=PYTHON_DIALECTS[dialect_name])
    writer.writerow([f.name for f in SCHEMA.fields])
    for row in rows:
        writer.writerow(["" if v is None else v for v in row])
    return out.getvalue().encode("utf-8")


def visible_or_staging(folder: str) -> list[str]:
    """Files left in ``folder``, without the checksum files of Hadoop's local file system."""
    return sorted(name for name in os.listdir(folder) if not name.endswith(".crc"))


def written_bytes(spark, rows, dialect_name: str, folder: str, encoding: str = "utf8") -> bytes:
    target = os.path.join(folder, "out.csv")
    result = write_csv(spark.createDataFrame(rows, SCHEMA).coalesce(1), target, dialect_name, encoding)
    assert result.rows == len(rows) and not result.skipped
    with open(target, "rb") as f:
        return f.read()


@pytest.mark.parametrize("dialect_name", ["unix", "excel", "excel-tab"])
def test_bytes_match_python_writer(spark, scratch, dialect_name):
    assert written_bytes(spark, ROWS, dialect_name, scratch) == python_csv(ROWS, dialect_name)


def test_line_break_in_field_unix(spark, scratch):
    rows = ROWS + [LINE_BREAK_ROW]
    assert written_bytes(spark, rows, "unix", scratch) == python_csv(rows, "unix")


def test_line_break_in_field_excel_becomes_crlf(spark, scratch):
    rows = ROWS + [LINE_BREAK_ROW]
    expected = python_csv(rows, "excel").replace(b'"line\nbreak"', b'"line\r\nbreak"')
    assert written_bytes(spark, rows, "excel", scratch) == expected


def test_empty_result_still_has_header(spark, scratch):
    assert written_bytes(spark, [], "unix", scratch) == python_csv([], "unix")


def test_latin1_bytes(spark, scratch):
    rows = [(1, "café crème", 0, AT)]
    expected = python_csv(rows, "unix").decode("utf-8").encode("latin-1")
    assert written_bytes(spark, rows, "unix", scratch, encoding="latin-1") == expected


def test_latin1_fails_on_unencodable_text_and_writes_nothing(spark, scratch):
    rows = [(1, "plain", 0, AT), (2, "漢字", 0, AT)]
    target = os.path.join(scratch, "out.csv")
    with pytest.raises(UnencodableTextError):
        write_csv(spark.createDataFrame(rows, SCHEMA), target, "unix", "latin-1")
    assert not os.path.exists(target)
    assert visible_or_staging(scratch) == []


def test_utf8_with_byte_order_mark_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        write_csv(spark.createDataFrame(ROWS, SCHEMA), os.path.join(scratch, "out.csv"), "unix", "utf-8-sig")


def test_unknown_dialect_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        write_csv(spark.createDataFrame(ROWS, SCHEMA), os.path.join(scratch, "out.csv"), "semicolon")


def test_existing_file_is_skipped_then_replaced(spark, scratch):
    target = os.path.join(scratch, "out.csv")
    first = spark.createDataFrame(ROWS[:2], SCHEMA)
    second = spark.createDataFrame(ROWS[2:5], SCHEMA)
    write_csv(first, target)
    with open(target, "rb") as f:
        before = f.read()
    skipped = write_csv(second, target)
    assert skipped.skipped and skipped.rows == 0
    with open(target, "rb") as f:
        assert f.read() == before
    replaced = write_csv(second, target, overwrite=True)
    assert not replaced.skipped and replaced.rows == 3
    with open(target, "rb") as f:
        assert f.read() == python_csv(ROWS[2:5], "unix")
    assert visible_or_staging(scratch) == ["out.csv"]


def test_folder_layout_reads_back_every_row(spark, scratch):
    target = os.path.join(scratch, "out.csv")
    rows = ROWS + [LINE_BREAK_ROW]
    result = write_csv(spark.createDataFrame(rows, SCHEMA).repartition(3), target, "excel", layout=FOLDER)
    assert result.rows == len(rows)
    back = read_csv_text(spark, target, [f.name for f in SCHEMA.fields], "excel")
    as_text = [tuple("" if v is None else str(v) for v in row) for row in rows]
    assert sorted(tuple(r) for r in back.collect()) == sorted(as_text)


def test_dump_writes_facts_as_folders_and_the_rest_as_files(spark, scratch):
    facts = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    lookup = spark.createDataFrame(ROWS[:2], SCHEMA)
    written = dump_tables({"facts": facts, "lookup": lookup}, scratch, layout={"facts": FOLDER})
    assert written == [("facts", len(ROWS)), ("lookup", 2)]
    assert os.path.isdir(os.path.join(scratch, "facts.csv"))
    with open(os.path.join(scratch, "lookup.csv"), "rb") as f:
        assert f.read() == python_csv(ROWS[:2], "unix")
    back = read_csv_text(spark, os.path.join(scratch, "facts.csv"), [f.name for f in SCHEMA.fields])
    assert back.count() == len(ROWS)


def test_stored_timestamps_and_line_breaks_are_written_as_they_are(spark, scratch):
    """A time that New York's clocks skip, with and without microseconds, and a field that holds CRLF."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(
            "select * from values ('a\r\nb', timestamp_ntz'2021-03-14 02:30:00'),"
            " ('c', timestamp_ntz'2021-03-14 02:30:00.000120') t(name, at)"
        )
        for dialect in ("unix", "excel", "excel-tab"):
            target = f"{scratch}/{dialect}.csv"
            write_csv(df.coalesce(1), target, dialect, "utf8")
            with open(target, newline="", encoding="utf8") as f:
                rows = list(csv.reader(f, delimiter="\t" if dialect == "excel-tab" else ","))
            assert rows[1:] == [["a\r\nb", "2021-03-14 02:30:00"], ["c", "2021-03-14 02:30:00.000120"]]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
