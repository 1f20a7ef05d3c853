"""The command line exports the report from a Parquet snapshot."""

from __future__ import annotations

import csv
import os

import pytest

from concept_usage.__main__ import jdbc_url, main, parser
from concept_usage.plans.export import ExportSettings
from concept_usage.plans.prevalence import prevalence_report
from concept_usage.sources.parquet import read_parquet_tables


def test_export_from_snapshot_then_skip(spark, odd, scratch):
    argv = ["--parquet", odd, "--path", scratch, "--filename", "report.csv", "--csvdialect", "excel"]
    assert main(argv) == 0
    target = os.path.join(scratch, "report.csv")
    with open(target, newline="", encoding="utf-8") as f:
        rows = list(csv.reader(f))
    assert rows[0][:2] == ["concept_id", "event_type"]
    assert len(rows) - 1 == prevalence_report(read_parquet_tables(spark, odd)).count()
    before = os.path.getmtime(target)
    assert main(argv) == 0
    assert os.path.getmtime(target) == before


def test_source_is_required(monkeypatch):
    for name in ("PARQUET_DIR", "DB_URL", "DB_DATABASE"):
        monkeypatch.delenv(name, raising=False)
    with pytest.raises(SystemExit):
        main(["--path", "."])


def test_jdbc_url_from_parts(monkeypatch):
    monkeypatch.delenv("DB_URL", raising=False)
    args = parser().parse_args(["--host", "db", "--port", "3307", "--database", "site"])
    assert jdbc_url(args) == "jdbc:mariadb://db:3307/site"
    monkeypatch.setenv("CHUNK_SIZE", "100000")
    assert parser().parse_args([]).chunksize == 100000


def test_overwrite_argument_beats_the_environment(monkeypatch):
    for argument, variable, expected in (("--overwrite", "0", True), ("--no-overwrite", "1", False)):
        monkeypatch.setenv("OVERWRITE", variable)
        assert ExportSettings.resolve({"overwrite": parser().parse_args([argument]).overwrite}).overwrite is expected
