"""Command line: export the concept prevalence report as CSV.

Run with ``python -m concept_usage ...``, or on a cluster with
``spark-submit --py-files concept_usage.zip concept_usage/__main__.py ...``.
Every option can also be set by an environment variable (named in
``--help``); an option given on the command line wins.  The source is either
a MySQL/MariaDB database over JDBC (the driver jar must be on Spark's class
path, for example with ``--jars``) or a folder of Parquet snapshots.
"""

from __future__ import annotations

import argparse
import logging
import os
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from concept_usage.plans.export import ExportSettings, export_report, parse_flag
from concept_usage.sinks.csv import FILE, FOLDER
from concept_usage.sources.jdbc import DEFAULT_FETCHSIZE, read_jdbc_tables
from concept_usage.sources.parquet import read_parquet_tables

log = logging.getLogger("concept_usage")


def _env(name: str, default: str | None = None) -> str | None:
    return os.environ.get(name, default)


def _env_flag(name: str) -> bool:
    return parse_flag(os.environ.get(name, ""))


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(
        prog="concept_usage",
        description="Export which concepts a site uses, their codes and their yearly use, as CSV.",
    )
    p.add_argument("--loglevel", default=_env("LOG_LEVEL", "INFO"), help="logging level (LOG_LEVEL)")
    source = p.add_argument_group("source")
    source.add_argument("--parquet", default=_env("PARQUET_DIR"), help="folder of <table>.parquet snapshots (PARQUET_DIR)")
    source.add_argument("--jdbc-url", default=_env("DB_URL"), help="full JDBC URL; overrides host and database (DB_URL)")
    source.add_argument("--host", default=_env("DB_HOST", "127.0.0.1"), help="database host (DB_HOST)")
    source.add_argument("--port", default=_env("DB_PORT", "3306"), help="database port (DB_PORT)")
    source.add_argument("--database", default=_env("DB_DATABASE"), help="database name (DB_DATABASE)")
    source.add_argument("--user", default=_env("DB_USER", "root"), help="database user (DB_USER)")
    source.add_argument("--password", default=_env("DB_PASSWORD"), help="database password (DB_PASSWORD)")
    source.add_argument(
        "--no-password",
        action="store_true",
        default=_env_flag("NO_PASSWORD"),
        help="send no password at all, as opposed to an empty one (NO_PASSWORD)",
    )
    source.add_argument("--driver", default=_env("DB_DRIVER"), help="JDBC driver class (DB_DRIVER)")
    source.add_argument(
        "--chunksize",
        type=int,
        default=int(_env("CHUNK_SIZE", str(DEFAULT_FETCHSIZE))),
        help="rows fetched per round trip to the database (CHUNK_SIZE)",
    )
    source.add_argument(
        "--fact-partitions",
        type=int,
        default=int(_env("FACT_PARTITIONS", "0")) or None,
        help="parallel range reads per fact table; default: the cluster's parallelism (FACT_PARTITIONS)",
    )
    out = p.add_argument_group("output")
    out.add_argument("--path", default=None, help="output folder; default: the current folder (OUTPUT_PATH)")
    out.add_argument("--filename", default=None, help="file name without .csv (FILE_NAME)")
    out.add_argument("--csvdialect", choices=["unix", "excel", "excel-tab"], default=None, help="(CSV_DIALECT)")
    out.add_argument("--csvencoding", default=None, help="character encoding, e.g. utf8, latin-1 (CSV_ENCODING)")
    out.add_argument("--overwrite", action=argparse.BooleanOptionalAction, default=None, help="replace an existing report (OVERWRITE)")
    out.add_argument(
        "--layout", choices=[FILE, FOLDER], default=None, help="one file, or a folder of parts written in parallel (CSV_LAYOUT)"
    )
    out.add_argument("--escape", action="store_true", help="escape ',' and ':' inside source names and codes")
    return p


def jdbc_url(args: argparse.Namespace) -> str:
    """The JDBC URL from ``--jdbc-url``, else from host, port and database."""
    return args.jdbc_url or f"jdbc:mariadb://{args.host}:{args.port}/{args.database}"


def main(argv: Sequence[str] | None = None) -> int:
    p = parser()
    args = p.parse_args(argv)
    if not args.parquet and not args.jdbc_url and not args.database:
        p.error("name a source: --parquet, --jdbc-url or --database")
    logging.basicConfig(level=args.loglevel.upper(), format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    settings = ExportSettings.resolve(
        {
            "path": args.path,
            "file_name": args.filename,
            "dialect": args.csvdialect,
            "encoding": args.csvencoding,
            "overwrite": args.overwrite,
            "layout": args.layout,
        }
    )
    log.info(
        "source=%s target=%s dialect=%s encoding=%s overwrite=%s layout=%s",
        args.parquet or jdbc_url(args),
        settings.target,
        settings.dialect,
        settings.encoding,
        settings.overwrite,
        settings.layout,
    )
    spark = SparkSession.builder.appName("concept-prevalence-export").getOrCreate()

    def open_tables():
        if args.parquet:
            return read_parquet_tables(spark, args.parquet)
        return read_jdbc_tables(
            spark,
            jdbc_url(args),
            args.user,
            args.password,
            no_password=args.no_password,
            fetchsize=args.chunksize,
            driver=args.driver,
            fact_partitions=args.fact_partitions,
        )

    result = export_report(open_tables, settings, escape=args.escape)
    if not result.skipped:
        log.info("%s rows written to %s", result.rows, result.target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
