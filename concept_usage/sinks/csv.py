"""CSV output in the dialects and encodings of Python's ``csv`` module.

Reports and table dumps are written by Spark's CSV writer, configured so
that the bytes match what Python's ``csv.writer`` produces for the same rows:

* ``unix``: comma, LF after each line, every field quoted, quotes doubled;
* ``excel``: comma, CRLF, a field quoted only when it holds the separator, a
  quote, CR or LF; quotes doubled;
* ``excel-tab``: ``excel`` with a tab separator.

Values are turned into text in Spark first: NULL and ``''`` both become an
empty field, integers print in decimal, timestamps as ``YYYY-MM-DD
HH:MM:SS`` plus ``.ffffff`` only when there are microseconds, and white
space is kept.  In the Excel dialects Spark writes a line break inside a
field as CRLF.

A file target appears only when complete: rows are written into a staging
folder next to the target and the finished part is renamed into place, so a
run that stops midway leaves no partial target behind.  A folder target is
staged the same way and renamed as a whole.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concept_usage.functions import timestamp_text
from concept_usage.sinks import fs

log = logging.getLogger("concept_usage")

FILE = "file"
FOLDER = "folder"


@dataclass(frozen=True)
class CsvDialect:
    """Separator, line end and quoting of one CSV dialect."""

    sep: str
    line_sep: str
    quote_all: bool


DIALECTS: dict[str, CsvDialect] = {
    "unix": CsvDialect(sep=",", line_sep="\n", quote_all=True),
    "excel": CsvDialect(sep=",", line_sep="\r\n", quote_all=False),
    "excel-tab": CsvDialect(sep="\t", line_sep="\r\n", quote_all=False),
}

# Python codec names (as users pass them) and the Java charset Spark needs.
_CHARSETS: dict[str, str] = {
    "utf8": "UTF-8",
    "utf-8": "UTF-8",
    "utf_8": "UTF-8",
    "latin-1": "ISO-8859-1",
    "latin1": "ISO-8859-1",
    "latin_1": "ISO-8859-1",
    "iso-8859-1": "ISO-8859-1",
    "iso8859-1": "ISO-8859-1",
    "l1": "ISO-8859-1",
    "ascii": "US-ASCII",
    "us-ascii": "US-ASCII",
    "utf-16": "UTF-16",
    "utf16": "UTF-16",
    "utf-16-le": "UTF-16LE",
    "utf-16le": "UTF-16LE",
    "utf-16-be": "UTF-16BE",
    "utf-16be": "UTF-16BE",
    "utf-32": "UTF-32",
    "utf32": "UTF-32",
    "cp1252": "windows-1252",
    "windows-1252": "windows-1252",
}

_UNICODE_CHARSETS = {"UTF-8", "UTF-16", "UTF-16LE", "UTF-16BE", "UTF-32"}

# Characters outside these ranges cannot be encoded (Java regex classes).
_OUTSIDE: dict[str, str] = {
    "ISO-8859-1": "[^\\u0000-\\u00FF]",
    "US-ASCII": "[^\\u0000-\\u007F]",
}

_UNENCODABLE = "CSV_TEXT_NOT_ENCODABLE"


class UnencodableTextError(ValueError):
    """A value holds a character that the chosen encoding cannot represent."""


def spark_charset(encoding: str) -> str:
    """The Java charset name for a Python codec name such as ``utf8`` or ``latin-1``."""
    key = encoding.strip().lower()
    if key in ("utf-8-sig", "utf_8_sig"):
        raise ValueError("utf-8-sig (UTF-8 with a byte-order mark) is not supported; use utf8")
    return _CHARSETS.get(key, encoding)


def dialect(name: str) -> CsvDialect:
    """A dialect by name: ``unix``, ``excel`` or ``excel-tab``."""
    try:
        return DIALECTS[name]
    except KeyError:
        raise ValueError(f"unknown CSV dialect {name!r}; choose one of {', '.join(DIALECTS)}") from None


def target_path(output_dir: str, file_name: str) -> str:
    """``<output_dir>/<file_name>.csv`` after removing every ``.csv`` from the name."""
    return f"{output_dir.rstrip('/')}/{file_name.replace('.csv', '')}.csv"


def as_text(df: DataFrame) -> DataFrame:
    """Every column as the text a CSV line shows for it."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
            text = timestamp_text(c)
        elif isinstance(field.dataType, T.StringType):
            text = c
        else:
            text = c.cast("string")
        cols.append(text.alias(field.name))
    return df.select(*cols)


def _encodable(c: Column, charset: str) -> Column:
    pattern = _OUTSIDE.get(charset)
    if pattern is not None:
        return ~c.rlike(pattern)
    return F.decode(F.encode(c, charset), charset) == c


def checked_for_charset(df: DataFrame, charset: str, string_columns: list[str]) -> DataFrame:
    """Fail the job when a value of ``string_columns`` cannot be encoded.

    The check runs inside the write tasks, so it costs no extra pass.
    """
    if charset in _UNICODE_CHARSETS or not string_columns:
        return df
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name in string_columns:
            message = F.lit(f"{_UNENCODABLE}: a value of column {name} cannot be encoded in {charset}")
            c = F.when(c.isNull() | _encodable(c, charset), c).otherwise(F.raise_error(message).cast("string"))
        cols.append(c.alias(name))
    return df.select(*cols)


def writer_options(d: CsvDialect, charset: str) -> dict[str, str]:
    """Options of Spark's CSV writer (and reader) for one dialect and charset."""
    return {
        "header": "true",
        "sep": d.sep,
        "lineSep": d.line_sep,
        "quote": '"',
        "escape": '"',
        "quoteAll": "true" if d.quote_all else "false",
        "escapeQuotes": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "",
        "emptyValue": "",
        "encoding": charset,
    }


@dataclass(frozen=True)
class CsvWrite:
    """Outcome of one CSV write: the target, rows written, and whether it was skipped."""

    target: str
    rows: int
    skipped: bool


def write_csv(
    df: DataFrame,
    target: str,
    dialect_name: str = "unix",
    encoding: str = "utf8",
    overwrite: bool = False,
    layout: str = FILE,
) -> CsvWrite:
    """Write ``df`` as CSV with a header to ``target``.

    ``layout="file"`` writes one file (one writer task; for results of
    bounded size such as the report).  ``layout="folder"`` writes the target
    as a folder of parts in parallel, each with the header.  An existing
    target is skipped unless ``overwrite`` is set, which replaces a file
    target in one atomic rename; folder targets are never replaced.
    """
    spark = df.sparkSession
    d = dialect(dialect_name)
    charset = spark_charset(encoding)
    if layout not in (FILE, FOLDER):
        raise ValueError("layout must be 'file' or 'folder'")
    if fs.exists(spark, target):
        if not overwrite:
            log.warning("%s is there already and is left as it is", target)
            return CsvWrite(target, 0, True)
        if layout == FOLDER or fs.is_dir(spark, target):
            raise FileExistsError(f"{target} is a folder; remove it before writing a new one")
        log.warning("%s will be replaced", target)

    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    text = checked_for_charset(as_text(df), charset, strings)
    if d.line_sep == "\r\n":  # the writer turns each LF of a field into CRLF, so a stored CRLF goes in as LF
        text = text.withColumns({c: F.replace(text[c], F.lit("\r\n"), F.lit("\n")) for c in strings})
    counter = Observation(f"csv_rows_{uuid.uuid4().hex}")
    text = text.observe(counter, F.count(F.lit(1)).alias("rows"))
    if layout == FILE:
        text = text.repartition(1)

    folder = fs.parent(target)
    fs.make_dirs(spark, folder)
    staging = f"{folder}/.{fs.base_name(target)}.staging-{uuid.uuid4().hex}"
    try:
        try:
            text.write.options(**writer_options(d, charset)).mode("errorifexists").csv(staging)
        except Exception as exc:
            if _UNENCODABLE in str(exc):
                raise UnencodableTextError(
                    f"the output holds text that {charset} cannot encode; nothing was written to {target}"
                ) from None
            raise
        if layout == FILE:
            parts = fs.data_files(spark, staging, ".csv")
            if len(parts) != 1:
                raise RuntimeError(f"expected one CSV part in {staging}, found {len(parts)}")
            fs.rename_into_place(spark, parts[0], target, replace=overwrite)
        else:
            fs.rename_into_place(spark, staging, target)
    finally:
        if fs.exists(spark, staging):
            fs.remove_own_folder(spark, staging)
    rows = int(counter.get.get("rows", 0))
    log.info("finished writing %s (%s rows)", target, rows)
    return CsvWrite(target, rows, False)


def read_csv_text(
    spark: SparkSession,
    target: str,
    columns: list[str],
    dialect_name: str = "unix",
    encoding: str = "utf8",
) -> DataFrame:
    """Read a CSV file or folder written by :func:`write_csv`, every column as text.

    Empty fields (NULL or ``''`` before writing) read back as ``''``.
    """
    d = dialect(dialect_name)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    options = writer_options(d, spark_charset(encoding))
    options.pop("lineSep")
    raw = spark.read.schema(schema).options(**options).option("multiLine", "true").option("mode", "FAILFAST").csv(target)
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
