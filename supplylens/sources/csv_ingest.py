"""CSV ingest: typed Bronze tables from headed extracts, and best-effort folder loading.

One pass over the raw lines of all files tells for each its header, whether line breaks
stand within quotes, and its encoding. Files of a kind are then read together: columns
are bound by the name in each file's own header, since layouts vary between exports, and
only files with quoted line breaks give up being read in parallel parts.

Bronze ingest casts each column to its declared type with ``try_cast``. A row whose
non-empty value fails a cast goes to a quarantine table with its file name and the
failing columns; every other row goes to the typed table. Nothing is inferred there, so
ids keep their leading zeros.
"""

from __future__ import annotations

import codecs
import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from supplylens.plans.profiling import coerce_date_columns
from supplylens.sources.catalog import table_schema

BYTE_ORDER_MARK = "\ufeff"


# Stands for a quoted empty field ("") while parsing, so it stays an empty string
# instead of becoming NULL like an unquoted empty field.
_EMPTY_MARK = "\u0000empty\u0000"


#: Quotes within a quoted field are doubled, as spreadsheets and databases write them.
QUOTE_ESCAPE = '"'
BAD_ROW = "_bad_row"
SOURCE_FILE = "_source_file"
DEFAULT_ENCODINGS = ("UTF-8", "Shift_JIS", "windows-31j")

# Charsets the CSV reader accepts without the legacy Java charset switch.
STANDARD_CHARSETS = frozenset({"iso-8859-1", "us-ascii", "utf-8"})


class CsvFile(NamedTuple):
    """What must be known of a file before it can be read."""

    path: str
    columns: tuple[str, ...]
    encoding: str | None  # None: none of those asked for
    quoted_breaks: bool


def allow_charsets(spark: SparkSession, encodings: Sequence[str]) -> None:
    """Enable the JVM's full charset list when an encoding such as Shift-JIS is asked for."""
    if any(e.lower() not in STANDARD_CHARSETS for e in encodings):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def _decodes(line: Column, encoding: str) -> Column:
    """Whether the bytes of a line are text in ``encoding``."""
    if encoding.lower() == "utf-8":
        return F.is_valid_utf8(line)

    @F.arrow_udf(BooleanType())
    def decodes(lines: pa.Array) -> pa.Array:
        return pa.array([_is_text(line.as_py(), encoding) for line in lines], pa.bool_())

    return decodes(line.cast("binary"))


#: What Python's codecs make of single bytes that Japanese encodings leave undefined.
UNDEFINED = re.compile("[\x80\uf8f0-\uf8f3]")


def _is_text(line: bytes, encoding: str) -> bool:
    try:
        return not UNDEFINED.search(line.decode(encoding))
    except UnicodeDecodeError:
        return False


def _column_names(header: str) -> tuple[str, ...]:
    """The names in a header line; an empty or repeated name gets its place added, so that all differ."""
    names = [name.strip() for name in next(csv.reader([header.lstrip(BYTE_ORDER_MARK)]), [])]
    lower = [name.lower() for name in names]
    return tuple(f"{name or '_c'}{n}" if not name or lower.count(name.lower()) > 1 else name for n, name in enumerate(names))


def _plain_path(path: str) -> str:
    """A path without its scheme and host, to compare paths that are written differently."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path).rstrip("/")


def _as_pattern(path: str) -> str:
    """A path whose special characters stand for themselves where Spark expects a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def inspect_csv(spark: SparkSession, paths: Sequence[str], encodings: Sequence[str] = ("UTF-8",)) -> dict[str, list[CsvFile]]:
    """The files at each of ``paths`` (files or folders), in order; files without any text are left out.

    A single pass over all lines finds headers, quoted line breaks and the files that are
    UTF-8. Only files that are not are read again, for the other encodings in turn. These
    must keep ASCII characters as single bytes, so not UTF-16. One row for each file
    reaches the driver, as in Spark's own listing of files.
    """
    for encoding in encodings:
        if "a,\n".encode(codecs.lookup(encoding).name) != b"a,\n":
            raise ValueError(f"{encoding} doesn't keep ASCII characters as single bytes")
    value = F.col("value")
    quotes = F.octet_length(value) - F.octet_length(F.replace(value, F.lit('"'), F.lit("")))
    first = F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id())
    lines = spark.read.text([_as_pattern(path) for path in paths]).select(
        value, F.col("_metadata.file_path").alias("file"), first.alias("first"), quotes.alias("quotes")).filter(F.trim(value) != "")
    facts = lines.groupBy("file").agg(
        F.min_by(value.cast("binary"), "first").alias("header"), F.max(F.col("quotes") % 2 == 1).alias("breaks"),
        F.min(_decodes(value, encodings[0])).alias("decodes")).collect()
    chosen = {row.file: encodings[0] for row in facts if row.decodes}
    for encoding in encodings[1:]:
        rest = [_as_pattern(unquote(row.file)) for row in facts if row.file not in chosen]
        if not rest:
            break
        again = spark.read.text(rest).select(value, F.col("_metadata.file_path").alias("file"))
        fits = again.groupBy("file").agg(F.min(_decodes(value, encoding)).alias("decodes")).filter("decodes").collect()
        chosen |= {row.file: encoding for row in fits}
    files = []
    for row in sorted(facts, key=lambda row: row.file):
        encoding = chosen.get(row.file)
        header = bytes(row.header).decode(encoding or "latin-1")
        files.append(CsvFile(unquote(row.file), _column_names(header), encoding, row.breaks))
    found = {}
    for path in paths:
        plain = _plain_path(path)
        found[path] = [f for f in files if _plain_path(f.path) == plain or _plain_path(f.path).startswith(plain + "/")]
    return found


def _reader(spark: SparkSession, file: CsvFile, schema: StructType):
    allow_charsets(spark, [file.encoding])
    return (spark.read.schema(schema).option("header", True).option("encoding", file.encoding)
            .option("multiLine", file.quoted_breaks).option("escape", QUOTE_ESCAPE).option("mode", "PERMISSIVE")
            .option("emptyValue", _EMPTY_MARK).option("columnNameOfCorruptRecord", BAD_ROW))


def read_csv_files(spark: SparkSession, files: Sequence[CsvFile], mark_bad_rows: bool = False) -> DataFrame:
    """All fields as strings, bound by name, plus the source file; a column that a file lacks is NULL there.

    An unquoted empty field is NULL; a quoted empty field ("") is the empty string.
    With ``mark_bad_rows``, ``_bad_row`` holds the text of rows whose number of fields
    differs from the header's.
    """
    extra = [BAD_ROW] if mark_bad_rows else []
    alike = defaultdict(list)
    for file in files:
        alike[file._replace(path="")].append(_as_pattern(file.path))
    parts = []
    for kind, paths in alike.items():
        schema = StructType([StructField(c, StringType()) for c in [*kind.columns, *extra]])
        cols = [F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) for c in kind.columns]
        parts.append(_reader(spark, kind, schema).csv(paths).select(
            *cols, *extra, F.col("_metadata.file_path").alias(SOURCE_FILE)))
    if not parts:
        return spark.createDataFrame([], StructType([StructField(c, StringType()) for c in [*extra, SOURCE_FILE]]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_text_csv(spark: SparkSession, path: str, encoding: str = "UTF-8", mark_bad_rows: bool = False) -> DataFrame:
    """``read_csv_files`` for a file or folder in one encoding; bytes that are no text in it become U+FFFD."""
    files = [f._replace(encoding=encoding) for f in inspect_csv(spark, [path], [encoding])[path]]
    return read_csv_files(spark, files, mark_bad_rows)


def type_rows(raw: DataFrame, table: str) -> DataFrame:
    """Cast the declared columns by name; add ``_failed``: names of non-empty values that failed to cast."""
    schema = table_schema(table)
    present = set(raw.columns)
    typed, failures = [], []
    for f in schema.fields:
        if f.name in present:
            src = F.col(f.name)
            value = src.try_cast(f.dataType)
            typed.append(value.alias(f.name))
            failures.append(F.when(src.isNotNull() & (F.trim(src) != "") & value.isNull(), F.lit(f.name)))
        else:
            typed.append(F.lit(None).cast(f.dataType).alias(f.name))
    if BAD_ROW in present:
        failures.append(F.when(F.col(BAD_ROW).isNotNull(), F.lit("number of fields")))
    failed = F.array_compact(F.array(*failures)) if failures else F.array().cast("array<string>")
    return raw.select(*typed, F.col(SOURCE_FILE), failed.alias("_failed"))


def ingest_bronze_csv(spark: SparkSession, sources: Mapping[str, str], output_root: str, quarantine_root: str) -> DataFrame:
    """Ingest the CSV extracts of each table into typed Parquet tables, quarantining bad rows.

    ``sources`` maps table name -> CSV path (file or folder, where every file has a header
    of its own). Bytes that are not UTF-8 become U+FFFD. Returns one row per table:
    table_name, rows_read, rows_written, rows_quarantined.
    """
    found = inspect_csv(spark, list(sources.values()))
    summaries = []
    for table, path in sources.items():
        files = [f._replace(encoding="UTF-8") for f in found[path]]
        rows = type_rows(read_csv_files(spark, files, mark_bad_rows=True), table)
        good_path = f"{output_root.rstrip('/')}/{table}"
        bad_path = f"{quarantine_root.rstrip('/')}/{table}"
        cols = table_schema(table).fieldNames()
        seen = Observation()
        counted = rows.observe(seen, F.count("*").alias("read"), F.count_if(F.size("_failed") > 0).alias("failed")) if files else rows
        counted.filter(F.size("_failed") == 0).select(*cols).write.mode("overwrite").parquet(good_path)
        told = seen.get if files else {"read": 0, "failed": 0}
        # Files are parsed a second time only where a row failed.
        failed = rows.filter(F.size("_failed") > 0) if told["failed"] else rows.limit(0)
        (failed.select(*cols, F.col(SOURCE_FILE).alias("file_name"),
                       F.concat(F.lit("cast failed: "), F.array_join("_failed", ",")).alias("reason"))
         .write.mode("overwrite").parquet(bad_path))
        written = spark.read.parquet(good_path).agg(F.count("*").alias("rows_written"))
        quarantined = spark.read.parquet(bad_path).agg(F.count("*").alias("rows_quarantined"))
        summaries.append(written.crossJoin(quarantined).select(
            F.lit(table).alias("table_name"), F.lit(told["read"]).cast("bigint").alias("rows_read"), "rows_written", "rows_quarantined"))
    return reduce(DataFrame.unionByName, summaries)


#: Types that a column of text may turn out to have, the narrowest first, and how their values look.
VALUE_FORMS = {
    "int": r"^[+-]?(0|[1-9][0-9]{0,9})$",
    "bigint": r"^[+-]?(0|[1-9][0-9]{0,18})$",
    "double": r"^[+-]?(0|[1-9][0-9]*)?(\.[0-9]*)?([eE][+-]?[0-9]+)?$",
    "boolean": r"^(?i)(true|false)$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$",
}


def _fitting_types(value: Column) -> Column:
    """The types that a value fits, as bits in the order of ``VALUE_FORMS``; null for null and empty ones.

    A value that fits a type also fits the wider ones of its kind, so the first fit decides.
    """
    bit = {name: 1 << n for n, name in enumerate(VALUE_FORMS)}

    def fits(name: str) -> Column:
        return value.rlike(VALUE_FORMS[name]) & value.try_cast(name).isNotNull()

    # Numbers and dates begin with one of +,-./0123456789, which follow each other in ASCII.
    numeric = (value >= "+") & (value < ":")
    dated = numeric & (F.substring(value, 5, 1) == "-")
    whole, size = numeric & ~F.contains(value, F.lit(".")), F.octet_length(value)
    bits = (F.when(dated & (size < 16) & fits("date"), bit["date"] | bit["timestamp_ntz"])
            .when(dated & fits("timestamp_ntz"), bit["timestamp_ntz"])
            .when(whole & fits("int"), bit["int"] | bit["bigint"] | bit["double"])
            .when(whole & fits("bigint"), bit["bigint"] | bit["double"]).when(numeric & fits("double"), bit["double"])
            .when(size.between(4, 7) & fits("boolean"), bit["boolean"]).otherwise(0))
    return F.when(value.isNotNull() & (value != _EMPTY_MARK), bits)


def inferred_types(spark: SparkSession, files: Sequence[CsvFile]) -> dict[str, tuple[int, dict[str, str]]]:
    """The number of rows of each file, and the narrowest type that all values of each column fit.

    Numbers with leading zeros are ids and stay text. Files are read together, by place
    of the column, as far as they agree in encoding and quoted line breaks.
    """
    alike = defaultdict(list)
    for file in files:
        alike[file.encoding, file.quoted_breaks].append(file)
    told = {}
    for members in alike.values():
        places = [f"f{n}" for n in range(max(len(f.columns) for f in members))]
        schema = StructType([StructField(c, StringType()) for c in places])
        rows = _reader(spark, members[0], schema).csv([_as_pattern(f.path) for f in members])
        # One short expression for all columns is compiled well, however many columns there are.
        values = rows.select(F.col("_metadata.file_path").alias("file"), F.posexplode(F.array(*places)).alias("place", "value"))
        facts = values.groupBy("file", "place").agg(F.count("*").alias("rows"), F.bit_and(_fitting_types(F.col("value"))).alias("fits")).collect()
        by_place = {(unquote(row.file), row.place): row for row in facts}
        for file in members:
            row = by_place.get((file.path, 0))
            fits = {c: (by_place[file.path, n].fits or 0) if row else 0 for n, c in enumerate(file.columns)}
            told[file.path] = (row["rows"] if row else 0, {
                c: next((name for n, name in enumerate(VALUE_FORMS) if bits >> n & 1), "string") for c, bits in fits.items()})
    return told


def _typed(raw: DataFrame, types: Sequence[Mapping[str, str]]) -> DataFrame:
    """``raw`` with the inferred types; a column whose files disagree stays text."""
    cols = []
    for c in raw.columns:
        found = {t[c] for t in types if c in t}
        cols.append(F.col(f"`{c}`").try_cast(found.pop()).alias(c) if len(found) == 1 else F.col(f"`{c}`"))
    return coerce_date_columns(raw.select(*cols))


def load_csv_folder(spark: SparkSession, files: Sequence[str],
                    encodings: Sequence[str] = DEFAULT_ENCODINGS) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load each CSV file in the first of ``encodings`` that its bytes fit; others are skipped and reported.

    Types are inferred, and text columns whose names mark dates are parsed. A path may
    also be a folder whose files make up one table. The number of Spark jobs doesn't grow
    with the number of files. Returns ({file name: frame}, report) where the report has
    file_name, encoding, status, rows and columns.
    """
    found = inspect_csv(spark, files, encodings)
    types = inferred_types(spark, [f for members in found.values() for f in members if f.encoding])
    frames: dict[str, DataFrame] = {}
    report = []
    for path, members in found.items():
        name = path.rstrip("/").rsplit("/", 1)[-1]
        if not members:
            report.append((name, None, "skipped: it holds no text", None, None))
        elif not all(f.encoding for f in members):
            report.append((name, None, "skipped: no encoding decodes it", None, None))
        else:
            frames[name] = _typed(read_csv_files(spark, members).drop(SOURCE_FILE), [types[f.path][1] for f in members])
            used = ", ".join(sorted({f.encoding for f in members}))
            report.append((name, used, "loaded", sum(types[f.path][0] for f in members), len(frames[name].columns)))
    return frames, spark.createDataFrame(report, "file_name string, encoding string, status string, rows bigint, columns int")


def read_csv_inferred(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Any headed CSV with inferred column types (for exploration; Bronze ingest declares types)."""
    files = [f._replace(encoding=encoding) for f in inspect_csv(spark, [path], [encoding])[path]]
    types = inferred_types(spark, files)
    return _typed(read_csv_files(spark, files).drop(SOURCE_FILE), [types[f.path][1] for f in files])


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``*.csv`` files directly in ``folder`` (a file-system listing, no data read)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*.csv")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(pattern) or []
    return sorted(str(s.getPath().toString()) for s in statuses if s.isFile())


def load_csv_directory(spark: SparkSession, folder: str,
                       encodings: Sequence[str] = DEFAULT_ENCODINGS) -> tuple[dict[str, DataFrame], DataFrame]:
    """``load_csv_folder`` over every ``*.csv`` file in ``folder``."""
    return load_csv_folder(spark, list_csv_files(spark, folder), encodings)
