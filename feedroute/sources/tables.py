"""Batch sources: whole-table scans under a declared schema.

A scan reads every row once with no filter of its own; filters and column
choices made later by a job are pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import orc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from feedroute.errors import SchemaMismatchError
from feedroute.paths import FileSystem as StoreFiles
from feedroute.session import ship_package
from feedroute.sources.schemas import same_columns


# Formats whose files carry no schema to compare.
TEXT_FORMATS = ("csv", "json", "text", "xml")
# Formats whose footers pyarrow reads.
FOOTER_FORMATS = ("parquet", "orc")
# Up to so many files are checked without a Spark job.
FEW_FILES = 64
READS_AT_ONCE = 16
# Reader options that say which files belong to a source.
LISTING_OPTIONS = ("pathglobfilter", "recursivefilelookup", "modifiedbefore", "modifiedafter")


def parquet_path(folder: str, table: str) -> str:
    """Path of a table stored as ``<folder>/<table>.parquet`` (a file or a folder of parts)."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def arrow_address(path: str) -> str:
    """The address by which pyarrow opens a file that Spark knows as ``path``."""
    scheme, found, rest = path.partition(":")
    return f"s3:{rest}" if found and scheme in ("s3a", "s3n") else path


def _footer_schema(path: str, fmt: str) -> T.StructType:
    """The schema that one Parquet or ORC file declares, read from its footer."""
    store, inner = FileSystem.from_uri(path)
    with store.open_input_file(inner) as source:
        found = pq.read_schema(source) if fmt == "parquet" else orc.ORCFile(source).schema
    written = (found.metadata or {}).get(b"org.apache.spark.sql.parquet.row.metadata")
    if written:
        return T.StructType.fromJson(json.loads(written))
    return from_arrow_schema(found, prefer_timestamp_ntz=fmt == "parquet")


def _without_partitions(path: str, schema: T.StructType) -> T.StructType:
    """The declared columns that a file itself must have; partition columns stand in its path."""
    partitions = {part.split("=", 1)[0] for part in path.split("/")[:-1] if "=" in part}
    return T.StructType([f for f in schema.fields if f.name not in partitions])


def _problem(path: str, schema: T.StructType, fmt: str, address: str | None = None) -> str | None:
    """What keeps a file from having the declared columns, or an empty text; null if pyarrow can't read it."""
    if fmt not in FOOTER_FORMATS:
        return None
    try:
        actual = _footer_schema(address or arrow_address(path), fmt)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        return None
    return "; ".join(same_columns(actual, _without_partitions(path, schema)))


def _problem_by_spark(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> str:
    try:
        actual = spark.read.format(fmt).load(path).schema
    except Exception as exc:
        return f"cannot read its schema: {exc}"
    return "; ".join(same_columns(actual, _without_partitions(path, schema)))


def check_each_file(files: DataFrame, schema: T.StructType, fmt: str = "parquet") -> int:
    """Fail unless every file named in the one column of ``files`` has exactly the declared columns and types.

    Returns the number of files. Only footers are read: those of a few files
    here at once, those of many by one Spark job, from which only the files that
    differ come back. Partition columns are left out of the comparison. Files
    that pyarrow cannot read, be it for their store or their format (Avro), are
    opened by Spark's own reader, many at a time. Text formats carry no schema
    to compare; they are checked while they are read (:func:`strict_options`).
    """
    fmt, spark = fmt.lower(), files.sparkSession
    files = files.toDF("path")
    few = [row.path for row in files.limit(FEW_FILES + 1).collect()]
    if len(few) <= FEW_FILES:
        count = len(few)
        if fmt in TEXT_FORMATS:
            return count
        store = StoreFiles(spark, few[0]) if few else None
        with ThreadPoolExecutor(READS_AT_ONCE) as pool:
            found = pool.map(lambda path: (path, _problem(path, schema, fmt, arrow_address(store.resolve(path)))), few)
            found = [(path, problem) for path, problem in found if problem != ""]
    else:
        if fmt in TEXT_FORMATS:
            return files.count()
        ship_package(spark)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                paths = batch.column(0).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([_problem(path, schema, fmt) for path in paths], type=pa.string())],
                    names=["path", "problem"],
                )

        checked = Observation("checked_files")
        problems = files.mapInArrow(run, "path string, problem string").observe(checked, F.count("*").alias("n"))
        found = [tuple(row) for row in problems.filter("problem is null or problem != ''").collect()]
        count = checked.get["n"]
    with ThreadPoolExecutor(READS_AT_ONCE) as pool:
        found = pool.map(lambda f: (f[0], f[1] or _problem_by_spark(spark, f[0], schema, fmt)), found)
        differing = [f"{path}: {problem}" for path, problem in found if problem]
    if differing:
        raise SchemaMismatchError("; ".join(differing[:5]))
    return count


def data_files(spark: SparkSession, source: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """The paths of all data files that a reader with these ``options`` finds under ``source``; none is opened."""
    chosen = {name: value for name, value in (options or {}).items() if name.lower() in LISTING_OPTIONS}
    return spark.read.format("binaryFile").options(**chosen).load(source).select("path")


def strict_options(fmt: str, options: Mapping[str, str] | None = None) -> dict[str, str]:
    """Reader ``options`` under which text that does not fit the declared schema is an error.

    Spark's default is to guess: values that don't parse become null, missing
    fields too, and columns are taken by position whatever the header says.
    These options stop the job instead, whichever columns it uses. Delimited
    text may hold line ends within quotes and is read as one piece per file.
    Options given by the caller stand.
    """
    strict = {}
    if fmt.lower() in ("csv", "json", "xml"):
        strict = {"mode": "FAILFAST"}
    if fmt.lower() == "csv":
        strict |= {"enforceSchema": "false", "columnPruning": "false", "multiLine": "true", "lineSep": "\n", "escape": '"'}
    given = {name.lower() for name in options or {}}
    return {name: value for name, value in strict.items() if name.lower() not in given} | dict(options or {})


def scan_table(
    spark: SparkSession,
    source: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    check: bool = True,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a whole table once: a catalog table name, or a path in ``fmt`` with reader ``options``.

    With a ``schema`` the data is read under it, so nothing is inferred; rows
    and values come back unchanged. Every file that carries a schema is checked
    against it on its own (see :func:`check_each_file`), and text that does not
    fit it stops the job that reads it (:func:`strict_options`).
    """
    if "/" not in source and spark.catalog.tableExists(source):
        df = spark.read.table(source)
        if schema is not None and check:
            problems = same_columns(df.schema, schema)
            if problems:
                raise SchemaMismatchError(f"table {source}: " + "; ".join(problems))
            df = df.select(*[f.name for f in schema.fields])
        return df
    if schema is None:
        return spark.read.format(fmt).options(**(options or {})).load(source)
    if check:
        options = strict_options(fmt, options)
        if fmt.lower() not in TEXT_FORMATS:
            check_each_file(data_files(spark, source, options), schema, fmt)
    return spark.read.format(fmt).options(**(options or {})).schema(schema).load(source)
