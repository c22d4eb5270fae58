"""Table scans that are independent of file layout (flat or partitioned), file selection and writer.

This module works around three limitations of Spark's reader. It drops partition columns when given a list of files.
It infers partition column types, so the champion "007" becomes a number and the outcome "true" a string. It also
cannot merge files with different numeric types, which pandas produces when one file contains a missing value.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import islice
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from matchmill.functions.columns import quoted
from matchmill.operators.unions import union_with_type_widening
from matchmill.sources.folders import DataFile, Folder
from matchmill.sources.formats import READ_OPTIONS

# Listing on the driver takes several file system calls per file, so tables with more files are listed by a Spark job.
MAX_FILES_ASKED_FOR = 32


def list_data_files(spark: SparkSession, location: str) -> list[DataFile]:
    """List the data files of the table at ``location`` without opening them."""
    table = Folder(spark, location)
    if (
        len(first_files := list(islice(table.files_in(), MAX_FILES_ASKED_FOR + 1)))
        <= MAX_FILES_ASKED_FOR
    ):
        return first_files
    listing_df = spark.read.load(table.location, "binaryFile", recursiveFileLookup=True)
    file_statuses = listing_df.select(
        "path", "length", F.unix_millis("modificationTime")
    ).collect()
    return [
        DataFile(path.removeprefix(f"{table.location}/"), *metadata)
        for path, *metadata in file_statuses
    ]


def partition_columns(table: Folder) -> list[str]:
    """Return the table's partition columns, parsed from its ``<column>=<value>`` directory names."""
    first = next(table.files_in(), None)
    return (
        [
            unquote(part.partition("=")[0])
            for part in first.name.split("/")[:-1]
            if "=" in part
        ]
        if first
        else []
    )


def infer_merged_schema(spark: SparkSession, location: str) -> StructType | None:
    """Return the merged Parquet schema at ``location``, normalized by `bare`, or None if column types conflict."""
    df = _try_load_merged(lambda _: spark.read.parquet(location, mergeSchema=True), ())
    return None if df is None else bare(df.schema)


def bare(schema: StructType) -> StructType:
    """Strip column metadata and make all fields nullable, so that schemas from different writers can be compared."""
    return StructType(
        [StructField(field.name, field.dataType) for field in schema]
    ).toNullable()


def scan_table(
    spark: SparkSession,
    location: str,
    declared_schema: StructType | None = None,
    files: Sequence[DataFile] = (),
    schema: StructType | None = None,
) -> DataFrame:
    """Read a table, or only the given files, in the format indicated by the extension of ``location``.

    The schema is inferred unless ``schema`` is given. Partition columns take their type and position from
    ``declared_schema``, and void columns are cast to their declared type. Numeric types that differ between files are
    widened; a column that is a string in one file and numeric in another raises an error.
    """
    table = Folder(spark, location)
    file_format = location.rpartition(".")[2]
    partition_cols = partition_columns(table)
    fields = {field.name: field for field in declared_schema or ()}
    options = READ_OPTIONS[file_format] | (
        {"basePath": location} if partition_cols else {}
    )

    def load_files(
        data_files: Sequence[DataFile], read_schema: StructType | None = schema
    ) -> DataFrame:
        paths = [file.under(location) for file in data_files] or [location]
        df = spark.read.load(paths, file_format, read_schema, **options)
        if not (retyped_cols := fields.keys() & partition_cols):
            return df
        typed_schema = StructType(
            [
                fields[field.name] if field.name in retyped_cols else field
                for field in df.schema
            ]
        )
        column_order = [column for column in df.columns if column not in retyped_cols]
        for position, column in enumerate(fields):
            if column in retyped_cols:
                column_order.insert(position, column)
        return spark.read.load(paths, file_format, typed_schema, **options).select(
            *map(quoted, column_order)
        )

    if (df := _try_load_merged(load_files, files)) is None:
        files_by_schema = _group_files_by_schema(
            load_files, sorted(files or table.files_in())
        )
        df = union_with_type_widening(
            load_files(group, file_schema)
            for file_schema, group in files_by_schema.items()
        )
    void_cols = [
        name for name, dtype in df.dtypes if dtype == "void" and name in fields
    ]
    return (
        df.withColumns(
            {name: F.lit(None).cast(fields[name].dataType) for name in void_cols}
        )
        if void_cols
        else df
    )


def _try_load_merged(
    load: Callable[..., DataFrame], files: Sequence[DataFile]
) -> DataFrame | None:
    try:
        return load(files)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        return None


def _group_files_by_schema(
    load: Callable[..., DataFrame], files: list[DataFile]
) -> dict[StructType, list[DataFile]]:
    """Split files with conflicting types into mergeable groups. Bisection isolates a few outliers in few reads."""
    files_by_schema = defaultdict(list)
    conflicting_groups = [files]
    while conflicting_groups:
        group = conflicting_groups.pop()
        for half in (group[: len(group) // 2], group[len(group) // 2 :]):
            df = _try_load_merged(load, half)
            if df is None:
                conflicting_groups.append(half)
            else:
                files_by_schema[df.schema] += half
    return files_by_schema
