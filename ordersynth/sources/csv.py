"""Lossless reading and writing of standard CSV.

Quotes are escaped by doubling, backslashes and whitespace are literal, and line breaks are kept
inside quoted values. An empty field is null and a quoted empty field is the empty string.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_csv, lit
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from ordersynth.operators.ids import sort_evenly
from ordersynth.sources.files import StoragePath

_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Spark reads nullValue (by default the empty string) as null even when it is quoted. This sentinel
# of Unicode noncharacters only overrides that default and is never written.
_SENTINEL_TEXT = "\uffff\ufffe\uffff"


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    names: Sequence[str] | None = None,
    schema: StructType | str | None = None,
    infer: bool = False,
    multiline: bool = True,
    line_end: str | None = None,
    escape: str = '"',
    keep_blank_lines: bool = False,
) -> DataFrame:
    """Read a CSV file or a directory of CSV files.

    A header is expected unless ``names`` is given, which names the leading columns by position.
    Columns are strings unless a ``schema`` is given, in which case a malformed record fails the
    read, or ``infer`` is set, which infers numeric types from all values. Files with mismatched
    headers are rejected.

    A ``multiline`` file is not splittable, so parallelism is limited by the file count; disable it
    to split large files with no quoted line breaks. ``line_end`` is detected from each file's first
    line break unless given. ``escape`` is the character that escapes a quote inside a quoted value;
    files written with Spark's defaults use a backslash.

    Blank lines are skipped by default. In a single-column file they represent nulls, so
    ``keep_blank_lines`` reads every line as a record. It requires headerless, non-``multiline``
    input that is read as strings.
    """
    escape_options = {"escape": escape, "charToEscapeQuoteEscaping": escape}
    dialect = _DIALECT | escape_options | {"nullValue": _SENTINEL_TEXT}
    if keep_blank_lines:
        if names is None or multiline or infer or schema is not None:
            raise ValueError(
                "blank lines can be kept only in single-line text without a header"
            )
        return _parse_lines(spark.read.text(path, lineSep=line_end), names, dialect)
    reader = spark.read.options(
        **dialect,
        header=names is None,
        multiLine=multiline,
        enforceSchema=False,
        mode="PERMISSIVE" if schema is None else "FAILFAST",
    )
    if schema is None and infer:
        schema = _non_numeric_to_string(
            reader.csv(path, lineSep=line_end, inferSchema=True).schema
        )
    df = reader.csv(path, schema=schema, lineSep=line_end)
    if names is None:
        return df
    if not df.columns:
        return df.select(*(lit(None).cast("string").alias(name) for name in names))
    if len(df.columns) < len(names):
        raise ValueError(
            f"{path} has {len(df.columns)} columns, but {len(names)} are needed"
        )
    return df.select(*df.columns[: len(names)]).toDF(*names)


def write_csv(
    df: DataFrame,
    path: str,
    *,
    order_by: Sequence[str] = (),
    single_file: bool = False,
    header: bool = True,
) -> None:
    """Write a directory of CSV files, overwriting any previous or partial export.

    With ``order_by``, rows are globally sorted across the files in filename order. ``single_file``
    writes everything in one task, so it is only suitable for small exports.
    """
    StoragePath(df.sparkSession, path).require_replaceable()
    if single_file:
        df = df.repartition(1)
        df = df.sortWithinPartitions(*order_by) if order_by else df
    elif order_by:
        df = sort_evenly(df, order_by)
    writer = df.write.options(**_DIALECT, timestampNTZFormat=_TIME_FORMAT)
    writer.csv(path, mode="overwrite", header=header, lineSep="\n")


def write_sorted_csv(
    df: DataFrame, path: str, sorted_by: Sequence[str], *, single_file: bool = False
) -> None:
    """Write pre-sorted rows with :func:`write_csv`, re-sorting only for single-file output."""
    write_csv(
        df, path, order_by=sorted_by if single_file else (), single_file=single_file
    )


def _parse_lines(
    lines: DataFrame, names: Sequence[str], dialect: Mapping[str, object]
) -> DataFrame:
    schema_ddl = ", ".join(f"_{position} string" for position in range(len(names)))
    options = {name: str(value) for name, value in dialect.items()}
    records = lines.select(from_csv("value", lit(schema_ddl), options).alias("record"))
    return records.select("record.*").toDF(*names)


def _non_numeric_to_string(inferred_schema: StructType) -> StructType:
    """Replace inferred non-numeric types, such as dates, timestamps and booleans, with string."""
    return StructType(
        [
            (
                field
                if isinstance(field.dataType, NumericType)
                else StructField(field.name, StringType())
            )
            for field in inferred_schema
        ]
    )
