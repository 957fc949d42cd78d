"""CSV extracts, written and read with a single dialect so that strings round-trip.

An extract is a folder of UTF-8 files, each with an upper-case header line. Fields are quoted only
when needed, with embedded quotes doubled. Nulls and empty strings are both written as an empty
field, which is read as null. Columns are matched by position, regardless of the header names.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.calendar import format_timestamp
from tillhouse.model.specs import TIME
from tillhouse.operators.frames import text_columns
from tillhouse.runtime.filesystem import Folder
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.sizing import repartition_to_all_cores
from tillhouse.runtime.threads import map_concurrently
from tillhouse.sources import catalog

# Limit file size: compressed and multi-line files are not splittable, so one task reads each.
ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Extracts are read only once, so cutting write time by a third is worth 20% larger files.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_BAD_RECORD = "_bad_record"


def extract_name(table: str) -> str:
    return f"{table.lower()}_data.csv"


def write_extract(df: DataFrame, folder: Folder, compress: bool = False) -> None:
    """Write ``df`` as a CSV extract, optionally gzip-compressed, overwriting any existing one."""
    timestamp_cols = [field.name for field in df.schema if field.dataType == TIME]
    formatted_df = df.withColumns(
        {name: format_timestamp(F.col(name)) for name in timestamp_cols}
    )
    writer = formatted_df.toDF(*(name.upper() for name in df.columns)).write
    writer.options(
        **_CSV_OPTIONS,
        **(_GZIP_OPTIONS if compress else {}),
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    writer.csv(folder.path, mode="overwrite", emptyValue="", lineSep="\n")


def read_extract(folder: Folder, schema: StructType) -> DataFrame:
    """Read a plain or compressed extract with ``schema``. A malformed record fails the job."""
    return _csv_reader(folder.spark, schema).csv(folder.path, schema, mode="FAILFAST")


def split_extract(folder: Folder, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Split an extract into valid typed rows and malformed records (``file_name``, ``record``)."""
    read_schema = StructType([*schema, StructField(_BAD_RECORD, StringType())])
    raw_df = _csv_reader(folder.spark, schema).csv(
        folder.path,
        read_schema,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_BAD_RECORD,
    )
    # Spark only validates the columns that a query reads, so materialize to parse them all once.
    parsed_df = materialize(raw_df.withColumn("_file", F.col("_metadata.file_name")))
    valid_df = parsed_df.where(F.isnull(_BAD_RECORD)).select(*schema.names)
    malformed_df = parsed_df.where(F.isnotnull(_BAD_RECORD))
    return valid_df, malformed_df.selectExpr(
        "_file AS file_name", f"{_BAD_RECORD} AS record"
    )


def read_header(folder: Folder) -> str:
    """Return the header line of an extract's first part file."""
    first_file = folder / folder.children("part-")[0]
    return folder.spark.read.text(first_file.path).first().value


def compress_extract(extract: Folder, schema: StructType, destination: Folder) -> None:
    """Copy an extract or a single CSV file to gzip files of bounded size, without casting."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = _csv_reader(extract.spark, schema).csv(
        extract.path, string_schema, mode="FAILFAST"
    )
    write_extract(raw_df, destination, compress=True)


def export_tables(database: str, root: Folder) -> list[str]:
    """Export each table in ``database`` as an extract under ``root`` and return the table names."""
    spark = root.spark

    def export_table(table: str) -> None:
        df = repartition_to_all_cores(catalog.read_table(spark, database, table))
        write_extract(df, root / extract_name(table))

    tables = catalog.list_tables(spark, database)
    map_concurrently(spark, export_table, tables)
    return tables


def _csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    # Only string columns can contain newlines. Without any, use Spark's faster single-line reader.
    return spark.read.options(**_CSV_OPTIONS, multiLine=bool(text_columns(schema)))
