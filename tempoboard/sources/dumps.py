"""Read and write CSV dumps of the game's tables.

A dump is UTF-8 CSV with a header row. Quotes inside a field are doubled, an empty field is
null and ``""`` is the empty string. Fields may contain line breaks, so files are not
splittable: dump a large table as a directory of files, each with its own header.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.sources.tables import MissingTableError
from tempoboard.storage import files
from tempoboard.storage.spec import TableSpec

RAW_RECORD = "raw_record"

_EXACT_DECIMAL_TYPE = "decimal(38,0)"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_dump_path(dump_dir: str, spec: TableSpec) -> str:
    """Return the path of a table's dump, which may be a file or a directory."""
    return f"{dump_dir}/{spec.name}.csv"


def write_dump(df: DataFrame, path: str) -> None:
    """Append rows to a dump directory."""
    df.write.options(**_CSV_OPTIONS, nullValue="", emptyValue='""').csv(
        path, mode="append"
    )


def read_dump(spark: SparkSession, dump_dir: str, spec: TableSpec) -> DataFrame:
    """Read a dump with the table's schema, capturing malformed records in ``raw_record``.

    A header mismatch fails the job that evaluates the result. Materialize all columns before
    selecting a subset, because Spark validates only the columns that a query selects.
    """
    path = get_dump_path(dump_dir, spec)
    reader = spark.read.schema(f"{spec.ddl}, {RAW_RECORD} string").options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=RAW_RECORD,
        # Spark reads both empty fields and text equal to nullValue as null, quoted or not.
        # Use a sentinel that appears in no dump so that only empty fields become null.
        nullValue=uuid.uuid4().hex,
    )
    df = reader.csv(path) if files.exists(spark, path) else None
    if df is None or not df.inputFiles():
        raise MissingTableError(f"The dump of {spec.name} is missing from {dump_dir}")
    return df


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column for reconciliation with the source database.

    ``control_total`` is the sum of an integer column, the UTF-8 byte count of a string column, or
    the distinct count of a floating-point column, whose sum would depend on row order.
    """

    def build_column_stats(name: str, dtype: str) -> Column:
        if dtype == "double":
            control_total = df.agg(
                F.count_distinct(name).cast(_EXACT_DECIMAL_TYPE)
            ).scalar()
        else:
            value_expr = f"octet_length(`{name}`)" if dtype == "string" else f"`{name}`"
            control_total = F.expr(
                f"coalesce(sum(CAST({value_expr} AS {_EXACT_DECIMAL_TYPE})), 0)"
            )
        base_fields = [F.lit(name).alias("column_name"), F.count(name).alias("filled")]
        return F.struct(*base_fields, control_total.alias("control_total"))

    column_stats = F.array(
        *[build_column_stats(name, dtype) for name, dtype in df.dtypes]
    )
    return (
        df.agg(F.count("*").alias("loaded_rows"), column_stats.alias("columns"))
        .select("loaded_rows", F.inline("columns"))
        .withColumn("null_values", F.col("loaded_rows") - F.col("filled"))
        .drop("filled")
    )
