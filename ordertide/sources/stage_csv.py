"""CSV with a header row, for lossless round trips of tables between stages or external tools."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.functions.numbers import finite_or_null
from ordertide.settings import CSV_FILE_ROWS, get_setting
from ordertide.sources.files import overwrite_table

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    # An explicit line separator stops the parser from normalising line breaks inside quoted fields.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_stage_csv(df: DataFrame, folder: str) -> None:
    """Write CSV with nulls as empty fields and empty strings as ``""``. NaN and infinity become null."""
    finite_cols = {
        name: finite_or_null(F.col(name))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    # Multiline CSV files are not splittable, so cap the number of rows per file.
    max_rows = get_setting(df.sparkSession, CSV_FILE_ROWS)
    overwrite_table(
        df.withColumns(finite_cols),
        folder,
        "csv",
        maxRecordsPerFile=max_rows,
        **_CSV_OPTIONS
    )


def read_stage_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_stage_csv``, failing on a header mismatch or a malformed record."""
    # Spark always reads an empty field as null, as well as any string equal to nullValue.
    # A random sentinel that appears in no file preserves "" and all other strings.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(folder, multiLine=True, enforceSchema=False, mode="FAILFAST")
