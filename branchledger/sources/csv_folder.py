"""Round-trip-safe CSV exports that preserve whitespace, quotes, newlines and numeric precision."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from branchledger.sources.files import SharedPath
from branchledger.sources.layers import Layer, output_path, prepare_overwrite
from branchledger.sources.workspace import new_scratch_path

SCHEMA_FILE = "_schema.ddl"
# Approximate width of a full-precision double. Only affects output file size.
BYTES_PER_FIELD = 20

# RFC 4180 with ISO dates. Nulls and empty strings are both written as empty fields.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class CsvLayer(Layer):
    """A layer that stores each export as a subdirectory of CSV files, each with a header.

    CSV is untyped, so each export stores its schema in a sidecar file. That file is written last
    and also serves as the completion marker.
    """

    root: str

    def path(self, table: str) -> str:
        return output_path(self.root, table)

    def read(self, table: str) -> DataFrame:
        """Read an export. Fields may contain newlines, so files are not splittable."""
        table_dir = SharedPath(self.spark, self.path(table))
        schema = StructType.fromDDL((table_dir / SCHEMA_FILE).read_text())
        reader = self.spark.read.schema(schema).options(**CSV_OPTIONS)
        return reader.csv(str(table_dir), mode="FAILFAST", multiLine=True)

    def replace(self, table: str, rows: DataFrame) -> None:
        table_dir = SharedPath(self.spark, self.path(table))
        writer = prepare_overwrite(str(table_dir), rows).write.mode("overwrite")
        writer.options(**CSV_OPTIONS, maxRecordsPerFile=_rows_per_file(rows)).csv(
            str(table_dir)
        )
        table_dir.create_file(SCHEMA_FILE, rows.schema.toDDL())


def open_export_layer(spark: SparkSession, root: str | None) -> CsvLayer:
    """Return a CSV layer at `root`, or at a new scratch path if `root` is None."""
    return CsvLayer(
        spark, new_scratch_path(spark, "exports") if root is None else str(root)
    )


def _rows_per_file(df: DataFrame) -> int:
    """Estimate the rows per input partition, capped by the session's `maxRecordsPerFile`."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    estimated_rows = max(
        1, sql_conf.filesMaxPartitionBytes() // (BYTES_PER_FIELD * len(df.columns))
    )
    max_records = sql_conf.maxRecordsPerFile()
    return min(estimated_rows, max_records) if max_records > 0 else estimated_rows
