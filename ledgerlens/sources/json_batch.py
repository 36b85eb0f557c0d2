"""Batch folders of JSON files under wire names (CustomerID, Timestamp, ...).

Two layouts:

array  one folder per batch, `<root>/<batch_id>/<table>.json`, each an indented JSON array in row
       order, as upstream systems deliver a day's data. row_no is the row's exact 0-based position in
       the file. Large files are shared by many tasks (see `json_arrays`).
lines  JSON Lines under `<root>/<table>/batch_id=<b>/`, with row_no written as RowNo: the layout the sink writes.

In arrays a value must have the JSON type of its column: "77" is no number and 12 no text. A mistyped value
becomes null without losing its row or the rest of the file; absent fields are null and extra fields are
ignored. A file that is cut off or no array yields no rows and is reported as malformed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import iso_text, parse_iso
from ledgerlens.schemas import BATCH_TABLES, TABLES, TableSpec
from ledgerlens.sources.json_arrays import read_elements
from ledgerlens.sources.workspace import Workspace

ROW_NO_WIRE = "RowNo"


def _text_schema(spec: TableSpec) -> T.StructType:
    return T.StructType([T.StructField(c.wire, T.StringType(), True) for c in spec.columns])


def _typed(spec: TableSpec, field: Column) -> list[Column]:
    """Our columns and types from a struct of wire-named text fields."""
    cols = []
    for c in spec.columns:
        raw = field[c.wire]
        value = parse_iso(raw) if isinstance(c.dtype, T.TimestampNTZType) else raw.try_cast(c.dtype)
        cols.append(value.alias(c.name))
    return cols


def _list_dirs(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())


def _make_dir(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


# JSON types that a column takes, by the start of the type's name.
JSON_TYPES = {T.LongType: ("BIGINT",), T.DecimalType: ("BIGINT", "DECIMAL", "DOUBLE"), T.BooleanType: ("BOOLEAN",)}


def _of_json_type(spec: TableSpec, record: Column) -> list[Column]:
    """Our columns from a parsed JSON object, null where the JSON type is not the column's."""
    cols = []
    for c in spec.columns:
        path = f"$.{c.wire}"
        found = F.schema_of_variant(F.try_variant_get(record, path, "variant"))
        fits = reduce(lambda a, b: a | b, [found.startswith(t) for t in JSON_TYPES.get(type(c.dtype), ("STRING",))])
        as_type = "string" if isinstance(c.dtype, T.TimestampNTZType) else c.dtype.simpleString()
        value = F.when(fits, F.try_variant_get(record, path, as_type))
        cols.append((parse_iso(value) if isinstance(c.dtype, T.TimestampNTZType) else value).alias(c.name))
    return cols


def _array_rows(spark: SparkSession, root: str, spec: TableSpec, workspace: Workspace, batch_ids: list[int] | None = None) -> DataFrame:
    """The rows of `<root>/<batch>/<table>.json` with batch_id and row_no, and one without row_no for a file without rows;
    `readable` is false where the file is malformed."""
    folders = [f"{root}/*"] if batch_ids is None else [f"{root}/{b}" for b in batch_ids]
    records = read_elements(spark, folders, f"{spec.name}.json", workspace)
    parsed = records.withColumn("record", F.try_parse_json("record"))
    return parsed.select(*_of_json_type(spec, F.col("record")), "batch_id", "row_no", "readable")


def read_array_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of every batch folder, rows in file order with row_no their position in the file."""
    rows = _array_rows(spark, root, TABLES[table], Workspace(spark, purpose="json"))
    return rows.filter("row_no IS NOT NULL").drop("readable")


def batch_folders(spark: SparkSession, root: str) -> list[int]:
    return [int(d) for d in _list_dirs(spark, root) if d.isdigit()]


def read_array_batches(spark: SparkSession, root: str, workspace: Workspace, batch_ids: list[int] | None = None
                       ) -> tuple[dict[str, DataFrame], DataFrame]:
    """All tables of the batch folders (all, or `batch_ids`), and per batch and table the file's status (ok, missing or
    malformed) with the rows read. The rows are written to the workspace."""
    ids = batch_folders(spark, root) if batch_ids is None else list(batch_ids)
    parsed = {s.name: workspace.stash(_array_rows(spark, root, s, workspace, ids), f"json-{s.name}") for s in BATCH_TABLES}
    found = reduce(DataFrame.unionByName, [
        df.groupBy("batch_id").agg(F.bool_and("readable").alias("readable"), F.count("row_no").alias("n_rows"))
        .withColumn("table_name", F.lit(name)) for name, df in parsed.items()])
    grid = spark.createDataFrame([(b, s.name) for b in ids for s in BATCH_TABLES], "batch_id int, table_name string")
    status = F.when(F.col("readable"), "ok").when(~F.col("readable"), "malformed").otherwise("missing")
    report = grid.join(found, on=["batch_id", "table_name"], how="left").select(
        "batch_id", "table_name", status.alias("status"), F.coalesce("n_rows", F.lit(0).cast("long")).alias("n_rows"))
    return {name: df.filter("row_no IS NOT NULL").drop("readable") for name, df in parsed.items()}, report


def array_file_status(spark: SparkSession, root: str) -> DataFrame:
    """Per batch folder and table: status ok, missing or malformed, and the rows read (0 unless ok)."""
    return read_array_batches(spark, root, Workspace(spark, purpose="json-status"))[1]


def wire_columns(spec: TableSpec) -> list[Column]:
    out = []
    for c in spec.columns:
        value = iso_text(c.name) if isinstance(c.dtype, T.TimestampNTZType) else F.col(c.name)
        out.append(value.alias(c.wire))
    return out


def write_lines(batch: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write every table as JSON Lines under wire names, one folder per table and batch, keeping
    explicit nulls, ISO timestamps and two-decimal amounts; row_no goes out as RowNo."""
    paths = {}
    spark = batch[BATCH_TABLES[0].name].sparkSession
    for spec in BATCH_TABLES:
        path = f"{root}/{spec.name}"
        (batch[spec.name].select(*wire_columns(spec), F.col("row_no").alias(ROW_NO_WIRE), "batch_id")
         .write.mode("errorifexists").option("ignoreNullFields", "false").partitionBy("batch_id").json(path))
        paths[spec.name] = path
    ids = reduce(DataFrame.union, [batch[spec.name].select("batch_id") for spec in BATCH_TABLES]).dropna().distinct().collect()
    for path in paths.values():  # a batch without rows in a table still gets its folder
        for row in ids:
            _make_dir(spark, f"{path}/batch_id={row.batch_id}")
    return paths


def read_lines_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table written by `write_lines`, with the declared schema and our column names."""
    spec = TABLES[table]
    schema = T.StructType(_text_schema(spec).fields + [T.StructField(ROW_NO_WIRE, T.StringType(), True),
                                                       T.StructField("batch_id", T.IntegerType(), True)])
    df = spark.read.schema(schema).json(f"{root}/{spec.name}")
    return df.select(*_typed(spec, F.struct(*[F.col(c.wire) for c in spec.columns])), "batch_id",
                     F.col(ROW_NO_WIRE).try_cast("long").alias("row_no"))
