"""Reading the raw tables and writing results.

Raw tables are Parquet files named after the table inside one folder.  Readers
take an optional schema; with one, the read fails fast on a type change rather
than inferring.  Writers go through Spark's data sources so that any Hadoop
URI (local, HDFS, object store) works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """One raw table; with ``schema`` the declared types are enforced on read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_csv(spark: SparkSession, path: str, encoding: str = "UTF-8", schema: T.StructType | None = None,
             multiline: bool = False) -> DataFrame:
    """CSV with a header row; empty fields are null; types inferred unless a schema is given."""
    reader = (spark.read.option("header", True).option("encoding", encoding).option("escape", '"')
              .option("multiLine", multiline))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None, multiline: bool = False) -> DataFrame:
    """JSON Lines by default; ``multiline=True`` reads files holding one array of records."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the versions ``v=<number>`` that stand under ``root``, complete or not."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    return sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit())


def next_version(spark: SparkSession, root: str) -> str:
    """Where the next version under ``root`` goes.  Earlier ones stay, so nothing that a reader has open is removed."""
    return f"{root}/v={max(versions(spark, root), default=-1) + 1}"


def newest_version(spark: SparkSession, root: str) -> str:
    """The newest version under ``root`` that was written to its end."""
    files = spark._jvm.org.apache.hadoop.fs.Path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    for number in reversed(versions(spark, root)):
        if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{root}/v={number}/_SUCCESS")):
            return f"{root}/v={number}"
    raise FileNotFoundError(f"no complete version under {root}")


def write_json_feed(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON Lines as the newest version of the record feed at ``path``; returns the version's folder."""
    version = next_version(df.sparkSession, path)
    df.write.option("ignoreNullFields", False).json(version)
    return version


def flatten_lists_to_json(df: DataFrame) -> DataFrame:
    """Arrays and structs become JSON text, since CSV cells hold only scalars."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f"`{field.name}`")).alias(field.name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """UTF-8 CSV with a header, list cells written as JSON text; by default fails if ``path`` exists."""
    (flatten_lists_to_json(df).write.mode(mode).option("header", True).option("encoding", "UTF-8")
     .csv(path))
    return path


def write_table(df: DataFrame, table: str, location: str, mode: str = "errorifexists") -> str:
    """Load ``df`` into a warehouse table stored at ``location``; by default fail if it exists."""
    df.write.mode(mode).format("parquet").option("path", location).saveAsTable(table)
    return table


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Parquet at ``path``; by default fails if it exists."""
    df.write.mode(mode).parquet(path)
    return path


def scan_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Bytes of the files under ``root`` (recursively), skipping names that start with a dot."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(root))
    name = F.element_at(F.split("path", "/"), -1)
    return files.filter(~name.startswith("."))
