"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import output_dir


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """`df` written once under the shared checkpoint folder and read back.

    Cuts the lineage before a result feeds several later steps: they neither
    recompute it nor depend on one executor's disk.
    """
    path = output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered_rows(df: DataFrame) -> DataFrame:
    """(row, document): each row of `df` whole, as one struct, with a number of its own.

    Operators that drop or change rows join their findings by this number, so
    missing and repeated ids and names of other columns do not matter. It says
    in which file and at which place a row lies, so a repeated task deals the
    same ones; a table that is not read from files is written first.
    """
    whole = F.struct(*(f"`{c}`" for c in df.columns)).alias("document")
    place = ["_metadata.file_path", "_metadata.row_index"]
    try:
        rows = df.select(whole, *place)
    except AnalysisException:
        rows = written(df.select(whole), "rows").select("document", *place)
    # One row a file.
    paths = sorted(r["file_path"] for r in rows.select("file_path").distinct().collect())
    files = df.sparkSession.createDataFrame(list(zip(paths, range(len(paths)))), "file_path string, file long")
    return rows.join(F.broadcast(files), "file_path").select((F.col("file") * F.lit(1 << 40) + F.col("row_index")).alias("row"), "document")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
