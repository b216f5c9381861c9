"""Readers and writers for the retail tables.

Tables are read by name from a folder that holds one Parquet file (or
folder) per table, or from headed CSV files. Columns are always taken by
name and cast to the declared schema, so column order and extra columns in
the files do not matter, and filters and projections still reach the scan.
"""

from __future__ import annotations

import os
import re
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sources import schemas

_CAMEL_1 = re.compile(r"([a-z0-9])([A-Z])")
_CAMEL_2 = re.compile(r"([A-Z]+)([A-Z][a-z])")
_NON_WORD = re.compile(r"[^0-9a-zA-Z]+")


def snake_case(name: str) -> str:
    """Lower snake case form of a column name: 'HouseholdKey' -> 'household_key'."""
    out = _CAMEL_2.sub(r"\1_\2", name)
    out = _CAMEL_1.sub(r"\1_\2", out)
    out = _NON_WORD.sub("_", out).strip("_").lower()
    if not out:
        out = "x"
    if out[0].isdigit():
        out = "x" + out
    return out


def clean_names(df: DataFrame) -> DataFrame:
    """Rename every column to unique lower snake case; repeats get the first free of _2, _3, ..."""
    names: list[str] = []
    for raw in df.columns:
        base = name = snake_case(raw)
        n = 1
        while name in names:
            n += 1
            name = f"{base}_{n}"
        names.append(name)
    return df.toDF(*names)


def conform(df: DataFrame, schema: T.StructType, malformed: str | None = None) -> DataFrame:
    """Select the schema's columns by name and cast them to its types.

    A column missing from the input is an error: the declared schema is the
    contract of the table. A value that its type cannot hold becomes null;
    with `malformed`, a column of that name lists the columns where this happened.
    """
    have = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in have]
    if missing:
        raise ValueError(f"input lacks required columns {missing}; has {df.columns}")
    raw = {f.name: F.col(have[f.name.lower()]) for f in schema.fields}
    typed = {f.name: raw[f.name].try_cast(f.dataType) for f in schema.fields}
    columns = [c.alias(name) for name, c in typed.items()]
    if malformed:
        lost = [F.when(raw[n].isNotNull() & typed[n].isNull(), F.lit(n)) for n in typed]
        columns.append(F.array_compact(F.array(*lost)).alias(malformed))
    return df.select(*columns)


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` under `base_dir` (a .parquet file or folder)."""
    candidate = os.path.join(base_dir, f"{name}.parquet")
    if "://" in base_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(base_dir, name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the retail tables with its declared schema.

    The schema is handed to the Parquet reader, which matches columns by
    name; only the columns a query uses are read, and its filters are pushed
    into the scan.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a file as stored, with its own column names and types."""
    if fmt == "csv":
        return spark.read.csv(path, header=True, inferSchema=False)
    return spark.read.format(fmt).load(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = False
) -> DataFrame:
    """Load a headed CSV file, names cleaned to snake case.

    With `schema`, columns are matched by cleaned name and cast; otherwise
    types are inferred when `infer` is set, or kept as text.
    """
    raw = spark.read.csv(path, header=True, inferSchema=infer and schema is None)
    cleaned = clean_names(raw)
    return conform(cleaned, schema) if schema is not None else cleaned


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder (one file per partition)."""
    df.write.mode("overwrite").option("header", True).csv(path)


class Tables:
    """Lazy access to the retail tables of one folder.

    Each property reads its table once per object with the declared schema.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def basket_lines(self) -> DataFrame:
        return self.read("basket_lines")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def promotions(self) -> DataFrame:
        return self.read("promotions")

    @cached_property
    def campaigns(self) -> DataFrame:
        return self.read("campaigns")

    @cached_property
    def coupons(self) -> DataFrame:
        return self.read("coupons")

    @cached_property
    def campaign_targets(self) -> DataFrame:
        return self.read("campaign_targets")

    @cached_property
    def redemptions(self) -> DataFrame:
        return self.read("redemptions")

    @cached_property
    def demographics(self) -> DataFrame:
        return self.read("demographics")


def null_safe_key(*cols: str) -> Column:
    """One struct column over `cols`; equal structs group together, nulls included."""
    return F.struct(*[F.col(c) for c in cols])
