"""File sources: headed CSV, typed seeds, parquet read in place and JSON-lines document exports."""

from __future__ import annotations

import csv
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def csv_load(spark: SparkSession, path: str, schema: str | StructType | None = None,
             options: dict | None = None) -> DataFrame:
    """Load a headed CSV extract. With a schema the types are fixed; without one they are
    inferred (an extra pass over the data, so only for exploration). Empty fields read as NULL;
    ``options`` carries format settings such as the timestamp pattern of the extract."""
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def seed_load(spark: SparkSession, path: str, column_types: str | StructType) -> DataFrame:
    """Load a small versioned lookup CSV kept in shared storage, with declared column types."""
    return csv_load(spark, path, column_types)


def packaged_seed(spark: SparkSession, name: str, column_types: str) -> DataFrame:
    """Load a seed CSV that ships inside this package (``martkit/plans/seeds/<name>.csv``).

    Seeds are small by definition, so the file is parsed on the driver and turned into a
    DataFrame with the declared types; joins against it are broadcast."""
    text = resources.files("martkit.plans").joinpath("seeds", f"{name}.csv").read_text("utf-8")
    rows = list(csv.reader(text.splitlines()))
    header, body = rows[0], [tuple(v if v != "" else None for v in r) for r in rows[1:] if r]
    df = spark.createDataFrame(body, schema=", ".join(f"{c} string" for c in header))
    types = dict(part.strip().split(" ", 1) for part in column_types.split(","))
    return df.selectExpr(*[f"cast({c} as {types.get(c, 'string')}) as {c}" for c in header])


def parquet_scan(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Read external parquet in place as a source."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def jsonl_load(spark: SparkSession, path: str, schema: str | StructType,
               corrupt_column: str | None = None) -> DataFrame:
    """Read JSON-lines document exports with a declared schema (no inference pass).

    With ``corrupt_column`` the raw text of lines that do not parse is kept there instead of
    failing the read, so bad documents can be quarantined."""
    reader = spark.read.schema(schema)
    if corrupt_column:
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    return reader.json(path)
