"""One spelling for every name: places, facility types, equipment and specialties."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.functions import presence as P
from provena.plans.reports import name_key
from provena.plans.scorecard import facilities
from provena.sources.sinks import write_snapshot
from provena.sources.tables import Tables

FIELDS = {
    "facility_directory": ["address_city", "address_state", "address_country", "facility_type"],
    "facility_equipment": ["equipment_name"],
    "facility_specialties": ["specialty_name"],
}


def tables_with_names(t: Tables) -> dict[str, DataFrame]:
    """The tables whose names are standardised; repeated directory rows count once."""
    return {name: facilities(getattr(t, name)) if name == "facility_directory" else getattr(t, name) for name in FIELDS}


def standards(tables: dict[str, DataFrame]) -> DataFrame:
    """(field, value, standard, rows) of every stored value.

    Spellings that differ only in case or surrounding white space are one name.  Its standard is the spelling, without
    that space, that most rows hold, ties to the smallest.  Values are counted first, so later steps see each one once.
    """
    counts = [df.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("rows")).withColumn("field", F.lit(field))
              for table, df in tables.items() for field in FIELDS[table]]
    values = reduce(DataFrame.unionByName, counts).selectExpr(
        "field", "value", "rows", f"{name_key('value')} AS name", f"{P.strip('value')} AS spelling").filter("name <> ''")
    best = values.groupBy("field", "name", "spelling").agg(F.sum("rows").alias("n")).groupBy("field", "name").agg(
        F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("standard"))
    return values.join(best, ["field", "name"]).select("field", "value", "standard", "rows")


def standardized(df: DataFrame, fields: list[str], names: DataFrame) -> DataFrame:
    """``df`` with the standard in place of each value of ``fields``; NULL and blank values stay."""
    columns = df.columns
    for field in fields:
        known = names.filter(F.col("field") == field).select(F.col("value").alias(field), "standard")
        df = df.join(known, field, "left").withColumn(field, F.coalesce("standard", field)).select(*columns)
    return df


def standardize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored name with its standard spelling and the rows that hold it."""
    return standards(tables_with_names(Tables(spark, folder)))


def write_standardized(spark: SparkSession, folder: str, out_folder: str, run_id: str) -> str:
    """Job: write the tables with standard names, and the map of names, to ``out_folder``."""
    t = Tables(spark, folder)
    names = spark.read.parquet(
        write_snapshot(standards(tables_with_names(t)), f"{out_folder}/standard_names.parquet", run_id))
    for name, fields in FIELDS.items():
        write_snapshot(standardized(getattr(t, name), fields, names), f"{out_folder}/{name}.parquet", run_id)
    return out_folder
