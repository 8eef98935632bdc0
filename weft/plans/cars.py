"""Jobs over nested car records: ordered field updates by dotted path,
flattening, and counts by nested fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.nested import remove_nested, select_paths, update_nested
from weft.sources.files import read_table

CAR_LEAVES = ["car.brand", "car.model", "car.transmission.wheel_drive", "car.transmission.gear_box",
              "owner.first_name", "owner.last_name"]


def default_updates() -> list[tuple[str, Column]]:
    """The standard correction batch for car records: a brand, a drive, a
    new colour, the owner's names and a new engine power field."""
    return [
        ("car.brand", F.lit("varsko")),
        ("car.transmission.wheel_drive", F.lit("all")),
        ("car.color", F.lit("black")),
        ("owner.first_name", F.lit("Tarin")),
        ("owner.last_name", F.lit("Volkar")),
        ("car.engine.power", F.lit(150).cast("int")),
    ]


#: fields that leave the records before they are passed on; not every record
#: type has an engine
UNNEEDED_FIELDS = ("owner.last_name", "car.transmission.gear_box", "car.engine.power")


def flatten_car_fields(cars: DataFrame) -> DataFrame:
    """``car_id`` plus every car and owner leaf as a flat column."""
    return select_paths(cars, ["car_id"] + CAR_LEAVES)


def cars_by_brand_and_drive(cars: DataFrame) -> DataFrame:
    """Rows per exact (brand, wheel drive), NULLs as their own groups."""
    flat = select_paths(cars, ["car.brand", "car.transmission.wheel_drive"])
    return flat.groupBy("brand", "wheel_drive").agg(F.count(F.lit(1)).alias("cars"))


def owner_fleet(cars: DataFrame) -> DataFrame:
    """Per owner (first and last name, NULLs as their own groups): cars and
    distinct non-NULL brands and models, to find owners of several cars.

    Only the four leaves read are taken from the nested columns, so the scan
    reads just those fields; distinct counts are planned as partial
    aggregations, so an owner of very many cars is never gathered whole.
    """
    flat = select_paths(cars, ["owner.first_name", "owner.last_name", "car.brand", "car.model"])
    return flat.groupBy("first_name", "last_name").agg(
        F.count(F.lit(1)).alias("cars"), F.count_distinct("brand").alias("brands"),
        F.count_distinct("model").alias("models"))


def run_update_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return update_nested(read_table(spark, data_dir, "car_records"), default_updates())


def run_remove_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_nested(read_table(spark, data_dir, "car_records"), UNNEEDED_FIELDS)


def run_flatten_car_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_car_fields(read_table(spark, data_dir, "car_records"))


def run_cars_by_brand_and_drive(spark: SparkSession, data_dir: str) -> DataFrame:
    return cars_by_brand_and_drive(read_table(spark, data_dir, "car_records"))


def run_owner_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    return owner_fleet(read_table(spark, data_dir, "car_records"))


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

FLATTEN_CAR_FIELDS_SQL = """
SELECT car_id, car.brand AS brand, car.model AS model, car.transmission.wheel_drive AS wheel_drive,
       car.transmission.gear_box AS gear_box, owner.first_name AS first_name, owner.last_name AS last_name
FROM car_records
"""

CARS_BY_BRAND_AND_DRIVE_SQL = """
SELECT car.brand AS brand, car.transmission.wheel_drive AS wheel_drive, count(*)::BIGINT AS cars
FROM car_records GROUP BY 1, 2
"""

OWNER_FLEET_SQL = """
SELECT owner.first_name AS first_name, owner.last_name AS last_name, count(*)::BIGINT AS cars,
       count(DISTINCT car.brand)::BIGINT AS brands, count(DISTINCT car.model)::BIGINT AS models
FROM car_records GROUP BY 1, 2
"""

UPDATED_CARS_SQL = """
SELECT car_id,
       struct_pack(brand := 'varsko', model := car.model,
                   transmission := struct_pack(wheel_drive := 'all', gear_box := car.transmission.gear_box),
                   color := 'black', engine := struct_pack(power := 150::INTEGER)) AS car,
       struct_pack(first_name := 'Tarin', last_name := 'Volkar') AS owner
FROM car_records
"""

REMAINING_CAR_FIELDS_SQL = """
SELECT car_id,
       CASE WHEN car IS NOT NULL THEN struct_pack(brand := car.brand, model := car.model, transmission :=
           CASE WHEN car.transmission IS NOT NULL
                THEN struct_pack(wheel_drive := car.transmission.wheel_drive) END) END AS car,
       CASE WHEN owner IS NOT NULL THEN struct_pack(first_name := owner.first_name) END AS owner
FROM car_records
"""
