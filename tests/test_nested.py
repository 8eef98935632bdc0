"""Ordered nested-field updates by dotted path."""

from __future__ import annotations

from pyspark.sql import functions as F

from weft.operators.nested import remove_nested, update_nested
from weft.plans import cars

SCHEMA = ("car_id bigint, car struct<brand:string,model:string,"
          "transmission:struct<wheel_drive:string,gear_box:string>>, "
          "owner struct<first_name:string,last_name:string>")


def test_standard_updates(spark):
    df = spark.createDataFrame([(1, ("bmw", "220i", ("rear", "automatic")), None),
                                (2, None, ("A", "B"))], SCHEMA)
    out = update_nested(df, cars.default_updates())
    assert out.schema.simpleString() == (
        "struct<car_id:bigint,car:struct<brand:string,model:string,transmission:struct<wheel_drive:string,"
        "gear_box:string>,color:string,engine:struct<power:int>>,owner:struct<first_name:string,last_name:string>>")
    rows = {r.car_id: r for r in out.collect()}
    assert rows[1].car.asDict(recursive=True) == {
        "brand": "varsko", "model": "220i", "transmission": {"wheel_drive": "all", "gear_box": "automatic"},
        "color": "black", "engine": {"power": 150}}
    assert rows[1].owner.asDict() == {"first_name": "Tarin", "last_name": "Volkar"}
    assert rows[2].car.asDict(recursive=True) == {
        "brand": "varsko", "model": None, "transmission": {"wheel_drive": "all", "gear_box": None},
        "color": "black", "engine": {"power": 150}}


def test_scalar_promotion_top_level_and_order(spark):
    df = spark.createDataFrame([(1, ("bmw", "220i", ("rear", "auto")), ("A", "B"))], SCHEMA)
    out = update_nested(df, [("car.model.code", F.lit(7)), ("car_id", F.lit(5).cast("bigint")),
                             ("extra", F.lit("x")), ("car.brand", F.lit(1)),
                             ("car.brand", F.col("car.brand") + 1)])
    row = out.collect()[0]
    assert row.car.model.code == 7
    assert row.car.brand == 2
    assert row.car_id == 5 and row.extra == "x"
    assert [f.name for f in out.schema["car"].dataType.fields] == ["brand", "model", "transmission"]


def test_flatten_and_counts(spark):
    df = spark.createDataFrame([(1, ("bmw", "m", None), None), (2, ("bmw", "n", ("4x4", "6")), None),
                                (3, None, None)], SCHEMA)
    flat = {r.car_id: r for r in cars.flatten_car_fields(df).collect()}
    assert flat[1].wheel_drive is None and flat[3].brand is None and flat[2].gear_box == "6"
    counts = {(r.brand, r.wheel_drive): r.cars for r in cars.cars_by_brand_and_drive(df).collect()}
    assert counts == {("bmw", None): 1, ("bmw", "4x4"): 1, (None, None): 1}


def test_remove_nested_fields(spark):
    df = spark.sql("""SELECT 1 AS id, named_struct('x', 1, 'in', named_struct('a', 'p', 'b', 'q')) AS s, array(1) AS l
                      UNION ALL SELECT 2, NULL, NULL
                      UNION ALL SELECT 3, named_struct('x', 3, 'in', named_struct('a', NULL, 'b', 'q')), NULL""")
    paths = ["s.in.b", "s.none", "none.x", "l.x", "id.x", "s.x.y"]
    once = remove_nested(df, paths)
    assert once.schema.simpleString() == "struct<id:int,s:struct<x:int,in:struct<a:string>>,l:array<int>>"
    rows = {r.id: r.s for r in once.collect()}
    assert rows[2] is None and rows[1]["in"].a == "p" and rows[3]["in"] is not None and rows[3]["in"].a is None
    for same in (remove_nested(df, paths[::-1]), remove_nested(once, paths)):
        assert same.schema == once.schema and same.collect() == once.collect()
    # a struct that loses its last field goes, and so does the one around it
    assert remove_nested(df, ["s.in.a", "S.IN.b"]).schema["s"].dataType.names == ["x"]
    assert remove_nested(df, ["s.in.a", "s.x", "s.in.b", "l"]).columns == ["id"]
    assert remove_nested(df, ["s.in", "s.in.a"]).schema["s"].dataType.names == ["x"]
