"""Properties checked on generated inputs: random grouping keeps every value
whatever the partitioning, breadth-first search equals a plain search,
nested updates equal a dictionary model, the two genre layouts count the
same, and keyed loads are idempotent."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weft.operators.graph import bfs
from weft.operators.grouping import random_groups
from weft.operators.nested import update_nested
from weft.operators.relational import upsert_by_key
from weft.plans import movies

FEW = settings(max_examples=6, deadline=None)


@FEW
@given(values=st.lists(st.text(alphabet="abc019", min_size=1, max_size=3), min_size=1, max_size=80),
       parts=st.integers(1, 7), seed=st.integers(0, 2**31 - 1))
def test_random_groups_keep_every_value(spark, values, parts, seed):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = random_groups(df.repartition(parts), seed=seed).collect()
    groups = [r.ids.split(",") for r in rows]
    assert sorted(v for g in groups for v in g) == sorted(values)
    assert all(1 <= len(g) <= 5 for g in groups)
    again = random_groups(df.repartition(parts % 3 + 1), seed=seed).collect()
    assert sorted(r.ids for r in again) == sorted(r.ids for r in rows)


def _plain_bfs(pairs, source):
    out = {}
    for a, b in pairs:
        if a != b:
            out.setdefault(a, set()).add(b)
    dist, frontier = {source: 0}, [source]
    while frontier:
        nxt = []
        for v in frontier:
            for w in sorted(out.get(v, ())):
                if w not in dist:
                    dist[w] = dist[v] + 1
                    nxt.append(w)
        frontier = nxt
    return dist


@settings(max_examples=4, deadline=None)
@given(pairs=st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=40),
       source=st.integers(0, 12), hub_edges=st.sampled_from([2, 1_000_000]))
def test_bfs_equals_plain_search(spark, pairs, source, hub_edges):
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint").where(F.col("src") != F.col("dst"))
    got = {r.vertex: r.distance for r in bfs(edges, source, hub_edges=hub_edges).collect()}
    assert got == _plain_bfs(pairs, source)


NESTED_SCHEMA = ("car struct<brand:string,model:string,transmission:struct<wheel_drive:string,gear_box:string>>, "
                 "owner struct<name:string>")
PATHS = ["car.brand", "car.model", "car.transmission.gear_box", "car.transmission.extra", "car.color",
         "car.engine.power", "car.model.code", "owner.name", "owner", "top", "car.brand.x.y"]


def _model_set(record: dict, path: str, value: str) -> None:
    parts = path.split(".")
    node = record
    for name in parts[:-1]:
        if not isinstance(node.get(name), dict):
            node[name] = {}
        node = node[name]
    node[parts[-1]] = value


@FEW
@given(updates=st.lists(st.tuples(st.sampled_from(PATHS), st.text(alphabet="xyz", max_size=2)),
                        min_size=1, max_size=6))
def test_nested_updates_equal_dictionary_model(spark, updates):
    df = spark.createDataFrame([(("bmw", "220i", ("rear", "auto")), ("ann",))], NESTED_SCHEMA)
    record = df.collect()[0].asDict(recursive=True)
    for path, value in updates:
        _model_set(record, path, value)
    out = update_nested(df, [(p, F.lit(v)) for p, v in updates])
    assert out.collect()[0].asDict(recursive=True) == record


GENRES = ["Horror", "Drama", "Comedy", "Sci-Fi"]


@FEW
@given(rows=st.lists(st.tuples(st.integers(1970, 2000), st.sets(st.sampled_from(GENRES), min_size=1)),
                     min_size=1, max_size=40),
       genre=st.sampled_from(GENRES), first=st.integers(1970, 2000), span=st.integers(0, 15))
def test_genre_layouts_count_the_same(spark, rows, genre, first, span):
    clean = spark.createDataFrame([(i, f"t{i}", year, sorted(g)) for i, (year, g) in enumerate(rows)],
                                  "movieid int, title string, year int, genres array<string>")
    exploded = movies.count_genre_years(movies.genre_rows(clean), genre, first, first + span).first()[0]
    listed = movies.count_containing_genre(movies.genre_list_rows(clean), genre, first, first + span).first()[0]
    assert exploded == listed == sum(1 for year, g in rows if genre in g and first <= year <= first + span)


@FEW
@given(rows=st.lists(st.tuples(st.integers(0, 6), st.text(alphabet="pq", max_size=2), st.integers(0, 3)),
                     min_size=1, max_size=30))
def test_keyed_loads_are_idempotent(spark, rows):
    incoming = spark.createDataFrame(rows, "k int, v string, t int")
    once = upsert_by_key(None, incoming, ["k"], order_by=["t"])
    twice = upsert_by_key(once, incoming, ["k"], order_by=["t"])
    again = upsert_by_key(once, once, ["k"], order_by=["t"])
    want = sorted(once.collect())
    assert sorted(twice.collect()) == want and sorted(again.collect()) == want
    assert len(want) == len({k for k, _, _ in rows})
