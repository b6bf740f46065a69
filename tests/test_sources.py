"""Round trips through CSV and GeoJSON keep keys, leading zeros and NULLs."""

from __future__ import annotations

import json
import random
import tempfile

from movewise.sources import delivered, schemas, tables
from tests.compare import assert_same


def test_csv_round_trip_keeps_leading_zeros_and_nulls(spark, small_dir):
    areas = tables.scan_area_features(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="movewise-csv-")
    tables.write_table(areas, f"{folder}/areas", "csv")
    back = tables.read_table(spark, f"{folder}/areas", schemas.AREA_FEATURES, "csv")
    assert back.where("fips LIKE '0%'").count() == areas.where("fips LIKE '0%'").count() > 0
    assert_same(back.toPandas(), areas.toPandas(), digits=9)


def test_feature_collection_reads_into_shape_rows(spark):
    folder = tempfile.mkdtemp(prefix="movewise-geo-")
    square = [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]
    collection = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "id": "01001000100", "properties": {"name": "Tract 1"},
             "geometry": {"type": "Polygon", "coordinates": square}},
            {"type": "Feature", "id": "01001000200", "properties": {"name": "Tract 2"},
             "geometry": {"type": "MultiPolygon", "coordinates": [square, square]}},
        ],
    }
    with open(f"{folder}/tracts.json", "w") as fh:
        json.dump(collection, fh)
    rows = tables.parse_shapes(tables.read_feature_collection(spark, f"{folder}/tracts.json", "tract")).collect()
    got = {r["shape_id"]: (r["geometry_type"], r["n_polygons"], r["n_rings"], r["n_points"], r["max_lon"]) for r in rows}
    assert got == {"01001000100": ("Polygon", 1, 1, 4, 1.0), "01001000200": ("MultiPolygon", 2, 2, 8, 1.0)}


def test_records_of_a_file_read_in_many_splits(spark, tmp_path):
    """Made-up records with quoted line breaks, commas and quotes keep their text and place in tiny splits."""
    rng = random.Random(5)
    texts = ["plain", " outer ", 'say ""hi""', "a,b", "two\nlines", "\n\nstart", "long " * 30, "é\u00a0", ""]
    names = [rng.choice(texts) for _ in range(400)]
    (tmp_path / "1.csv").write_text("code,name,size\n" + "".join(f'{i:05d},"{t}",{i}\n' for i, t in enumerate(names[:250])) + "\n")
    (tmp_path / "2.csv").write_text("code,name,size\r\n" + "".join(f'{i:05d},"{t}",{i}\r\n' for i, t in enumerate(names[250:], 250)))
    (tmp_path / "3.csv").write_text("code,name,size\n00400,short\n00401,x,6.2%\n00402,x,,more\n00403,x,\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        records = delivered.read_records(spark, str(tmp_path), header=True)
        rows = delivered.parse_records(records, delivered.header_of(spark, str(tmp_path)), ["size"]).orderBy("record_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.record_no for r in rows] == list(range(1, 405))
    assert [r.code for r in rows] == [f"{i:05d}" for i in range(404)]
    assert [r.name or "" for r in rows[:400]] == [t.replace('""', '"') for t in names]
    assert [r.size for r in rows[:400]] == list(range(400))
    assert [r.damaged for r in rows] == [False] * 400 + [True, True, True, False]
    assert rows[401].record == "00401,x,6.2%"
