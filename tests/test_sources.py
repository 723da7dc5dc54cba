"""Readers, writers and versioned tables: round trips through fresh folders."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sextant.plans import cases
from sextant.sources import tables, versions


def test_positional_read_tolerates_short_lines_and_quotes(spark, scratch):
    folder = os.path.join(scratch, "positional")
    os.makedirs(folder)
    fields = ["x"] * 33
    fields[11], fields[13] = "Positivo", "Feminino"
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write(";".join(fields) + "\n")
        f.write('"quoted;still";two\n')
    df = tables.read_positional(spark, folder)
    rows = df.collect()
    assert len(rows) == 2 and df.columns == tables.NOTIFICATION_FIELDS
    assert rows[0]["resultado_teste"] == "Positivo"
    assert rows[1]["id"] == '"quoted' and rows[1]["data_notificacao"] == 'still"' and rows[1]["sexo"] is None
    assert cases.positive_count(df).first()["positives"] == 1


def test_export_reads_values_exactly(spark, scratch):
    # A made-up export with a quoted separator, quotation marks, a line break, outer spaces and an empty text.
    folder = os.path.join(scratch, "export")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write('id,note\n1," a, ""b""\r\nc "\n2,\\N\n3,""\n4, d \n')
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("note", T.StringType())])
    rows = tables.read_export(spark, folder, schema, header=True, null="\\N").collect()
    assert [tuple(r) for r in rows] == [(1, ' a, "b"\r\nc '), (2, None), (3, ""), (4, " d ")]


def test_csv_and_json_round_trip(spark, scratch, sf_dir):
    quotes = spark.read.parquet(f"{sf_dir}/quotes.parquet").limit(50)
    csv_dir = os.path.join(scratch, "quotes-csv")
    quotes.write.option("header", True).csv(csv_dir)
    back = tables.read_csv(spark, csv_dir, tables.QUOTES_SCHEMA)
    assert back.count() == 50 and back.schema == tables.QUOTES_SCHEMA
    inferred = tables.read_csv(spark, csv_dir)
    assert "negotiation_code" in inferred.columns
    json_dir = os.path.join(scratch, "quotes-json")
    tables.write_json(quotes, json_dir)
    again = spark.read.schema(tables.QUOTES_SCHEMA).json(json_dir)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, quotes.collect()))


def test_json_array_files(spark, scratch):
    folder = os.path.join(scratch, "json-arrays")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write('[{"k": 1, "v": "a"}, {"k": 2, "v": "b"}]')
    with open(os.path.join(folder, "b.json"), "w") as f:
        f.write('[{"k": 3}]')
    df = tables.read_json_array(spark, folder, "k long, v string")
    assert sorted((r["k"], r["v"]) for r in df.collect()) == [(1, "a"), (2, "b"), (3, None)]


def test_sql_over_views(spark, sf_dir):
    q = spark.read.parquet(f"{sf_dir}/quotes.parquet")
    out = tables.sql_over_views(spark, "SELECT count(*) AS n FROM q_view", {"q_view": q})
    assert out.first()["n"] == q.count()


def test_refresh_keeps_old_version_when_select_fails(spark, scratch):
    root = os.path.join(scratch, "refreshed")
    spark.range(5).createOrReplaceTempView("refresh_src")
    first = versions.refresh_table(spark, "refreshed", "SELECT id FROM refresh_src", root)
    assert first.count() == 5
    with pytest.raises(Exception):
        versions.refresh_table(spark, "refreshed", "SELECT no_such_column FROM refresh_src", root)
    assert spark.table("refreshed").count() == 5
    second = versions.refresh_table(spark, "refreshed", "SELECT id FROM refresh_src WHERE id < 2", root)
    assert second.count() == 2 and [v for v, _ in versions.list_versions(spark, root)] == [0, 1]


def test_declared_schemas_read_every_table(spark, sf_dir):
    for name, schema in tables.SCHEMAS.items():
        df = tables.load_table(spark, sf_dir, name)
        assert [f.name for f in df.schema.fields] == [f.name for f in schema.fields]
        assert df.limit(1).count() == 1


def test_latin1_repair(spark):
    from sextant.functions.text import latin1_repair, repair_encoding
    # Made-up place names: one double-encoded, one sound, one plain ASCII.
    df = spark.createDataFrame([("PARANÃ\x81",), ("PARANÁ",), ("ACRE",), (None,)], "s string")
    got = [(r[0], r[1]) for r in df.select(latin1_repair(F.col("s")), repair_encoding(F.col("s"))).collect()]
    assert got == [("PARANÁ", "PARANÁ"), (None, "PARANÁ"), (None, "ACRE"), (None, None)]


def test_sheet_export_pairs_become_series(spark, scratch):
    from sextant.plans import forecast
    folder = os.path.join(scratch, "sheet")
    os.makedirs(folder)
    # A made-up two-series export: a leftover header line, a blank price, a repeated date.
    lines = ["AAA,,BBB,,Unnamed",
             "Data,Último,Data,Último,",
             "02/01/2020,\"10,5\",02/01/2020,\"3,25\",",
             "03/01/2020,\"11,0\",03/01/2020,-,",
             "03/01/2020,\"11,5\",06/01/2020,\"3,5\","]
    with open(os.path.join(folder, "sheet.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    sheet = tables.read_sheet_series(spark, folder, {"AAA": ("AAA", "_c1"), "BBB": ("BBB", "_c3")})
    got = sorted((r.series_name, str(r.ts), r.value) for r in forecast.load_series(sheet).collect())
    assert got == [("AAA", "2020-01-02", 10.5), ("AAA", "2020-01-03", 11.5),
                   ("BBB", "2020-01-02", 3.25), ("BBB", "2020-01-06", 3.5)]


def test_line_numbers_follow_files_and_splits(spark, scratch):
    # Made-up lines in files of very different sizes, read in splits of a few bytes.
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    sizes = [3, 400, 1, 90]
    for i, size in enumerate(sizes):
        with open(os.path.join(folder, f"part-{i}.csv"), "w", encoding="utf-8") as f:
            f.writelines(f"{'AB'[i // 2]};{i};{j}\n" for j in range(size))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        plain = spark.read.schema("s string, file int, line_in_file int").option("sep", ";").csv(folder)
        assert plain.rdd.getNumPartitions() > len(sizes)
        got = [(r.file, r.line_in_file) for r in tables.number_lines(plain).orderBy("line").collect()]
        numbers = sorted(r.line for r in tables.number_lines(plain).collect())
        rows = {(r.series_name, int(r.date_text), int(r.price_text)): r.row_no
                for r in tables.read_sheet_lines(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    order = [(i, j) for i, size in enumerate(sizes) for j in range(size)]
    assert got == order and numbers == list(range(1, len(order) + 1))
    assert [rows["A", i, j] for i, j in order if i < 2] == list(range(1, 404))
    assert [rows["B", i, j] for i, j in order if i >= 2] == list(range(1, 92))
