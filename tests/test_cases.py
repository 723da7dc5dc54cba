"""Case questions with their options: a numeric city universe, a top-k fatality list, reproduced quirks."""

from pyspark.sql import functions as F

from sextant.plans import cases


def test_numeric_universe_matches_the_list(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/notifications.parquet")
    towns = spark.read.parquet(f"{sf_dir}/municipalities.parquet")
    listed = cases.cities_without_positives(raw, towns).first()
    counted = cases.cities_without_positives(raw, 399).first()
    found = cases.cities_with_positives(raw).first()["n_cities"]
    assert listed["cities_in_state"] == 399 and counted["cities_without_positive"] == 399 - found
    assert listed["cities_without_positive"] <= listed["cities_in_state"]


def test_fatality_top_k_and_hidden_small_groups(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/notifications.parquet")
    top = cases.female_fatality_rate_by_state(raw, k=3).collect()
    full = cases.female_fatality_rate_by_state(raw).collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in full[:3]]
    big = cases.counts_by_sex_result(raw, more_than=1000).collect()
    assert all(r.n_rows > 1000 for r in big)


def test_weekly_without_years_merges_years(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/notifications.parquet")
    merged = cases.weekly_positives(raw, by_year=False)
    assert merged.filter(F.col("iso_year").isNotNull()).count() == 0
    assert merged.agg(F.sum("positives")).first()[0] == cases.weekly_positives(raw).agg(F.sum("positives")).first()[0]


def test_non_positive_symptoms_can_be_restricted(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/notifications.parquet")
    assert cases.top_symptoms_non_positive(raw, results=["Negativo"]).count() == 4


def test_field_quality_counts_every_distinct_row(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/notifications.parquet")
    n = raw.distinct().count()
    rows = cases.notification_field_quality(raw).collect()
    assert len(rows) == 5 and all(r.missing + r.unusable + r.usable == n for r in rows)


def test_symptom_positivity_and_city_curves(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/notifications.parquet")
    pos = cases.symptom_positivity(raw).collect()
    assert pos and all(0 <= r.positives <= r.notifications and 0 <= r.positive_share <= 1 for r in pos)
    city = cases.city_weekly_positives(raw).groupBy("estado", "iso_year", "iso_week").agg(F.sum("positives").alias("p"))
    state = cases.state_weekly_positives(raw)
    joined = city.join(state, on=["estado", "iso_year", "iso_week"], how="full")
    assert joined.filter(F.col("p").isNull() | F.col("positives").isNull() | (F.col("p") != F.col("positives"))).count() == 0


def test_cities_are_matched_by_code_then_by_repaired_name(spark):
    # Made-up notifications; the third has its city name stored as UTF-8 read as Latin-1.
    cities = spark.createDataFrame([(1, "São Luz", "PARANÁ", 41), (2, "Vila", "ACRE", 12), (3, "Vila", "ACRE", 12), (4, "Só", "ACRE", 12)],
                                   "municipio_ibge long, municipio string, estado string, estado_ibge int")
    fields = ["id", "municipio_ibge", "estado", "municipio", "resultado_teste", "evolucao_caso"]
    rows = [("a", "1", "Null", None, "Positivo", "Óbito"), ("a", "1", "Null", None, "Positivo", "Óbito"),
            ("b", "99", "PARANÁ", "são luz ", "Negativo", None), ("c", "Null", "PARANÁ", "São Luz".encode().decode("latin-1"), "", None),
            ("d", None, "ACRE", "VILA", "Null", "Óbito"), ("e", None, "PARANÁ", "Sao Luz", "Positivo", None),
            ("f", None, None, None, None, None)]
    raw = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in fields)).withColumn("sexo", F.lit("Feminino"))
    report, unmatched = cases.municipality_case_report(raw, cities)
    got = {r.municipio_ibge: tuple(r)[3:] for r in report.collect()}
    assert got == {1: (3, 2, 1, 1, 0.5), 2: (1, 0, 0, 1, None), 3: (0, 0, 0, 0, None), 4: (0, 0, 0, 0, None)}
    assert sorted(r.id for r in unmatched.collect()) == ["e", "f"]
