"""Case-notification analytics over the raw ``notifications`` export.

Input is the raw table of 33 text fields. Rows identical in every field are
one notification, so each statistic de-duplicates whole rows, after applying
its own row filter first (a row predicate commutes with de-duplication, and
filtering first shrinks the de-duplication shuffle to the matching rows).
Queries that only test existence or count distinct values skip the
de-duplication, which cannot change their answer.

Text compares exactly as stored. Dates are the first ten characters read as
yyyy-MM-dd; ages are digit text read as integers. Each query has a DataFrame
function, a ``*_job(spark, data_dir)`` entry that reads the stored tables, and
a DuckDB statement (``*_SQL``) over the raw tables that states the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.functions.dates import iso_date_prefix, iso_week, iso_year, weekday, weekday_name
from sextant.functions.text import blank_to_null, digits_to_int, is_known, latin1_repair, normalize_label, repair_encoding, strip_lower
from sextant.operators.relational import distinct_rows, rate, top_k
from sextant.session import run_folder
from sextant.sources.tables import NOTIFICATION_FIELDS, load_table

POSITIVE = "Positivo"
DEATH = "Óbito"
FEMALE = "Feminino"
DEFAULT_STATE = "PARANÁ"


# Shared DuckDB fragments: whole-row de-duplication and the parsing rules.
_DISTINCT = "WITH d AS (SELECT DISTINCT * FROM notifications)"
_NOTIFIED = "TRY_CAST(try_strptime(substr(data_notificacao, 1, 10), '%Y-%m-%d') AS DATE)"
_TESTED = "TRY_CAST(try_strptime(substr(data_teste, 1, 10), '%Y-%m-%d') AS DATE)"
_AGE = r"TRY_CAST(regexp_extract(idade, '^\s*([0-9]+)\s*$', 1) AS INTEGER)"


def _positive() -> Column:
    return F.col("resultado_teste") == POSITIVE


def _age() -> Column:
    return digits_to_int(F.col("idade"))


def notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "notifications")


# ---------------------------------------------------------------- loading

def load_cases(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed, de-duplicated case table and the quarantine of unusable rows.

    Returns ``(cases, quarantine)``. A distinct row whose notification date is
    not a real calendar date goes to the quarantine with every raw field, so it
    can be inspected and re-fed; all other distinct rows become typed cases.
    """
    d = distinct_rows(raw)
    notified = iso_date_prefix(blank_to_null(F.col("data_notificacao")))
    d = d.withColumn("_notified_on", notified)

    def text(name: str) -> Column:
        return blank_to_null(F.col(name))

    cases = d.filter(F.col("_notified_on").isNotNull()).select(
        text("id").alias("id"),
        F.col("_notified_on").alias("notified_on"),
        iso_date_prefix(text("data_inicio_sintomas")).alias("symptoms_started_on"),
        iso_date_prefix(text("data_teste")).alias("tested_on"),
        text("sintomas").alias("symptoms"),
        text("tipo_teste").alias("test_type"),
        text("resultado_teste").alias("result"),
        text("sexo").alias("sex"),
        text("estado").alias("state"),
        text("municipio").alias("city"),
        text("municipio_ibge").try_cast("long").alias("city_ibge"),
        digits_to_int(text("idade")).alias("age"),
        iso_date_prefix(text("data_encerramento")).alias("closed_on"),
        text("evolucao_caso").alias("outcome"),
        text("classificacao_final").alias("final_classification"),
    )
    quarantine = d.filter(F.col("_notified_on").isNull()).select(
        F.lit("unusable notification date").alias("reason"),
        F.col("data_notificacao").alias("raw_notified_on"),
        *NOTIFICATION_FIELDS,
    )
    return cases, quarantine


def write_cases(raw: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the typed case table and its quarantine; return the written case table.

    ``raw`` may come from the stored table or from a text export (``sources.tables``).
    """
    cases, quarantine = load_cases(raw)
    folder = run_folder(raw.sparkSession, "notifications_load", out_dir)
    cases.write.mode("errorifexists").parquet(f"{folder}/cases")
    quarantine.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return raw.sparkSession.read.parquet(f"{folder}/cases")


def notifications_load_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the stored notifications."""
    return write_cases(notifications(spark, data_dir), out_dir)


NOTIFICATIONS_LOAD_SQL = f"""{_DISTINCT}
SELECT nullif(nullif(id, 'Null'), '') AS id,
       {_NOTIFIED} AS notified_on,
       TRY_CAST(try_strptime(substr(nullif(nullif(data_inicio_sintomas, 'Null'), ''), 1, 10), '%Y-%m-%d') AS DATE) AS symptoms_started_on,
       {_TESTED} AS tested_on,
       nullif(nullif(sintomas, 'Null'), '') AS symptoms,
       nullif(nullif(tipo_teste, 'Null'), '') AS test_type,
       nullif(nullif(resultado_teste, 'Null'), '') AS result,
       nullif(nullif(sexo, 'Null'), '') AS sex,
       nullif(nullif(estado, 'Null'), '') AS state,
       nullif(nullif(municipio, 'Null'), '') AS city,
       TRY_CAST(nullif(nullif(municipio_ibge, 'Null'), '') AS BIGINT) AS city_ibge,
       {_AGE} AS age,
       TRY_CAST(try_strptime(substr(nullif(nullif(data_encerramento, 'Null'), ''), 1, 10), '%Y-%m-%d') AS DATE) AS closed_on,
       nullif(nullif(evolucao_caso, 'Null'), '') AS outcome,
       nullif(nullif(classificacao_final, 'Null'), '') AS final_classification
FROM d WHERE {_NOTIFIED} IS NOT NULL
"""


QUALITY_DATE_FIELDS = ["data_notificacao", "data_inicio_sintomas", "data_teste", "data_encerramento"]


def notification_field_quality(raw: DataFrame) -> DataFrame:
    """Per parsed field (the four dates and the age): missing, unusable and usable values among distinct rows.

    Missing is NULL, 'Null' or empty; unusable is present text that does not
    parse (not a real yyyy-MM-dd date, or not digits for the age). One pass
    over the distinct rows computes every count.
    """
    fields = [(f, iso_date_prefix(F.col(f))) for f in QUALITY_DATE_FIELDS] + [("idade", _age())]
    aggs = []
    for name, parsed in fields:
        present = is_known(F.col(name))
        aggs += [F.count_if(~F.coalesce(present, F.lit(False))).alias(f"{name}__missing"),
                 F.count_if(present & parsed.isNull()).alias(f"{name}__unusable"),
                 F.count_if(present & parsed.isNotNull()).alias(f"{name}__usable")]
    counts = distinct_rows(raw).agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"{name}__missing").alias("missing"),
                                        F.col(f"{name}__unusable").alias("unusable"),
                                        F.col(f"{name}__usable").alias("usable")) for name, _ in fields]))
    return counts.select(rows.alias("q")).select("q.*")


def notification_field_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return notification_field_quality(notifications(spark, data_dir))


def _duck_quality(field: str, parsed: str) -> str:
    present = f"({field} IS NOT NULL AND {field} NOT IN ('Null', ''))"
    return (f"SELECT '{field}' AS field, count(*) FILTER (WHERE NOT coalesce({present}, FALSE)) AS missing, "
            f"count(*) FILTER (WHERE {present} AND {parsed} IS NULL) AS unusable, "
            f"count(*) FILTER (WHERE {present} AND {parsed} IS NOT NULL) AS usable FROM d")


NOTIFICATION_FIELD_QUALITY_SQL = _DISTINCT + "\n" + "\nUNION ALL\n".join(
    [_duck_quality(f, f"TRY_CAST(try_strptime(substr({f}, 1, 10), '%Y-%m-%d') AS DATE)") for f in QUALITY_DATE_FIELDS]
    + [_duck_quality("idade", _AGE)])


# ---------------------------------------------------------------- place names

REPAIR_COLUMNS = ["estado", "municipio", "bairro", "municipio_notificacao"]


def repair_encoding_report(raw: DataFrame, columns: list[str] = REPAIR_COLUMNS) -> DataFrame:
    """Place names stored as UTF-8 read as Latin-1, with the repair and its row count."""
    needs = [latin1_repair(F.col(c)).isNotNull() for c in columns]
    any_needs = needs[0]
    for cond in needs[1:]:
        any_needs = any_needs | cond
    d = distinct_rows(raw.filter(F.coalesce(any_needs, F.lit(False))))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns
    ]))
    return (d.select(pairs.alias("p")).select("p.*")
            .withColumn("repaired_value", latin1_repair(F.col("raw_value")))
            .filter(F.col("repaired_value").isNotNull())
            .groupBy("column_name", "raw_value", "repaired_value")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy("column_name", "raw_value"))


def notifications_repair_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place names stored as UTF-8 read as Latin-1, per column, with the repair and its distinct-row count."""
    return repair_encoding_report(notifications(spark, data_dir))


def _duck_latin1_repair(col: str) -> str:
    hexed = f"array_to_string(list_transform(string_split({col}, ''), lambda c: lpad(to_hex(ord(c)), 2, '0')), '')"
    return (f"CASE WHEN NOT regexp_matches({col}, '[^\\x00-\\xFF]') "
            f"THEN TRY(decode(unhex({hexed}))) END")


NOTIFICATIONS_REPAIR_ENCODING_SQL = f"""{_DISTINCT},
v AS (
  SELECT 'estado' AS column_name, estado AS raw_value FROM d UNION ALL
  SELECT 'municipio', municipio FROM d UNION ALL
  SELECT 'bairro', bairro FROM d UNION ALL
  SELECT 'municipio_notificacao', municipio_notificacao FROM d
),
r AS (SELECT column_name, raw_value, {_duck_latin1_repair('raw_value')} AS repaired_value FROM v)
SELECT column_name, raw_value, repaired_value, count(*) AS n_rows
FROM r WHERE repaired_value IS NOT NULL AND repaired_value <> raw_value
GROUP BY ALL
"""


def normalized_city_names(raw: DataFrame) -> DataFrame:
    """Each stored (state, city) pair with its cleaned city key and row count."""
    kept = raw.filter(is_known(F.col("estado")) & is_known(F.col("municipio")))
    return (distinct_rows(kept).groupBy("estado", "municipio").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("estado", "municipio", normalize_label(F.col("municipio")).alias("city_key"), "n_rows"))


def normalized_city_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_city_names(notifications(spark, data_dir))


NORMALIZED_CITY_NAMES_SQL = f"""{_DISTINCT}
SELECT estado, municipio,
       translate(lower(municipio), ' .!@#$%¨&*()-áâàãäéêèëíîìïóôòõöúûùüç',
                 '_____________aaaaaeeeeiiiiooooouuuuc') AS city_key,
       count(*) AS n_rows
FROM d
WHERE estado IS NOT NULL AND estado NOT IN ('Null', '') AND municipio IS NOT NULL AND municipio NOT IN ('Null', '')
GROUP BY estado, municipio
"""


# ---------------------------------------------------------------- counts

def positive_count(raw: DataFrame) -> DataFrame:
    """Number of distinct positive notifications."""
    return distinct_rows(raw.filter(_positive())).agg(F.count(F.lit(1)).alias("positives"))


def positive_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return positive_count(notifications(spark, data_dir))


POSITIVE_COUNT_SQL = f"""{_DISTINCT}
SELECT count(*) AS positives FROM d WHERE resultado_teste = 'Positivo'
"""


def positive_count_by_sex(raw: DataFrame, sex: str = FEMALE) -> DataFrame:
    """Distinct positive notifications of one sex."""
    kept = distinct_rows(raw.filter(_positive() & (F.col("sexo") == sex)))
    return kept.agg(F.count(F.lit(1)).alias("positives")).select(F.lit(sex).alias("sex"), "positives")


def positive_count_by_sex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return positive_count_by_sex(notifications(spark, data_dir))


POSITIVE_COUNT_BY_SEX_SQL = f"""{_DISTINCT}
SELECT 'Feminino' AS sex, count(*) AS positives
FROM d WHERE resultado_teste = 'Positivo' AND sexo = 'Feminino'
"""


def positive_count_in_state(raw: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Distinct positive notifications in one state, compared exactly."""
    kept = distinct_rows(raw.filter(_positive() & (F.col("estado") == state)))
    return kept.agg(F.count(F.lit(1)).alias("positives")).select(F.lit(state).alias("state"), "positives")


def positive_count_in_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return positive_count_in_state(notifications(spark, data_dir))


POSITIVE_COUNT_IN_STATE_SQL = f"""{_DISTINCT}
SELECT 'PARANÁ' AS state, count(*) AS positives
FROM d WHERE resultado_teste = 'Positivo' AND estado = 'PARANÁ'
"""


def counts_by_sex_result(raw: DataFrame, more_than: int = 0) -> DataFrame:
    """Rows per (sex, result) as stored, largest first; groups of ``more_than`` or fewer hidden."""
    return (distinct_rows(raw).groupBy("sexo", "resultado_teste").agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > more_than)
            .orderBy(F.col("n_rows").desc(), "sexo", "resultado_teste"))


def counts_by_sex_result_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts_by_sex_result(notifications(spark, data_dir))


COUNTS_BY_SEX_RESULT_SQL = f"""{_DISTINCT}
SELECT sexo, resultado_teste, count(*) AS n_rows FROM d GROUP BY ALL HAVING count(*) > 0
"""


def notifications_in_year(raw: DataFrame, year: int = 2020) -> DataFrame:
    """Rows whose notification text starts with the year's digits, and all rows."""
    prefix = f"{year:04d}"
    return distinct_rows(raw).agg(
        F.count_if(F.col("data_notificacao").startswith(prefix)).alias("year_rows"),
        F.count(F.lit(1)).alias("all_rows"),
    ).select(F.lit(year).alias("year"), "year_rows", "all_rows")


def notifications_in_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return notifications_in_year(notifications(spark, data_dir))


NOTIFICATIONS_IN_YEAR_SQL = f"""{_DISTINCT}
SELECT 2020 AS year, count(*) FILTER (WHERE starts_with(data_notificacao, '2020')) AS year_rows,
       count(*) AS all_rows FROM d
"""


def top_states_by_tests(raw: DataFrame, k: int = 10, more_than: int = 1000) -> DataFrame:
    """The k states with most rows among those with more than ``more_than``."""
    counts = (distinct_rows(raw).groupBy("estado").agg(F.count(F.lit(1)).alias("n_rows"))
              .filter(F.col("n_rows") > more_than))
    return top_k(counts, k, [F.col("n_rows").desc(), F.col("estado").asc_nulls_first()])


def top_states_by_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_states_by_tests(notifications(spark, data_dir))


TOP_STATES_BY_TESTS_SQL = f"""{_DISTINCT}
SELECT estado, count(*) AS n_rows FROM d GROUP BY estado HAVING count(*) > 1000
ORDER BY n_rows DESC, estado ASC NULLS FIRST LIMIT 10
"""


# ---------------------------------------------------------------- symptoms

def _symptom_counts(rows: DataFrame, k: int) -> DataFrame:
    items = F.explode(F.split(blank_to_null(F.col("sintomas")), ",", -1))
    symptoms = (distinct_rows(rows).select(items.alias("item"))
                .select(strip_lower(F.col("item")).alias("symptom"))
                .filter(F.col("symptom") != ""))
    counts = symptoms.groupBy("symptom").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.col("n").desc(), F.col("symptom").asc()])


def top_symptoms_positive(raw: DataFrame, k: int = 4) -> DataFrame:
    """The k most frequent symptoms among positive notifications."""
    return _symptom_counts(raw.filter(_positive()), k)


def top_symptoms_non_positive(raw: DataFrame, k: int = 4, results: list[str] | None = None) -> DataFrame:
    """The k most frequent symptoms where the result is known and not positive.

    ``results`` restricts the results counted (``['Negativo']`` keeps negatives only).
    """
    cond = is_known(F.col("resultado_teste")) & (F.col("resultado_teste") != POSITIVE)
    if results is not None:
        cond = cond & F.col("resultado_teste").isin(*results)
    return _symptom_counts(raw.filter(cond), k)


def top_symptoms_positive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_symptoms_positive(notifications(spark, data_dir))


def top_symptoms_non_positive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_symptoms_non_positive(notifications(spark, data_dir))


def _duck_symptoms(where: str) -> str:
    return f"""{_DISTINCT},
s AS (SELECT lower(regexp_replace(unnest(string_split(sintomas, ',')), '^\\s+|\\s+$', '', 'g')) AS symptom
      FROM d WHERE {where} AND sintomas IS NOT NULL AND sintomas NOT IN ('Null', ''))
SELECT symptom, count(*) AS n FROM s WHERE symptom <> '' GROUP BY symptom
ORDER BY n DESC, symptom ASC LIMIT 4
"""


TOP_SYMPTOMS_POSITIVE_SQL = _duck_symptoms("resultado_teste = 'Positivo'")
TOP_SYMPTOMS_NON_POSITIVE_SQL = _duck_symptoms(
    "resultado_teste IS NOT NULL AND resultado_teste NOT IN ('Positivo', 'Null', '')")


# ---------------------------------------------------------------- dates

def daily_positives(raw: DataFrame) -> DataFrame:
    """Positive notifications per notification day; days without positives are absent."""
    day = iso_date_prefix(F.col("data_notificacao"))
    kept = distinct_rows(raw.filter(_positive() & day.isNotNull()))
    return (kept.groupBy(day.alias("notified_on")).agg(F.count(F.lit(1)).alias("positives"))
            .orderBy("notified_on"))


def daily_positives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_positives(notifications(spark, data_dir))


DAILY_POSITIVES_SQL = f"""{_DISTINCT}
SELECT {_NOTIFIED} AS notified_on, count(*) AS positives FROM d
WHERE resultado_teste = 'Positivo' AND {_NOTIFIED} IS NOT NULL GROUP BY 1
"""


def weekly_positives(raw: DataFrame, by_year: bool = True) -> DataFrame:
    """Positive notifications per ISO (year, week); ``by_year=False`` merges years."""
    day = iso_date_prefix(F.col("data_notificacao"))
    kept = distinct_rows(raw.filter(_positive() & day.isNotNull()))
    year = iso_year(day) if by_year else F.lit(None).cast("int")
    return (kept.groupBy(year.alias("iso_year"), iso_week(day).alias("iso_week"))
            .agg(F.count(F.lit(1)).alias("positives"))
            .orderBy("iso_year", "iso_week"))


def weekly_positives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_positives(notifications(spark, data_dir))


WEEKLY_POSITIVES_SQL = f"""{_DISTINCT},
p AS (SELECT {_NOTIFIED} AS day FROM d WHERE resultado_teste = 'Positivo')
SELECT CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(weekofyear(day) AS INTEGER) AS iso_week,
       count(*) AS positives
FROM p WHERE day IS NOT NULL GROUP BY 1, 2
"""


def state_weekly_positives(raw: DataFrame) -> DataFrame:
    """Positive notifications per state (as stored) and ISO week."""
    day = iso_date_prefix(F.col("data_notificacao"))
    kept = distinct_rows(raw.filter(_positive() & day.isNotNull()))
    return (kept.groupBy("estado", iso_year(day).alias("iso_year"), iso_week(day).alias("iso_week"))
            .agg(F.count(F.lit(1)).alias("positives"))
            .orderBy("estado", "iso_year", "iso_week"))


def state_weekly_positives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_weekly_positives(notifications(spark, data_dir))


STATE_WEEKLY_POSITIVES_SQL = f"""{_DISTINCT},
p AS (SELECT estado, {_NOTIFIED} AS day FROM d WHERE resultado_teste = 'Positivo')
SELECT estado, CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(weekofyear(day) AS INTEGER) AS iso_week,
       count(*) AS positives
FROM p WHERE day IS NOT NULL GROUP BY 1, 2, 3
"""


def city_weekly_positives(raw: DataFrame) -> DataFrame:
    """Positive notifications per stored (state, city) and ISO week: every city's weekly curve."""
    day = iso_date_prefix(F.col("data_notificacao"))
    kept = distinct_rows(raw.filter(_positive() & day.isNotNull()))
    return (kept.groupBy("estado", "municipio", iso_year(day).alias("iso_year"), iso_week(day).alias("iso_week"))
            .agg(F.count(F.lit(1)).alias("positives")))


def city_weekly_positives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_weekly_positives(notifications(spark, data_dir))


CITY_WEEKLY_POSITIVES_SQL = f"""{_DISTINCT},
p AS (SELECT estado, municipio, {_NOTIFIED} AS day FROM d WHERE resultado_teste = 'Positivo')
SELECT estado, municipio, CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(weekofyear(day) AS INTEGER) AS iso_week,
       count(*) AS positives
FROM p WHERE day IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def symptom_positivity(raw: DataFrame, min_notifications: int = 1) -> DataFrame:
    """Per symptom: notifications with a known result naming it, positives among them, and their share.

    Symptoms are cleaned as in the symptom rankings; a symptom named twice in
    one notification counts once for it.
    """
    tested = distinct_rows(raw.filter(is_known(F.col("resultado_teste"))))
    cleaned = F.array_distinct(F.filter(
        F.transform(F.split(blank_to_null(F.col("sintomas")), ",", -1), strip_lower), lambda x: x != ""))
    items = tested.select("resultado_teste", F.explode(cleaned).alias("symptom"))
    counts = items.groupBy("symptom").agg(F.count(F.lit(1)).alias("notifications"),
                                          F.count_if(F.col("resultado_teste") == POSITIVE).alias("positives"))
    return (counts.filter(F.col("notifications") >= min_notifications)
            .withColumn("positive_share", rate(F.col("positives"), F.col("notifications")))
            .orderBy(F.col("notifications").desc(), "symptom"))


def symptom_positivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return symptom_positivity(notifications(spark, data_dir))


SYMPTOM_POSITIVITY_SQL = f"""{_DISTINCT},
r AS (SELECT row_number() OVER () AS rid, * FROM d
      WHERE resultado_teste IS NOT NULL AND resultado_teste NOT IN ('Null', '')),
s AS (SELECT DISTINCT rid, resultado_teste,
             lower(regexp_replace(unnest(string_split(sintomas, ',')), '^\\s+|\\s+$', '', 'g')) AS symptom
      FROM r WHERE sintomas IS NOT NULL AND sintomas NOT IN ('Null', ''))
SELECT symptom, count(*) AS notifications, count(*) FILTER (WHERE resultado_teste = 'Positivo') AS positives,
       CAST(count(*) FILTER (WHERE resultado_teste = 'Positivo') AS DOUBLE) / count(*) AS positive_share
FROM s WHERE symptom <> '' GROUP BY symptom
"""


def _busiest_weekday(rows: DataFrame, count_name: str) -> DataFrame:
    day = iso_date_prefix(F.col("data_teste"))
    kept = distinct_rows(rows.filter(day.isNotNull()))
    counts = kept.groupBy(weekday(day).alias("weekday")).agg(F.count(F.lit(1)).alias(count_name))
    best = top_k(counts, 1, [F.col(count_name).desc(), F.col("weekday").asc()])
    return best.select("weekday", weekday_name(F.col("weekday")).alias("day_name"), count_name)


def busiest_test_weekday(raw: DataFrame) -> DataFrame:
    """Weekday (Monday = 0) with the most tests, by test date."""
    return _busiest_weekday(raw, "n_tests")


def busiest_positive_weekday(raw: DataFrame) -> DataFrame:
    """Weekday (Monday = 0) with the most positive results, by test date."""
    return _busiest_weekday(raw.filter(_positive()), "positives")


def busiest_test_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_test_weekday(notifications(spark, data_dir))


def busiest_positive_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_positive_weekday(notifications(spark, data_dir))


def _duck_weekday(where: str, name: str) -> str:
    return f"""{_DISTINCT},
w AS (SELECT CAST(isodow({_TESTED}) - 1 AS INTEGER) AS weekday FROM d WHERE {where} AND {_TESTED} IS NOT NULL),
c AS (SELECT weekday, count(*) AS {name} FROM w GROUP BY weekday ORDER BY {name} DESC, weekday LIMIT 1)
SELECT weekday, ['Segunda', 'Terca', 'Querta', 'Quinta', 'Sexta', 'Sabado', 'Domingo'][weekday + 1] AS day_name,
       {name} FROM c
"""


BUSIEST_TEST_WEEKDAY_SQL = _duck_weekday("TRUE", "n_tests")
BUSIEST_POSITIVE_WEEKDAY_SQL = _duck_weekday("resultado_teste = 'Positivo'", "positives")


# ---------------------------------------------------------------- ages and deaths

def deaths_by_age(raw: DataFrame) -> DataFrame:
    """Deaths per numeric age, whatever the test result."""
    kept = distinct_rows(raw.filter((F.col("evolucao_caso") == DEATH) & _age().isNotNull()))
    return kept.groupBy(_age().alias("age")).agg(F.count(F.lit(1)).alias("deaths")).orderBy("age")


def deaths_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deaths_by_age(notifications(spark, data_dir))


DEATHS_BY_AGE_SQL = f"""{_DISTINCT}
SELECT {_AGE} AS age, count(*) AS deaths FROM d
WHERE evolucao_caso = 'Óbito' AND {_AGE} IS NOT NULL GROUP BY 1
"""


def death_share_by_age(raw: DataFrame) -> DataFrame:
    """Per age with a death: its share of all deaths, and its own death rate.

    The share's denominator is a scalar subquery over the per-age aggregate
    (computed once and inlined as a value), not a cross join.
    """
    kept = distinct_rows(raw.filter(_age().isNotNull()))
    per_age = (kept.groupBy(_age().alias("age"))
               .agg(F.count_if(F.col("evolucao_caso") == DEATH).alias("deaths"), F.count(F.lit(1)).alias("notifications"))
               .filter(F.col("deaths") > 0))
    total = per_age.agg(F.sum("deaths")).scalar()
    return (per_age.select(
        "age", "deaths",
        rate(F.col("deaths"), total, 100.0).alias("share_pct"),
        "notifications",
        rate(F.col("deaths"), F.col("notifications"), 100.0).alias("death_rate_pct"),
    ).orderBy("age"))


def death_share_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return death_share_by_age(notifications(spark, data_dir))


DEATH_SHARE_BY_AGE_SQL = f"""{_DISTINCT},
a AS (SELECT {_AGE} AS age, count(*) FILTER (WHERE evolucao_caso = 'Óbito') AS deaths, count(*) AS notifications
      FROM d WHERE {_AGE} IS NOT NULL GROUP BY 1)
SELECT age, deaths, CAST(deaths AS DOUBLE) * 100 / sum(deaths) OVER () AS share_pct, notifications,
       CAST(deaths AS DOUBLE) * 100 / notifications AS death_rate_pct
FROM a WHERE deaths > 0
"""


def _positive_of_sex(raw: DataFrame, sex: str) -> DataFrame:
    return distinct_rows(raw.filter(_positive() & (F.col("sexo") == sex)))


def youngest_positive_age(raw: DataFrame, sex: str = FEMALE) -> DataFrame:
    """Lowest numeric age among positive notifications of one sex."""
    return raw.filter(_positive() & (F.col("sexo") == sex)).agg(F.min(_age()).alias("min_age"))


def oldest_positive_age(raw: DataFrame, sex: str = FEMALE) -> DataFrame:
    """Highest numeric age among positive notifications of one sex."""
    return raw.filter(_positive() & (F.col("sexo") == sex)).agg(F.max(_age()).alias("max_age"))


def mean_positive_age(raw: DataFrame, sex: str = FEMALE) -> DataFrame:
    """Rows with an age and their mean age, among positive notifications of one sex."""
    return _positive_of_sex(raw, sex).agg(
        F.count(_age()).alias("n_with_age"), F.avg(_age()).alias("mean_age"))


def youngest_positive_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return youngest_positive_age(notifications(spark, data_dir))


def oldest_positive_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return oldest_positive_age(notifications(spark, data_dir))


def mean_positive_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_positive_age(notifications(spark, data_dir))


_POS_WOMEN = f"{_DISTINCT} SELECT {{agg}} FROM d WHERE resultado_teste = 'Positivo' AND sexo = 'Feminino'"
YOUNGEST_POSITIVE_AGE_SQL = _POS_WOMEN.format(agg=f"min({_AGE}) AS min_age")
OLDEST_POSITIVE_AGE_SQL = _POS_WOMEN.format(agg=f"max({_AGE}) AS max_age")
MEAN_POSITIVE_AGE_SQL = _POS_WOMEN.format(agg=f"count({_AGE}) AS n_with_age, avg({_AGE}) AS mean_age")


def female_fatality_rate_by_state(raw: DataFrame, sex: str = FEMALE, k: int | None = None) -> DataFrame:
    """Per state: positive cases of one sex, their deaths and 100 × deaths / cases; highest first (top ``k``)."""
    per_state = (_positive_of_sex(raw, sex).groupBy("estado")
                 .agg(F.count(F.lit(1)).alias("cases"), F.count_if(F.col("evolucao_caso") == DEATH).alias("deaths")))
    ranked = per_state.withColumn("rate_pct", rate(F.col("deaths"), F.col("cases"), 100.0))
    order = [F.col("rate_pct").desc(), F.col("estado").asc_nulls_first()]
    return ranked.orderBy(*order) if k is None else top_k(ranked, k, order)


def female_fatality_rate_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return female_fatality_rate_by_state(notifications(spark, data_dir))


FEMALE_FATALITY_RATE_BY_STATE_SQL = f"""{_DISTINCT}
SELECT estado, count(*) AS cases, count(*) FILTER (WHERE evolucao_caso = 'Óbito') AS deaths,
       CAST(count(*) FILTER (WHERE evolucao_caso = 'Óbito') AS DOUBLE) * 100 / count(*) AS rate_pct
FROM d WHERE resultado_teste = 'Positivo' AND sexo = 'Feminino' GROUP BY estado
"""


# ---------------------------------------------------------------- cities

def top_city_by_deaths(raw: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """The state's city (as stored) with the most deaths; no row without deaths."""
    kept = distinct_rows(raw.filter((F.col("estado") == state) & (F.col("evolucao_caso") == DEATH)))
    counts = kept.groupBy("municipio").agg(F.count(F.lit(1)).alias("deaths"))
    return top_k(counts, 1, [F.col("deaths").desc(), F.col("municipio").asc_nulls_first()])


def top_city_by_deaths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_city_by_deaths(notifications(spark, data_dir))


TOP_CITY_BY_DEATHS_SQL = f"""{_DISTINCT}
SELECT municipio, count(*) AS deaths FROM d WHERE estado = 'PARANÁ' AND evolucao_caso = 'Óbito'
GROUP BY municipio ORDER BY deaths DESC, municipio ASC NULLS FIRST LIMIT 1
"""


def cities_with_positives(raw: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Distinct known cities of a state with at least one positive.

    Existence does not depend on repeated rows, so no de-duplication is needed.
    """
    kept = raw.filter((F.col("estado") == state) & _positive() & is_known(F.col("municipio")))
    return kept.agg(F.count_distinct(F.col("municipio")).alias("n_cities")).select(F.lit(state).alias("state"), "n_cities")


def cities_with_positives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cities_with_positives(notifications(spark, data_dir))


CITIES_WITH_POSITIVES_SQL = """
SELECT 'PARANÁ' AS state, count(DISTINCT municipio) AS n_cities FROM notifications
WHERE estado = 'PARANÁ' AND resultado_teste = 'Positivo' AND municipio NOT IN ('Null', '')
"""


def cities_without_positives(raw: DataFrame, municipalities: DataFrame | int, state: str = DEFAULT_STATE) -> DataFrame:
    """Listed cities of a state that no positive notification names.

    An anti join of the state's list against the cities with a positive;
    adaptive execution broadcasts whichever side its measured size allows.
    """
    if isinstance(municipalities, int):
        # A known number of cities, without a list: subtract the cities that have a positive.
        found = cities_with_positives(raw, state)
        return found.select("state", F.lit(municipalities).cast("long").alias("cities_in_state"),
                            (F.lit(municipalities) - F.col("n_cities")).alias("cities_without_positive"))
    listed = municipalities.filter(F.col("estado") == state).select("municipio")
    positive_cities = (raw.filter((F.col("estado") == state) & _positive()).select("municipio").distinct()
                       .withColumn("_has_positive", F.lit(True)))
    return (listed.join(positive_cities, on="municipio", how="left")
            .agg(F.count(F.lit(1)).alias("cities_in_state"),
                 F.count_if(F.col("_has_positive").isNull()).alias("cities_without_positive"))
            .select(F.lit(state).alias("state"), "cities_in_state", "cities_without_positive"))


def cities_without_positives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cities_without_positives(notifications(spark, data_dir), load_table(spark, data_dir, "municipalities"))


CITIES_WITHOUT_POSITIVES_SQL = """
WITH u AS (SELECT municipio FROM municipalities WHERE estado = 'PARANÁ'),
p AS (SELECT DISTINCT municipio FROM notifications WHERE estado = 'PARANÁ' AND resultado_teste = 'Positivo')
SELECT 'PARANÁ' AS state, (SELECT count(*) FROM u) AS cities_in_state,
       (SELECT count(*) FROM u WHERE municipio NOT IN (SELECT municipio FROM p WHERE municipio IS NOT NULL))
         AS cities_without_positive
"""


def top_cities_positive_women(raw: DataFrame, state: str = DEFAULT_STATE, sex: str = FEMALE,
                              k: int = 5) -> DataFrame:
    """The k cities of a state with the most positive notifications of one sex."""
    kept = distinct_rows(raw.filter((F.col("estado") == state) & (F.col("sexo") == sex) & _positive()))
    counts = kept.groupBy("municipio").agg(F.count(F.lit(1)).alias("positives"))
    return top_k(counts, k, [F.col("positives").desc(), F.col("municipio").asc_nulls_first()])


def top_cities_positive_women_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_cities_positive_women(notifications(spark, data_dir))


TOP_CITIES_POSITIVE_WOMEN_SQL = f"""{_DISTINCT}
SELECT municipio, count(*) AS positives FROM d
WHERE estado = 'PARANÁ' AND sexo = 'Feminino' AND resultado_teste = 'Positivo'
GROUP BY municipio ORDER BY positives DESC, municipio ASC NULLS FIRST LIMIT 5
"""


def _city_counts(raw: DataFrame, *also_by: str) -> DataFrame:
    tested = is_known(F.col("resultado_teste"))
    return distinct_rows(raw).groupBy("estado", "municipio", *also_by).agg(
        F.count(F.lit(1)).alias("notifications"),
        F.count_if(tested).alias("tests"),
        F.count_if(_positive()).alias("positives"),
        F.count_if(F.col("evolucao_caso") == DEATH).alias("deaths"),
        F.count_if(_positive() & (F.col("sexo") == FEMALE)).alias("positive_women"),
        F.count_if(tested & (F.col("resultado_teste") != POSITIVE)).alias("non_positive"),
    )


def top_city_non_positive_rate(raw: DataFrame, min_tests: int = 501) -> DataFrame:
    """Among (state, city) groups with at least ``min_tests`` tests, the highest non-positive share."""
    counts = (_city_counts(raw).filter(F.col("tests") >= min_tests)
              .withColumn("rate", rate(F.col("non_positive"), F.col("tests"))))
    best = top_k(counts, 1, [F.col("rate").desc(), F.col("estado").asc_nulls_first(), F.col("municipio").asc_nulls_first()])
    return best.select("estado", "municipio", "tests", "non_positive", "rate")


def top_city_non_positive_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_city_non_positive_rate(notifications(spark, data_dir))


TOP_CITY_NON_POSITIVE_RATE_SQL = f"""{_DISTINCT},
c AS (SELECT estado, municipio,
             count(*) FILTER (WHERE resultado_teste NOT IN ('Null', '')) AS tests,
             count(*) FILTER (WHERE resultado_teste NOT IN ('Null', '', 'Positivo')) AS non_positive
      FROM d GROUP BY estado, municipio)
SELECT estado, municipio, tests, non_positive, CAST(non_positive AS DOUBLE) / tests AS rate FROM c
WHERE tests >= 501
ORDER BY rate DESC, estado ASC NULLS FIRST, municipio ASC NULLS FIRST LIMIT 1
"""


def city_case_summary(raw: DataFrame) -> DataFrame:
    """One row per stored (state, city): notifications, tests, positives, deaths and shares."""
    counts = _city_counts(raw)
    return counts.select(
        "estado", "municipio", "notifications", "tests", "positives", "deaths", "positive_women",
        rate(F.col("tests") - F.col("positives"), F.col("tests")).alias("non_positive_rate"),
    )


def city_case_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_case_summary(notifications(spark, data_dir))


CITY_CASE_SUMMARY_SQL = f"""{_DISTINCT}
SELECT estado, municipio, count(*) AS notifications,
       count(*) FILTER (WHERE resultado_teste NOT IN ('Null', '')) AS tests,
       count(*) FILTER (WHERE resultado_teste = 'Positivo') AS positives,
       count(*) FILTER (WHERE evolucao_caso = 'Óbito') AS deaths,
       count(*) FILTER (WHERE resultado_teste = 'Positivo' AND sexo = 'Feminino') AS positive_women,
       CASE WHEN count(*) FILTER (WHERE resultado_teste NOT IN ('Null', '')) = 0 THEN NULL ELSE
         (count(*) FILTER (WHERE resultado_teste NOT IN ('Null', ''))
          - count(*) FILTER (WHERE resultado_teste = 'Positivo'))
         / count(*) FILTER (WHERE resultado_teste NOT IN ('Null', '')) END AS non_positive_rate
FROM d GROUP BY estado, municipio
"""


def match_places(places: DataFrame, cities: DataFrame) -> DataFrame:
    """``places`` (municipio_ibge, estado, municipio and more) with the ``listed`` city code each belongs to, or null.

    A code on the list decides. Failing that, state and city name do, once damaged
    encoding is repaired and case and outer white space are ignored; of several
    listed cities with that name the smallest code wins.
    """
    codes = cities.select(F.col("municipio_ibge").alias("_by_code")).distinct()
    names = (cities.groupBy(strip_lower(F.col("estado")).alias("_state"), strip_lower(F.col("municipio")).alias("_city"))
             .agg(F.min("municipio_ibge").alias("_by_name")))
    return (places.withColumns({"_code": blank_to_null(F.col("municipio_ibge")).try_cast("long"),
                                "_state": strip_lower(repair_encoding(F.col("estado"))),
                                "_city": strip_lower(repair_encoding(F.col("municipio")))})
            .join(codes, F.col("_code") == F.col("_by_code"), "left")
            .join(names, ["_state", "_city"], "left")
            .withColumn("listed", F.coalesce("_by_code", "_by_name"))
            .drop("_code", "_state", "_city", "_by_code", "_by_name"))


def municipality_case_report(raw: DataFrame, cities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cases of every listed city, and the distinct notifications that belong to none.

    Notifications are counted per stored place before places are matched, so the
    joins see one row per spelling, however many cases a city has.
    """
    places = match_places(_city_counts(raw, "municipio_ibge"), cities)
    sums = ["notifications", "tests", "positives", "deaths"]
    counts = (places.where("listed is not null").groupBy("listed")
              .agg(*[F.sum(c).alias(c) for c in sums]).withColumnRenamed("listed", "_listed"))
    report = (cities.join(counts, F.col("municipio_ibge") == F.col("_listed"), "left")
              .select("municipio_ibge", "estado", "municipio", *[F.coalesce(c, F.lit(0)).alias(c) for c in sums])
              .withColumn("non_positive_rate", rate(F.col("tests") - F.col("positives"), F.col("tests"))))
    key = ["municipio_ibge", "estado", "municipio"]
    nowhere = places.where("listed is null").select(*[F.col(c).alias(f"_{c}") for c in key])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    return report, distinct_rows(raw).join(nowhere, same, "left_semi")


def municipality_case_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the report and the notifications that match no listed city; return the written report."""
    report, unmatched = municipality_case_report(notifications(spark, data_dir), load_table(spark, data_dir, "municipalities"))
    folder = run_folder(spark, "municipality_case_report", out_dir)
    report.write.mode("errorifexists").parquet(f"{folder}/report")
    unmatched.write.mode("errorifexists").parquet(f"{folder}/unmatched")
    return spark.read.parquet(f"{folder}/report")


def _duck_folded(value: str) -> str:
    return f"lower(regexp_replace({value}, '^\\s+|\\s+$', '', 'g'))"


MUNICIPALITY_CASE_REPORT_SQL = f"""{_DISTINCT},
n AS (SELECT {_duck_folded('estado')} AS s, {_duck_folded('municipio')} AS c, min(municipio_ibge) AS code
      FROM municipalities GROUP BY ALL),
p AS (SELECT *, TRY_CAST(nullif(nullif(municipio_ibge, 'Null'), '') AS BIGINT) AS own,
             {_duck_folded(f"coalesce({_duck_latin1_repair('estado')}, estado)")} AS s,
             {_duck_folded(f"coalesce({_duck_latin1_repair('municipio')}, municipio)")} AS c FROM d),
m AS (SELECT CASE WHEN p.own IN (SELECT municipio_ibge FROM municipalities WHERE municipio_ibge IS NOT NULL)
                  THEN p.own ELSE n.code END AS code,
             resultado_teste, evolucao_caso FROM p LEFT JOIN n ON p.s = n.s AND p.c = n.c),
g AS (SELECT code, count(*) AS notifications, count(*) FILTER (WHERE resultado_teste NOT IN ('Null', '')) AS tests,
             count(*) FILTER (WHERE resultado_teste = 'Positivo') AS positives,
             count(*) FILTER (WHERE evolucao_caso = 'Óbito') AS deaths FROM m GROUP BY code)
SELECT l.municipio_ibge, l.estado, l.municipio, coalesce(notifications, 0) AS notifications, coalesce(tests, 0) AS tests,
       coalesce(positives, 0) AS positives, coalesce(deaths, 0) AS deaths,
       CASE WHEN tests > 0 THEN (tests - positives) / tests END AS non_positive_rate
FROM municipalities l LEFT JOIN g ON l.municipio_ibge = g.code
"""
