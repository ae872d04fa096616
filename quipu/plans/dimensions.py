"""Dimension builds: exchange rates, daily floor area, best prices, countries,
storage locations, geography."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quipu.functions.dates import decode_inverted_date, month_from_parts
from quipu.functions.text import clean_text
from quipu.operators.relational import calendar_spine, join_hierarchy, monthly_to_daily, overlay, stack
from quipu.operators.tables import ensure_table, read_back, replace_partition
from quipu.plans.common import live_texts
from quipu.session import new_location
from quipu.sources.raw import LIVE_CLIENT, read_raw

# Country using each target currency of the USD rate table.
CURRENCY_COUNTRY = {"PEN": "PE", "BOB": "BO", "CLP": "CL"}


def exchange_rates(fx: DataFrame, client: str = LIVE_CLIENT, slice_value: str = "PE") -> DataFrame:
    """Positive standard USD rates to BOB, PEN and CLP with decoded dates."""
    rows = fx.where((F.col("mandt") == client) & (F.col("kurst") == "M")
                    & (F.col("fcurr") == "USD")
                    & F.col("tcurr").isin(list(CURRENCY_COUNTRY)) & (F.col("ukurs") > 0))
    country = F.create_map(*[F.lit(x) for kv in CURRENCY_COUNTRY.items() for x in kv])
    return rows.select(
        F.col("fcurr").alias("monedaOriginal"), F.col("tcurr").alias("cambioMoneda"),
        F.col("ukurs").cast("double").alias("valorCambio"),
        decode_inverted_date("gdatu").alias("fechaInicioVal"),
        country[F.col("tcurr")].alias("codPais"),
        F.lit(slice_value).alias("etlSourceDatabase"))


def replace_slice(df: DataFrame, target: str, slice_value: str,
                  column: str = "etlSourceDatabase") -> DataFrame:
    """Replace one slice partition of ``target`` and read that slice back."""
    ensure_table(df, target, [column])
    replace_partition(df, target, {column: slice_value})
    return read_back(df.sparkSession, target, df.schema).where(F.col(column) == slice_value)


def build_exchange_rates(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """USD exchange-rate dimension, written to its PE slice."""
    target = target or new_location(spark, "cat_cambio_moneda")
    rates = exchange_rates(read_raw(spark, base, "fx_rates"))
    return replace_slice(rates, target, "PE").select(
        "monedaOriginal", "cambioMoneda", "valorCambio", "fechaInicioVal", "codPais",
        "etlSourceDatabase")


BUILD_EXCHANGE_RATES_SQL = """
SELECT fcurr AS monedaOriginal, tcurr AS cambioMoneda, CAST(ukurs AS DOUBLE) AS valorCambio,
  try_strptime(lpad(CAST(99999999 - CAST(gdatu AS INTEGER) AS VARCHAR), 8, '0'), '%Y%m%d')::DATE AS fechaInicioVal,
  CASE tcurr WHEN 'PEN' THEN 'PE' WHEN 'BOB' THEN 'BO' WHEN 'CLP' THEN 'CL' END AS codPais,
  'PE' AS etlSourceDatabase
FROM fx_rates WHERE mandt = '300' AND kurst = 'M' AND fcurr = 'USD' AND tcurr IN ('BOB', 'PEN', 'CLP') AND ukurs > 0
"""


def monthly_floor_area(area: DataFrame) -> DataFrame:
    """One row per store and month: the country override beats the general
    report, even where its areas are null."""
    keyed = area.dropDuplicates(["cod_centro", "anio", "mes", "source"])
    general = keyed.where(F.col("source") != F.lit("country"))
    country = keyed.where(F.col("source") == F.lit("country"))
    return overlay(general, country, ["cod_centro", "anio", "mes"]) \
        .withColumn("mes_inicio", month_from_parts("anio", "mes"))


def floor_area_daily(area: DataFrame) -> DataFrame:
    """Monthly areas repeated on every day of the month (nulls as 0); days of
    months without any report give one row with null store and areas."""
    monthly = monthly_floor_area(area)
    daily = monthly_to_daily(monthly, "mes_inicio", "fechaM2").select(
        F.col("cod_centro").alias("mcuCod"), "fechaM2",
        F.coalesce(F.col("metros"), F.lit(0)).cast("double").alias("metros"),
        F.coalesce(F.col("metros_ex"), F.lit(0)).cast("double").alias("metrosExhibicion"),
        F.coalesce(F.col("metros_bo"), F.lit(0)).cast("double").alias("metrosBodega"))
    spine = calendar_spine(monthly, "mes_inicio", "fechaM2")
    months = monthly.select(F.col("mes_inicio").alias("__m")).distinct()
    gaps = spine.join(months, F.trunc("fechaM2", "month") == F.col("__m"), "left_anti")
    return stack(daily, gaps.select(F.lit(None).cast("string").alias("mcuCod"), "fechaM2"))


def build_floor_area_daily(spark: SparkSession, base: str, target: str | None = None,
                           slice_value: str = "EC") -> DataFrame:
    """Daily floor area per store, written to its slice and read back."""
    target = target or new_location(spark, "cat_m2")
    daily = floor_area_daily(read_raw(spark, base, "store_area")) \
        .withColumn("etlSourceDatabase", F.lit(slice_value))
    return replace_slice(daily, target, slice_value).select(
        "mcuCod", "fechaM2", "metros", "metrosExhibicion", "metrosBodega")


BUILD_FLOOR_AREA_DAILY_SQL = """
WITH a AS (SELECT DISTINCT ON (cod_centro, anio, mes, source) * FROM store_area),
m AS (SELECT * FROM a WHERE source = 'country'
      UNION ALL
      SELECT * FROM a g WHERE source <> 'country' AND NOT EXISTS (
        SELECT 1 FROM a c WHERE c.source = 'country' AND c.cod_centro = g.cod_centro AND c.anio = g.anio AND c.mes = g.mes)),
mm AS (SELECT *, make_date(anio, mes, 1) AS m0 FROM m),
b AS (SELECT min(m0) AS lo, max(m0) AS hi FROM mm),
spine AS (SELECT unnest(generate_series(lo, last_day(hi), INTERVAL 1 DAY))::DATE AS d FROM b)
SELECT mm.cod_centro AS mcuCod, s.d AS fechaM2, CAST(coalesce(metros, 0) AS DOUBLE) AS metros,
  CAST(coalesce(metros_ex, 0) AS DOUBLE) AS metrosExhibicion, CAST(coalesce(metros_bo, 0) AS DOUBLE) AS metrosBodega
FROM mm JOIN spine s ON date_trunc('month', s.d) = mm.m0
UNION ALL
SELECT NULL, d, NULL, NULL, NULL FROM spine WHERE date_trunc('month', d)::DATE NOT IN (SELECT m0 FROM mm)
"""


def best_prices(prices: DataFrame) -> DataFrame:
    """One moving-average price per product and plant: the highest non-zero
    price, or 0 when every price of the pair is 0."""
    nonzero = F.when(F.col("verpr") != 0, F.col("verpr"))
    return prices.groupBy("matnr", "bwkey").agg(
        F.coalesce(F.max(nonzero), F.lit(0)).cast(DecimalType(15, 2)).alias("verpr"))


def best_price_per_material(spark: SparkSession, base: str) -> DataFrame:
    """Deterministic moving-average price per product and plant."""
    return best_prices(read_raw(spark, base, "material_prices"))


BEST_PRICE_PER_MATERIAL_SQL = """
SELECT matnr, bwkey, CAST(coalesce(max(CASE WHEN verpr <> 0 THEN verpr END), 0) AS DECIMAL(15,2)) AS verpr
FROM material_prices GROUP BY matnr, bwkey
"""


# --------------------------------------------------------------------------
# Countries and storage locations

# Spanish names and nationalities of the countries in the extracts.
COUNTRY_TEXTS = [
    ("EC", "ECUADOR", "ECUATORIANA"),
    ("PE", "PERU", "PERUANA"),
    ("BO", "BOLIVIA", "BOLIVIANA"),
    ("CL", "CHILE", "CHILENA"),
]
# Slice of the warehouse holding each country's rows (Bolivia lives in PE).
COUNTRY_SLICE = {"EC": "EC", "PE": "PE", "BO": "PE"}


def countries(spark: SparkSession, base: str) -> DataFrame:
    """Country dimension per slice: countries invoiced by the live client,
    with Spanish name, nationality and local currency (the currency most of
    the country's invoices use)."""
    from quipu.operators.relational import top_one

    docs = read_raw(spark, base, "billing_docs").where(F.col("mandt") == LIVE_CLIENT)
    usage = docs.groupBy("land1", "waerk").agg(F.count(F.lit(1)).alias("__n"))
    currency = top_one(usage, ["land1"], [F.col("__n").desc(), F.col("waerk")])
    texts = spark.createDataFrame(COUNTRY_TEXTS, "land1 string, descPais string, nacionalidad string")
    slices = spark.createDataFrame(list(COUNTRY_SLICE.items()), "land1 string, etlSourceDatabase string")
    x = currency.join(F.broadcast(texts), "land1", "left").join(F.broadcast(slices), "land1")
    return x.select(F.col("land1").alias("codPais"), "descPais", "nacionalidad",
                    F.col("waerk").alias("moneda"), "etlSourceDatabase")


def build_countries(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Country dimension written slice by slice and read back."""
    target = target or new_location(spark, "cat_pais")
    dim = countries(spark, base)
    for slice_value in sorted(set(COUNTRY_SLICE.values())):
        replace_slice(dim.where(F.col("etlSourceDatabase") == slice_value), target, slice_value)
    return read_back(spark, target, dim.schema).select(*dim.columns)


BUILD_COUNTRIES_SQL = """
WITH u AS (SELECT land1, waerk, count(*) AS n FROM billing_docs WHERE mandt = '300' GROUP BY ALL),
c AS (SELECT land1, arg_max(waerk, (n, -ascii(waerk))) AS waerk FROM u GROUP BY land1)
SELECT land1 AS codPais,
  CASE land1 WHEN 'EC' THEN 'ECUADOR' WHEN 'PE' THEN 'PERU' WHEN 'BO' THEN 'BOLIVIA' WHEN 'CL' THEN 'CHILE' END AS descPais,
  CASE land1 WHEN 'EC' THEN 'ECUATORIANA' WHEN 'PE' THEN 'PERUANA' WHEN 'BO' THEN 'BOLIVIANA' WHEN 'CL' THEN 'CHILENA' END AS nacionalidad,
  waerk AS moneda, CASE land1 WHEN 'EC' THEN 'EC' ELSE 'PE' END AS etlSourceDatabase
FROM c WHERE land1 IN ('EC', 'PE', 'BO')
"""


def plant_countries(spark: SparkSession, base: str) -> DataFrame:
    """Country of each plant: the country most of its invoice lines are
    billed in (ties to the smaller code)."""
    from quipu.operators.relational import top_one

    items = read_raw(spark, base, "billing_items").select("mandt", "vbeln", "werks")
    docs = read_raw(spark, base, "billing_docs").select("mandt", "vbeln", "land1")
    usage = items.join(docs, ["mandt", "vbeln"]).groupBy("werks", "land1") \
        .agg(F.count(F.lit(1)).alias("__n"))
    return top_one(usage, ["werks"], [F.col("__n").desc(), F.col("land1")]).select("werks", "land1")


def storage_locations(spark: SparkSession, base: str) -> DataFrame:
    """Storage-location dimension: every (plant, location) in use, plus an
    unknown 'ND' member per plant, with the plant's country and slice.
    Movements are Ecuadorian, so plants seen only in movements are EC."""
    from quipu.plans.stock import add_unknown_location_members

    members = add_unknown_location_members(spark, base)
    country = plant_countries(spark, base)
    slices = spark.createDataFrame(list(COUNTRY_SLICE.items()), "land1 string, etlSourceDatabase string")
    x = members.join(country, "werks", "left") \
        .withColumn("land1", F.coalesce(F.col("land1"), F.lit("EC"))) \
        .join(F.broadcast(slices), "land1", "left")
    return x.select(F.col("lgort").alias("almCodigo"), "almNombre",
                    F.lit(None).cast("string").alias("almTipoCen"), F.col("werks").alias("mcuCod"),
                    F.col("land1").alias("codPais"), "etlSourceDatabase")


def build_storage_locations(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Storage-location dimension written per slice and clustered on plant."""
    target = target or new_location(spark, "cat_almacen")
    dim = storage_locations(spark, base)
    for slice_value in sorted(set(COUNTRY_SLICE.values())):
        replace_slice(dim.where(F.col("etlSourceDatabase") == slice_value), target, slice_value)
    return read_back(spark, target, dim.schema).select(*dim.columns)


def geography(spark: SparkSession, base: str, country: str = "EC", stray: Sequence[str] = ("’A", "’U")) -> DataFrame:
    """Country, province and city, one row per city, with Spanish names.

    Province names are upper-cased and lose the ``stray`` marks of a wrong
    encoding.  Cities of an unknown province are dropped.
    """
    texts = live_texts(spark, base).where((F.col("spras") == "S") & (F.col("land1") == country)) \
        .dropDuplicates(["domain", "code"])

    def level(domain: str, code: str, name: str, *more: Column) -> DataFrame:
        return texts.where(F.col("domain") == domain).select(F.col("code").alias(code), F.col("text").alias(name), *more)

    provinces = level("PROVINCE", "geoCodProvincia", "geoProvincia", F.col("land1").alias("geoCodPais")) \
        .withColumn("geoProvincia", clean_text("geoProvincia", stray))
    return join_hierarchy([
        (level("COUNTRY", "geoCodPais", "geoDescPais"), []), (provinces, ["geoCodPais"]),
        (level("CITY", "geoCodCiudad", "geoCiudad", F.col("parent").alias("geoCodProvincia")), ["geoCodProvincia"]),
    ]).select("geoCodPais", "geoDescPais", "geoCodProvincia", "geoProvincia", "geoCodCiudad", "geoCiudad",
              F.lit(country).alias("etlSourceDatabase"))


def build_geography(spark: SparkSession, base: str, target: str | None = None, country: str = "EC") -> DataFrame:
    """Geography dimension written to its slice and read back."""
    target = target or new_location(spark, "cat_geografica")
    dim = geography(spark, base, country)
    replace_slice(dim, target, country)
    return read_back(spark, target, dim.schema).select(*dim.columns)


BUILD_GEOGRAPHY_SQL = """
WITH t AS (SELECT DISTINCT * FROM code_texts WHERE mandt = '300' AND spras = 'S' AND land1 = 'EC')
SELECT n.code AS geoCodPais, n.text AS geoDescPais, p.code AS geoCodProvincia,
  trim(replace(replace(upper(p.text), '’A', ''), '’U', '')) AS geoProvincia, c.code AS geoCodCiudad, c.text AS geoCiudad,
  'EC' AS etlSourceDatabase
FROM t n JOIN t p ON p.domain = 'PROVINCE' JOIN t c ON c.domain = 'CITY' AND c.parent = p.code
WHERE n.domain = 'COUNTRY' AND n.code = 'EC'
"""
