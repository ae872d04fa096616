"""Line-level invoice queries: signs, conditions, unit prices, locations,
returns dating, currency restatement and simple enrichments.

Each query has a DuckDB statement beside it (``*_SQL``) stating the same
result over the raw tables registered as views under their own names; the
tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quipu.functions.dates import decode_date, decode_inverted_date, decode_time
from quipu.functions.text import drop_last_char, empty_to_null, first_char_code
from quipu.operators.relational import key_or_own, recode
from quipu.plans.common import lines_with_headers, with_line_costs
from quipu.rules.config import (
    RAW_NET_TYPE_EC,
    RETURN_TYPES_EC,
    RETURN_TYPES_PE,
    SERVICE_GROUP,
    WEB_CHANNEL,
    WHOLESALE_PLANT_PREFIXES,
    WHOLESALE_TYPES,
)
from quipu.rules.signs import attach_sign_rules, cost_probe, force_sign, multiply_sign, sign_ec, sign_pe_bo
from quipu.sources.raw import LIVE_CLIENT, live_lines, read_raw, scope_to_client



def _exact_div_sql(num: str, num_scale: int, den: str, den_scale: int, places: int = 2) -> str:
    """DuckDB text for ``round(num / den, places)`` half-up in exact integer
    arithmetic (DuckDB divides decimals in floating point)."""
    n = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {10 ** (den_scale - num_scale + places)})"
    d = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return f"(sign({n}) * sign({d}) * {q}) / {10 ** places}"


# --------------------------------------------------------------------------
# Sign rules


def signed_lines_ec(spark: SparkSession, base: str, valid_date: bool = False) -> DataFrame:
    """Ecuadorian lines with forced signs (all columns kept)."""
    lines = lines_with_headers(spark, base, ["fkart", "land1", "fkdat"], valid_date=valid_date)
    lines = lines.where(F.col("land1") == F.lit("EC"))
    rules = read_raw(spark, base, "sign_rules")
    return sign_ec(attach_sign_rules(lines, rules), RAW_NET_TYPE_EC)


def sign_lines_ec(spark: SparkSession, base: str) -> DataFrame:
    """Ecuador: forced signs on quantity, net value and tax by invoice type."""
    return signed_lines_ec(spark, base).select(
        "vbeln", "posnr", "fkart", "cantidadFactura", "valorNetoFactura", "importeImpuesto",
        "valorFactura")


SIGN_LINES_EC_SQL = """
WITH l AS (SELECT DISTINCT * FROM billing_items WHERE mandt = '300'),
h AS (SELECT * FROM billing_docs WHERE mandt = '300' AND land1 = 'EC'),
r AS (SELECT DISTINCT country, fkart, ind_value, ind_qty, ind_tax FROM sign_rules WHERE country = 'EC'),
x AS (
  SELECT l.vbeln, l.posnr, h.fkart, l.fkimg, l.netwr, l.mwsbp, r.ind_value, r.ind_qty, r.ind_tax
  FROM l JOIN h ON l.vbeln = h.vbeln AND l.mandt = h.mandt
  LEFT JOIN r ON r.fkart = h.fkart)
SELECT vbeln, posnr, fkart,
  CAST(CASE WHEN ind_qty = 0 THEN 0 WHEN ind_qty < 0 THEN -abs(fkimg) ELSE abs(fkimg) END AS DECIMAL(13,3)) AS cantidadFactura,
  CAST(CASE WHEN fkart = 'ZTKF' THEN netwr WHEN ind_value = 0 THEN 0 WHEN ind_value < 0 THEN -abs(netwr) ELSE abs(netwr) END AS DECIMAL(15,2)) AS valorNetoFactura,
  CAST(CASE WHEN ind_tax = 0 THEN 0 WHEN ind_tax < 0 THEN -abs(mwsbp) ELSE abs(mwsbp) END AS DECIMAL(15,2)) AS importeImpuesto,
  CAST(CAST(CASE WHEN fkart = 'ZTKF' THEN netwr WHEN ind_value = 0 THEN 0 WHEN ind_value < 0 THEN -abs(netwr) ELSE abs(netwr) END AS DECIMAL(15,2))
     + CAST(CASE WHEN ind_tax = 0 THEN 0 WHEN ind_tax < 0 THEN -abs(mwsbp) ELSE abs(mwsbp) END AS DECIMAL(15,2)) AS DECIMAL(16,2)) AS valorFactura
FROM x
"""


def signed_lines_pe_bo(spark: SparkSession, base: str, valid_date: bool = False) -> DataFrame:
    """Peruvian and Bolivian lines with multiplied signs (all columns kept)."""
    lines = lines_with_headers(spark, base, ["fkart", "land1", "fkdat"], valid_date=valid_date)
    lines = lines.where(F.col("land1").isin("PE", "BO"))
    rules = read_raw(spark, base, "sign_rules")
    return sign_pe_bo(attach_sign_rules(lines, rules))


def sign_lines_pe_bo(spark: SparkSession, base: str) -> DataFrame:
    """Peru/Bolivia: multiplied indicators, truncated quantity, fallbacks."""
    return signed_lines_pe_bo(spark, base).select(
        "vbeln", "posnr", "land1", "cantidadFactura", "valorNetoFactura", "valorFactura",
        "importeImpuesto")


_PE_SIGN = """CASE WHEN {x} < 0 AND {i} < 0 AND coalesce(doc_kind, '') <> 'N' THEN {x} ELSE {x} * {i} END"""
SIGN_LINES_PE_BO_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM billing_items WHERE mandt = '300'),
h AS (SELECT * FROM billing_docs WHERE mandt = '300' AND land1 IN ('PE', 'BO')),
r AS (SELECT DISTINCT country, fkart, ind_value, ind_qty, ind_tax, doc_kind FROM sign_rules),
x AS (
  SELECT l.vbeln, l.posnr, h.land1, l.fkimg, trunc(l.fkimg)::INTEGER AS q, l.netwr, l.kzwi1, l.mwsbp,
         r.ind_value, r.ind_qty, r.ind_tax, r.doc_kind, r.country IS NOT NULL AS has_rule
  FROM l JOIN h ON l.vbeln = h.vbeln AND l.mandt = h.mandt
  LEFT JOIN r ON r.country = h.land1 AND r.fkart = h.fkart)
SELECT vbeln, posnr, land1,
  CAST(CASE WHEN NOT has_rule AND land1 = 'BO' THEN fkimg WHEN NOT has_rule THEN NULL
       ELSE {_PE_SIGN.format(x='q', i='ind_qty')} END AS DECIMAL(13,3)) AS cantidadFactura,
  CAST(CASE WHEN NOT has_rule THEN netwr ELSE {_PE_SIGN.format(x='netwr', i='ind_value')} END AS DECIMAL(15,2)) AS valorNetoFactura,
  CAST(CASE WHEN NOT has_rule AND land1 = 'BO' THEN kzwi1 WHEN NOT has_rule THEN NULL
       ELSE {_PE_SIGN.format(x='kzwi1', i='ind_value')} END AS DECIMAL(15,2)) AS valorFactura,
  CAST(CASE WHEN NOT has_rule AND land1 = 'BO' THEN mwsbp WHEN NOT has_rule THEN NULL
       ELSE {_PE_SIGN.format(x='mwsbp', i='ind_tax')} END AS DECIMAL(15,2)) AS importeImpuesto
FROM x
"""

# --------------------------------------------------------------------------
# Flagship: net sales, cost and margin per month and country


def signed_net_and_cost(spark: SparkSession, base: str) -> DataFrame:
    """Every dated live line with its signed net value and signed cost.

    One pass over the lines: the sign rule is looked up once per line and
    both the EC (forced) and PE/BO (multiplied) conventions are evaluated as
    column expressions, selected by the header's country.
    """
    lines = lines_with_headers(spark, base, ["fkart", "land1", "fkdat", "knumv"])
    lines = with_line_costs(spark, base, lines)
    rules = read_raw(spark, base, "sign_rules")
    x = attach_sign_rules(lines, rules)
    cost = F.coalesce(F.col("costo_vprs"), F.lit(0))
    ec = F.col("land1") == F.lit("EC")
    pe_bo = F.col("land1").isin("PE", "BO")
    net = (F.when(ec & (F.col("fkart") == F.lit(RAW_NET_TYPE_EC)), F.col("netwr"))
           .when(ec, force_sign("netwr", "ind_value"))
           .when(pe_bo & ~F.col("has_rule"), F.col("netwr"))
           .when(pe_bo, multiply_sign("netwr", "ind_value", "doc_kind")))
    signed_cost = (F.when(ec, force_sign(cost, "ind_value"))
                   .when(pe_bo & ~F.col("has_rule"), cost)
                   .when(pe_bo, multiply_sign(cost, "ind_value", "doc_kind", cost_probe())))
    return x.select(
        "vbeln", "posnr", "land1", "fkart",
        F.trunc(decode_date("fkdat"), "month").alias("mes"),
        F.coalesce(net, F.lit(0)).cast(DecimalType(15, 2)).alias("net"),
        F.coalesce(signed_cost, F.lit(0)).cast(DecimalType(25, 2)).alias("cost"))


def net_sales_margin_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Net sales, cost and margin by billing month and country, returns
    signed by the sign rules."""
    lines = signed_net_and_cost(spark, base)
    agg = lines.groupBy("mes", "land1").agg(
        F.sum("net").cast(DecimalType(38, 2)).alias("net"),
        F.sum("cost").cast(DecimalType(38, 2)).alias("cost"))
    return agg.withColumn("margin", (F.col("net") - F.col("cost")).cast(DecimalType(38, 2)))


NET_SALES_MARGIN_MONTHLY_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM billing_items WHERE mandt = '300'),
h AS (SELECT * FROM billing_docs WHERE mandt = '300' AND fkdat <> '00000000'),
c AS (SELECT knumv, kposn, sum(CASE WHEN kschl = 'VPRS' THEN kwert END) AS vprs,
        sum(CASE WHEN kschl = 'VPRS' THEN kwert_k END) AS vprs_k
      FROM pricing_conds WHERE mandt = '300' GROUP BY knumv, kposn),
r AS (SELECT DISTINCT country, fkart, ind_value, doc_kind FROM sign_rules),
x AS (
  SELECT h.land1, h.fkart, date_trunc('month', try_strptime(h.fkdat, '%Y%m%d'))::DATE AS mes,
         l.netwr, coalesce(c.vprs, 0) AS cost, CASE h.land1 WHEN 'PE' THEN c.vprs_k ELSE c.vprs END AS probe, r.ind_value, r.doc_kind, r.country IS NOT NULL AS has_rule
  FROM l JOIN h ON l.vbeln = h.vbeln AND l.mandt = h.mandt
  LEFT JOIN c ON c.knumv = h.knumv AND c.kposn = l.posnr
  LEFT JOIN r ON r.country = h.land1 AND r.fkart = h.fkart),
s AS (
  SELECT mes, land1,
    coalesce(CASE
      WHEN land1 = 'EC' AND fkart = 'ZTKF' THEN netwr
      WHEN land1 = 'EC' THEN CASE WHEN ind_value = 0 THEN 0 WHEN ind_value < 0 THEN -abs(netwr) ELSE abs(netwr) END
      WHEN land1 IN ('PE', 'BO') AND NOT has_rule THEN netwr
      WHEN land1 IN ('PE', 'BO') THEN {_PE_SIGN.format(x='netwr', i='ind_value')}
    END, 0) AS net,
    coalesce(CASE
      WHEN land1 = 'EC' THEN CASE WHEN ind_value = 0 THEN 0 WHEN ind_value < 0 THEN -abs(cost) ELSE abs(cost) END
      WHEN land1 IN ('PE', 'BO') AND NOT has_rule THEN cost
      WHEN land1 IN ('PE', 'BO') THEN CASE WHEN probe < 0 AND ind_value < 0 AND coalesce(doc_kind, '') <> 'N' THEN cost ELSE cost * ind_value END
    END, 0) AS cost
  FROM x)
SELECT mes, land1, CAST(sum(net) AS DECIMAL(38,2)) AS net, CAST(sum(cost) AS DECIMAL(38,2)) AS cost,
       CAST(sum(net) - sum(cost) AS DECIMAL(38,2)) AS margin
FROM s GROUP BY mes, land1
"""

# --------------------------------------------------------------------------
# Price conditions, unit prices, wholesale


def price_condition_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per line: the cost condition total and the discount ratio."""
    lines = with_line_costs(spark, base, live_lines(spark, base))
    discount = F.coalesce(F.col("descuento"), F.lit(0))
    ratio = F.round(F.try_divide(F.abs(discount), F.col("kzwi1")), 2)
    return lines.select(
        "vbeln", "posnr",
        F.col("costo_vprs").cast(DecimalType(25, 2)).alias("costo_vprs"),
        F.coalesce(F.col("descuento"), F.lit(0)).cast(DecimalType(25, 2)).alias("descuento"),
        F.when(F.coalesce(F.col("kzwi1"), F.lit(0)) == F.lit(0), F.lit(0))
        .otherwise(ratio).cast(DecimalType(10, 2)).alias("ratio_descuento"))


PRICE_CONDITION_TOTALS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM billing_items WHERE mandt = '300'),
h AS (SELECT vbeln, knumv FROM billing_docs WHERE mandt = '300'),
c AS (SELECT knumv, kposn,
        sum(CASE WHEN kschl = 'VPRS' THEN kwert END) AS vprs,
        coalesce(sum(CASE WHEN kschl IN ('ZED1','ZED2','ZADE','ZDCE','ZDGL') THEN kwert END), 0) AS descuento
      FROM pricing_conds WHERE mandt = '300' GROUP BY knumv, kposn)
SELECT l.vbeln, l.posnr, CAST(c.vprs AS DECIMAL(25,2)) AS costo_vprs,
  CAST(coalesce(c.descuento, 0) AS DECIMAL(25,2)) AS descuento,
  CAST(CASE WHEN coalesce(l.kzwi1, 0) = 0 THEN 0
       ELSE {_exact_div_sql('abs(coalesce(c.descuento, 0))', 2, 'l.kzwi1', 2)} END AS DECIMAL(10,2)) AS ratio_descuento
FROM l LEFT JOIN h ON h.vbeln = l.vbeln
LEFT JOIN c ON c.knumv = h.knumv AND c.kposn = l.posnr
"""


def unit_price_ec(spark: SparkSession, base: str) -> DataFrame:
    """Guarded unit price, unit cost, margin and gross value per line."""
    lines = with_line_costs(spark, base, live_lines(spark, base))
    qty = F.col("fkimg")
    cost = F.coalesce(F.col("costo_vprs"), F.lit(0))
    unit = F.round(F.try_divide(F.col("netwr"), F.when(qty == 0, F.lit(1)).otherwise(qty)), 2)
    unit_cost = F.when(qty == 0, F.lit(0)).otherwise(F.round(F.try_divide(cost, qty), 2))
    return lines.select(
        "vbeln", "posnr",
        unit.cast(DecimalType(20, 2)).alias("valorUnitario"),
        unit_cost.cast(DecimalType(20, 2)).alias("costoUnitario"),
        (F.col("netwr") - cost).cast(DecimalType(26, 2)).alias("margen"),
        (F.col("netwr") + F.col("mwsbp")).cast(DecimalType(16, 2)).alias("valorFactura"))


UNIT_PRICE_EC_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM billing_items WHERE mandt = '300'),
h AS (SELECT vbeln, knumv FROM billing_docs WHERE mandt = '300'),
c AS (SELECT knumv, kposn, sum(CASE WHEN kschl = 'VPRS' THEN kwert END) AS vprs
      FROM pricing_conds WHERE mandt = '300' GROUP BY knumv, kposn),
x AS (SELECT l.*, coalesce(c.vprs, 0) AS cost FROM l LEFT JOIN h ON h.vbeln = l.vbeln
      LEFT JOIN c ON c.knumv = h.knumv AND c.kposn = l.posnr)
SELECT vbeln, posnr,
  CAST({_exact_div_sql('netwr', 2, 'CASE WHEN fkimg = 0 THEN 1 ELSE fkimg END', 3)} AS DECIMAL(20,2)) AS valorUnitario,
  CAST(CASE WHEN fkimg = 0 THEN 0 ELSE {_exact_div_sql('cost', 2, 'fkimg', 3)} END AS DECIMAL(20,2)) AS costoUnitario,
  CAST(netwr - cost AS DECIMAL(26,2)) AS margen,
  CAST(netwr + mwsbp AS DECIMAL(16,2)) AS valorFactura
FROM x
"""


def wholesale_flag(types: Sequence[str] = WHOLESALE_TYPES,
                   prefixes: Sequence[str] = WHOLESALE_PLANT_PREFIXES) -> F.Column:
    """Peruvian wholesale: country PE, a wholesale invoice type and a plant
    with a wholesale prefix."""
    plant = F.substring(F.col("werks"), 1, 2)
    return ((F.col("land1") == F.lit("PE")) & F.col("fkart").isin(list(types))
            & plant.isin(list(prefixes)))


def split_wholesale(spark: SparkSession, base: str) -> DataFrame:
    """Flag Peruvian wholesale lines and split their measures."""
    lines = lines_with_headers(spark, base, ["fkart", "land1", "knumv"], valid_date=False,
                               how="left")
    lines = with_line_costs(spark, base, lines)
    wh = F.coalesce(wholesale_flag(), F.lit(False))

    def part(c: F.Column, dtype: DecimalType) -> F.Column:
        return F.when(wh, c).otherwise(F.lit(0)).cast(dtype)

    return lines.select(
        "vbeln", "posnr",
        F.when(wh, F.lit("S")).otherwise(F.lit("N")).alias("wholesale"),
        part(F.col("netwr"), DecimalType(15, 2)).alias("netoWh"),
        part(F.col("kzwi1"), DecimalType(15, 2)).alias("brutoWh"),
        part(F.col("mwsbp"), DecimalType(15, 2)).alias("impuestoWh"),
        part(F.coalesce(F.col("costo_vprs"), F.lit(0)), DecimalType(25, 2)).alias("costoWh"))


SPLIT_WHOLESALE_SQL = """
WITH l AS (SELECT DISTINCT * FROM billing_items WHERE mandt = '300'),
h AS (SELECT vbeln, knumv, fkart, land1 FROM billing_docs WHERE mandt = '300'),
c AS (SELECT knumv, kposn, sum(CASE WHEN kschl = 'VPRS' THEN kwert END) AS vprs
      FROM pricing_conds WHERE mandt = '300' GROUP BY knumv, kposn),
x AS (SELECT l.*, h.fkart, h.land1, coalesce(c.vprs, 0) AS cost,
        coalesce(h.land1 = 'PE' AND h.fkart IN ('ZNCD','ZNCL','ZNCP','ZNCB','ZFMY','ZNCQ','ZFIN','ZNDV','S1','ZFRG','ZANF','S2','ZFVG','ZNCV','ZFXT','ZFXI','ZFXX','ZINT','ZNCI')
                 AND substr(l.werks, 1, 2) IN ('CP','CF','CT','CV'), false) AS wh
      FROM l LEFT JOIN h ON h.vbeln = l.vbeln
      LEFT JOIN c ON c.knumv = h.knumv AND c.kposn = l.posnr)
SELECT vbeln, posnr, CASE WHEN wh THEN 'S' ELSE 'N' END AS wholesale,
  CAST(CASE WHEN wh THEN netwr ELSE 0 END AS DECIMAL(15,2)) AS netoWh,
  CAST(CASE WHEN wh THEN kzwi1 ELSE 0 END AS DECIMAL(15,2)) AS brutoWh,
  CAST(CASE WHEN wh THEN mwsbp ELSE 0 END AS DECIMAL(15,2)) AS impuestoWh,
  CAST(CASE WHEN wh THEN cost ELSE 0 END AS DECIMAL(25,2)) AS costoWh
FROM x
"""

# --------------------------------------------------------------------------
# Location re-attribution


def reassigned_location(web_location: str = "PR01") -> tuple[F.Column, F.Column]:
    """Plant and storage location after the ordered first-match rules of
    each country (EC, PE, BO).  Needs werks, lgort, fkart, vtweg, zuonr,
    land1."""
    werks, lgort, fkart = F.col("werks"), F.col("lgort"), F.col("fkart")
    vtweg, zuonr, land1 = F.col("vtweg"), F.col("zuonr"), F.col("land1")
    web = vtweg == F.lit(WEB_CHANNEL)
    no_loc = lgort.isNull() | (lgort == F.lit(""))
    ec, pe, bo = land1 == F.lit("EC"), land1 == F.lit("PE"), land1 == F.lit("BO")
    pe_web_return = ((vtweg == F.lit("10")) & (fkart == F.lit("ZTNE"))
                     & (zuonr.startswith("01-0FE02") | zuonr.startswith("03-0BE02")))
    rules = [
        (ec & (werks == F.lit("MWEC")), ("WC03", web_location)),
        (ec & (werks == F.lit("WD03")), ("MWEC", web_location)),
        (ec & ((fkart == F.lit("ZFET")) | ((fkart == F.lit("ZANF")) & web)), ("MWEC", web_location)),
        (ec & fkart.isin("ZTNCE", "ZTNE") & web, ("WC03", web_location)),
        (ec & no_loc, (werks, "ND")),
        (pe & (web | F.coalesce(pe_web_return, F.lit(False))), ("ETR1", web_location)),
        (pe & no_loc, (werks, None)),
        (bo & web, ("ECB1", web_location)),
        (bo & no_loc, (werks, None)),
    ]
    plant = recode([(F.coalesce(c, F.lit(False)), v[0]) for c, v in rules], werks)
    location = recode([(F.coalesce(c, F.lit(False)), v[1] if v[1] is not None else F.lit(None).cast("string"))
                       for c, v in rules], lgort)
    return plant, location


def reassign_location(spark: SparkSession, base: str) -> DataFrame:
    """Re-attribute each line's plant and storage location."""
    lines = lines_with_headers(spark, base, ["fkart", "vtweg", "zuonr", "land1"],
                               valid_date=False, how="left")
    plant, location = reassigned_location()
    return lines.select("vbeln", "posnr", "land1", plant.alias("plant"),
                        location.alias("location"))


REASSIGN_LOCATION_SQL = """
WITH l AS (SELECT DISTINCT * FROM billing_items WHERE mandt = '300'),
h AS (SELECT vbeln, fkart, vtweg, zuonr, land1 FROM billing_docs WHERE mandt = '300'),
x AS (SELECT l.vbeln, l.posnr, l.werks, l.lgort, h.fkart, h.vtweg, h.zuonr, h.land1,
        (l.lgort IS NULL OR l.lgort = '') AS no_loc, coalesce(h.vtweg = '50', false) AS web
      FROM l LEFT JOIN h ON h.vbeln = l.vbeln)
SELECT vbeln, posnr, land1,
  CASE
    WHEN land1 = 'EC' AND werks = 'MWEC' THEN 'WC03'
    WHEN land1 = 'EC' AND werks = 'WD03' THEN 'MWEC'
    WHEN land1 = 'EC' AND (fkart = 'ZFET' OR (fkart = 'ZANF' AND web)) THEN 'MWEC'
    WHEN land1 = 'EC' AND fkart IN ('ZTNCE', 'ZTNE') AND web THEN 'WC03'
    WHEN land1 = 'PE' AND (web OR coalesce(vtweg = '10' AND fkart = 'ZTNE' AND (starts_with(zuonr, '01-0FE02') OR starts_with(zuonr, '03-0BE02')), false)) THEN 'ETR1'
    WHEN land1 = 'BO' AND web THEN 'ECB1'
    ELSE werks END AS plant,
  CASE
    WHEN land1 = 'EC' AND werks IN ('MWEC', 'WD03') THEN 'PR01'
    WHEN land1 = 'EC' AND (fkart = 'ZFET' OR (fkart = 'ZANF' AND web)) THEN 'PR01'
    WHEN land1 = 'EC' AND fkart IN ('ZTNCE', 'ZTNE') AND web THEN 'PR01'
    WHEN land1 = 'EC' AND no_loc THEN 'ND'
    WHEN land1 = 'PE' AND (web OR coalesce(vtweg = '10' AND fkart = 'ZTNE' AND (starts_with(zuonr, '01-0FE02') OR starts_with(zuonr, '03-0BE02')), false)) THEN 'PR01'
    WHEN land1 = 'PE' AND no_loc THEN NULL
    WHEN land1 = 'BO' AND web THEN 'PR01'
    WHEN land1 = 'BO' AND no_loc THEN NULL
    ELSE lgort END AS location
FROM x
"""

# --------------------------------------------------------------------------
# Returns dated twice


def return_flags(return_types_ec: Sequence[str] = RETURN_TYPES_EC,
                 return_types_pe: Sequence[str] = RETURN_TYPES_PE) -> F.Column:
    """True for a return line (by header country and invoice type)."""
    land1, fkart = F.col("land1"), F.col("fkart")
    return (((land1 == F.lit("EC")) & fkart.isin(list(return_types_ec)))
            | ((land1 == F.lit("PE")) & fkart.isin(list(return_types_pe))))


def date_returns_twice(lines: DataFrame, order_date: str, billed: str, is_return: F.Column,
                       flag: str = "flag_devolucion", ref: str = "fecha_ref") -> DataFrame:
    """A return billed on another day than its order gives two rows: flag 0
    dated by the order and flag 1 dated by the return.  Other lines give one
    row with a null flag, dated by the order (else the billing date).

    A per-row generator: no union of two enrichment branches, no shuffle.
    """
    late = F.coalesce(is_return & F.col(order_date).isNotNull()
                      & (F.col(order_date) != F.col(billed)), F.lit(False))
    flags = F.when(late, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(None).cast("int")))
    out = lines.withColumn(flag, F.explode(flags))
    return out.withColumn(ref, F.when(F.col(flag) == 0, F.col(order_date))
                          .when(F.col(flag) == 1, F.col(billed))
                          .otherwise(F.coalesce(F.col(order_date), F.col(billed))))


def dual_date_returns(spark: SparkSession, base: str) -> DataFrame:
    """Late returns appear once per date view so both daily views balance."""
    lines = lines_with_headers(spark, base, ["fkart", "land1", "fkdat"])
    orders = read_raw(spark, base, "sales_orders").select(
        F.col("vbeln").alias("__order"), decode_date("erdat").alias("order_date"))
    x = lines.withColumn("__key", key_or_own("aubel", "vbeln", "posnr")) \
        .join(orders, F.col("__key") == F.col("__order"), "left") \
        .withColumn("fecha", decode_date("fkdat"))
    out = date_returns_twice(x, "order_date", "fecha", return_flags())
    return out.select("vbeln", "posnr", "fecha", "flag_devolucion", "fecha_ref")


DUAL_DATE_RETURNS_SQL = """
WITH l AS (SELECT DISTINCT * FROM billing_items WHERE mandt = '300'),
h AS (SELECT * FROM billing_docs WHERE mandt = '300' AND fkdat <> '00000000'),
x AS (
  SELECT l.vbeln, l.posnr, try_strptime(h.fkdat, '%Y%m%d')::DATE AS fecha,
         try_strptime(o.erdat, '%Y%m%d')::DATE AS order_date,
         (h.land1 = 'EC' AND h.fkart IN ('ZTNE', 'ZTNC')) OR (h.land1 = 'PE' AND h.fkart IN ('ZTNE', 'ZTNS', 'ZANB', 'ZNCE')) AS is_ret
  FROM l JOIN h ON l.vbeln = h.vbeln AND l.mandt = h.mandt
  LEFT JOIN sales_orders o ON o.vbeln = l.aubel),
y AS (SELECT *, coalesce(is_ret AND order_date IS NOT NULL AND order_date <> fecha, false) AS late FROM x)
SELECT vbeln, posnr, fecha, 0 AS flag_devolucion, order_date AS fecha_ref FROM y WHERE late
UNION ALL
SELECT vbeln, posnr, fecha, 1, fecha FROM y WHERE late
UNION ALL
SELECT vbeln, posnr, fecha, NULL, coalesce(order_date, fecha) FROM y WHERE NOT late
"""

# --------------------------------------------------------------------------
# Currency restatement


def daily_usd_rates(spark: SparkSession, base: str, to_currency: str,
                    client: str = LIVE_CLIENT, rate_type: str = "M") -> DataFrame:
    """Positive standard USD rates to one currency keyed by validity date.

    The rate table is fixed-size reference data (one row per pair and
    day), so it is small enough for Spark to broadcast by its measured size.
    """
    fx = read_raw(spark, base, "fx_rates")
    fx = fx.where((F.col("mandt") == client) & (F.col("kurst") == rate_type)
                  & (F.col("fcurr") == "USD") & (F.col("tcurr") == to_currency)
                  & (F.col("ukurs") > 0))
    fx = fx.dropDuplicates(["mandt", "kurst", "fcurr", "tcurr", "gdatu"])
    return fx.select(decode_inverted_date("gdatu").alias("rate_date"), F.col("ukurs").alias("rate"))


def restate_usd_to_pen(spark: SparkSession, base: str) -> DataFrame:
    """Peru's USD-invoiced lines restated into PEN at the exact-day rate."""
    lines = lines_with_headers(spark, base, ["land1", "waerk", "fkdat"], valid_date=False)
    lines = lines.where(F.col("land1") == "PE").withColumn("fecha", decode_date("fkdat"))
    rates = daily_usd_rates(spark, base, "PEN")
    x = lines.join(rates, F.col("fecha") == F.col("rate_date"), "left")
    usd = F.col("waerk") == F.lit("USD")

    def restated(c: str) -> F.Column:
        return F.when(usd, F.round(F.col(c) * F.col("rate"), 2)).otherwise(F.col(c)) \
            .cast(DecimalType(20, 2))

    return x.select(
        "vbeln", "posnr",
        F.when(usd, F.lit("PEN")).otherwise(F.col("waerk")).alias("moneda"),
        F.when(usd, F.col("rate")).cast(DecimalType(9, 5)).alias("valorcambio"),
        restated("netwr").alias("net"), restated("kzwi1").alias("gross"),
        restated("mwsbp").alias("tax"))


RESTATE_USD_TO_PEN_SQL = """
WITH l AS (SELECT DISTINCT * FROM billing_items WHERE mandt = '300'),
h AS (SELECT * FROM billing_docs WHERE mandt = '300' AND land1 = 'PE'),
fx AS (SELECT DISTINCT ON (gdatu) try_strptime(lpad(CAST(99999999 - CAST(gdatu AS INTEGER) AS VARCHAR), 8, '0'), '%Y%m%d')::DATE AS d, ukurs
       FROM fx_rates WHERE mandt = '300' AND kurst = 'M' AND fcurr = 'USD' AND tcurr = 'PEN' AND ukurs > 0),
x AS (SELECT l.*, h.waerk, fx.ukurs AS rate FROM l JOIN h ON l.vbeln = h.vbeln AND l.mandt = h.mandt
      LEFT JOIN fx ON fx.d = try_strptime(h.fkdat, '%Y%m%d')::DATE)
SELECT vbeln, posnr, CASE WHEN waerk = 'USD' THEN 'PEN' ELSE waerk END AS moneda,
  CAST(CASE WHEN waerk = 'USD' THEN rate END AS DECIMAL(9,5)) AS valorcambio,
  CAST(CASE WHEN waerk = 'USD' THEN round(netwr * rate, 2) ELSE netwr END AS DECIMAL(20,2)) AS net,
  CAST(CASE WHEN waerk = 'USD' THEN round(kzwi1 * rate, 2) ELSE kzwi1 END AS DECIMAL(20,2)) AS gross,
  CAST(CASE WHEN waerk = 'USD' THEN round(mwsbp * rate, 2) ELSE mwsbp END AS DECIMAL(20,2)) AS tax
FROM x
"""

# --------------------------------------------------------------------------
# Enrichment, links and memberships


def enrich_lines_with_products(spark: SparkSession, base: str) -> DataFrame:
    """Product description, group and brand on every line (left join)."""
    mats = read_raw(spark, base, "materials").select(
        "matnr", F.trim(F.col("maktx")).alias("proDescProducto"),
        F.col("matkl").alias("proCodGrupo"), F.col("brand").alias("descMarca"))
    x = live_lines(spark, base).join(mats, "matnr", "left")
    return x.select(
        "vbeln", "posnr", "matnr", "proDescProducto", "proCodGrupo", "descMarca",
        F.when(F.col("proCodGrupo") == F.lit(SERVICE_GROUP), F.lit("SERVICIOS"))
        .otherwise(F.col("proCodGrupo")).alias("descGrupo"))


ENRICH_LINES_WITH_PRODUCTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM billing_items WHERE mandt = '300')
SELECT l.vbeln, l.posnr, l.matnr, trim(m.maktx) AS proDescProducto, m.matkl AS proCodGrupo,
  m.brand AS descMarca, CASE WHEN m.matkl = 'S' THEN 'SERVICIOS' ELSE m.matkl END AS descGrupo
FROM l LEFT JOIN materials m ON m.matnr = l.matnr
"""


def link_invoice_to_order(spark: SparkSession, base: str) -> DataFrame:
    """Each line with its sales order's date, status and channel."""
    orders = read_raw(spark, base, "sales_orders").select(
        F.col("vbeln").alias("__order"),
        decode_date("erdat").alias("fechaCreacionPedido"),
        F.col("zzestado").alias("codEstadoDocumentoPedido"),
        F.col("vtweg").alias("canalPedido"))
    lines = live_lines(spark, base).withColumn("docPedido", empty_to_null("aubel"))
    x = lines.withColumn("__key", key_or_own("aubel", "vbeln", "posnr")) \
        .join(orders, F.col("__key") == F.col("__order"), "left")
    return x.select("vbeln", "posnr", "docPedido", "fechaCreacionPedido",
                    "codEstadoDocumentoPedido", "canalPedido")


LINK_INVOICE_TO_ORDER_SQL = """
WITH l AS (SELECT DISTINCT * FROM billing_items WHERE mandt = '300')
SELECT l.vbeln, l.posnr, nullif(l.aubel, '') AS docPedido,
  try_strptime(o.erdat, '%Y%m%d')::DATE AS fechaCreacionPedido,
  o.zzestado AS codEstadoDocumentoPedido, o.vtweg AS canalPedido
FROM l LEFT JOIN sales_orders o ON o.vbeln = nullif(l.aubel, '')
"""


def lines_of_live_companies(spark: SparkSession, base: str,
                            countries: Sequence[str] = ("PE", "BO")) -> DataFrame:
    """Lines whose header is a live-client invoice of the chosen countries
    (semi join: a line is never repeated)."""
    heads = read_raw(spark, base, "billing_docs").where(
        (F.col("mandt") == LIVE_CLIENT) & F.col("land1").isin(list(countries))).select("vbeln")
    items = read_raw(spark, base, "billing_items")
    return items.join(heads, "vbeln", "left_semi").select("vbeln", "posnr", "matnr")


LINES_OF_LIVE_COMPANIES_SQL = """
SELECT i.vbeln, i.posnr, i.matnr FROM billing_items i
WHERE i.vbeln IN (SELECT vbeln FROM billing_docs WHERE mandt = '300' AND land1 IN ('PE', 'BO'))
"""


def legal_number_parts(spark: SparkSession, base: str) -> DataFrame:
    """Establishment, point of sale and sequence of each legal number, and
    the assignment fragments used to match till records."""
    d = read_raw(spark, base, "billing_docs")
    xblnr, zuonr = F.col("xblnr"), F.col("zuonr")
    after_second_dash = F.when(xblnr.rlike("^[^-]*-[^-]*-"),
                               F.regexp_extract(xblnr, "^[^-]*-[^-]*-((?s).*)$", 1))
    zuonr_key = (F.when(zuonr.isin("-", ""), F.lit(None).cast("string"))
                 .when(F.length(xblnr) == 15, drop_last_char(zuonr))
                 .otherwise(zuonr))
    return d.select(
        "vbeln",
        F.substring(xblnr, 1, 3).alias("establecimiento"),
        F.substring(xblnr, 5, 3).alias("punto"),
        after_second_dash.alias("secuencial"),
        zuonr_key.alias("zuonr_key"),
        first_char_code(zuonr).alias("first_code"))


LEGAL_NUMBER_PARTS_SQL = """
SELECT vbeln, substr(xblnr, 1, 3) AS establecimiento, substr(xblnr, 5, 3) AS punto,
  CASE WHEN regexp_matches(xblnr, '^[^-]*-[^-]*-') THEN regexp_extract(xblnr, '^[^-]*-[^-]*-((?s).*)$', 1) END AS secuencial,
  CASE WHEN zuonr IN ('-', '') THEN NULL WHEN length(xblnr) = 15 THEN substr(zuonr, 1, greatest(length(zuonr) - 1, 0)) ELSE zuonr END AS zuonr_key,
  CASE WHEN zuonr IS NULL THEN NULL WHEN zuonr = '' THEN 0 ELSE ascii(zuonr) END AS first_code
FROM billing_docs
"""


def decode_sap_dates(spark: SparkSession, base: str) -> DataFrame:
    """Billing dates and clock times decoded from the ERP text codes."""
    import datetime as dt

    d = read_raw(spark, base, "billing_docs")
    return d.select("vbeln", decode_date("fkdat", zero_as=dt.date(1900, 1, 1)).alias("fecha"),
                    decode_time("erzet").alias("hora"))


DECODE_SAP_DATES_SQL = """
SELECT vbeln,
  CASE WHEN fkdat = '00000000' THEN DATE '1900-01-01' ELSE try_strptime(fkdat, '%Y%m%d')::DATE END AS fecha,
  CASE WHEN erzet IS NULL THEN NULL ELSE substr(erzet, 1, 2) || ':' || substr(erzet, 3, 2) || ':' || substr(erzet, 5, 2) END AS hora
FROM billing_docs
"""


def scope_to_client_lines(spark: SparkSession, base: str, client: str = LIVE_CLIENT) -> DataFrame:
    """Invoice lines of one ERP client, as stored (repeats kept)."""
    return scope_to_client(read_raw(spark, base, "billing_items"), client) \
        .select("vbeln", "posnr", "mandt")


SCOPE_TO_CLIENT_SQL = "SELECT vbeln, posnr, mandt FROM billing_items WHERE mandt = '300'"
