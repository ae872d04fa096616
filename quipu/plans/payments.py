"""Card-gateway queries: the collections fact, text cleaning, local clock,
final attempts, payment methods, approval rates and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quipu.functions.dates import clock_time, shift_clock
from quipu.functions.text import clean_upper, composite_key, nullify
from quipu.operators.tables import ensure_table, read_back, replace_partition
from quipu.plans.common import DateRange
from quipu.session import new_location
from quipu.sources.raw import LIVE_CLIENT, distinct_lines, read_raw

# Reported VAT rate attached to every collection row.
VAT_RATE = 12


def distinct_payments(spark: SparkSession, base: str, window: DateRange | None = None) -> DataFrame:
    """Gateway attempts with webhook replays removed (rows equal in
    ``txn_id`` are copies), of an inclusive range of local dates if given."""
    attempts = read_raw(spark, base, "gateway_payments")
    if window is not None:
        attempts = attempts.where(F.to_date(shift_clock("created")).between(*window))
    return attempts.dropDuplicates(["txn_id"])


def payment_methods_of(payments: DataFrame) -> DataFrame:
    """One row per masked card, card type and brand (exact text) with the
    greatest issuing bank seen.  Partial aggregation keeps a hot card group
    to one row per map task before the shuffle."""
    return payments.groupBy("masked_card", "card_type", "payment_brand").agg(
        F.max("issuing_bank").alias("binBanco"))


def collections(payments: DataFrame, country: str = "EC", methods: DataFrame | None = None) -> DataFrame:
    """The collections fact from de-duplicated gateway attempts.  ``methods``
    are the :func:`payment_methods_of` all attempts, where these are a part."""
    local = shift_clock("created")
    methods = (payment_methods_of(payments) if methods is None else methods).withColumnsRenamed(
        {"masked_card": "__card", "card_type": "__type", "payment_brand": "__brand"})
    x = payments.withColumn("__local", local).join(
        methods,
        F.col("masked_card").eqNullSafe(F.col("__card"))
        & F.col("card_type").eqNullSafe(F.col("__type"))
        & F.col("payment_brand").eqNullSafe(F.col("__brand")), "left")
    return x.select(
        composite_key("ticket_number", F.date_format("__local", "yyyy-MM-dd HH:mm:ss"),
                      "masked_card", null_as="").alias("idOrd"),
        F.col("ticket_number").alias("referencia"),
        F.col("ticket_number").alias("pedido"),
        F.col("ip").alias("direccionIp"),
        nullify("transaction_status").alias("estado"),
        nullify("response_text").alias("codigoRespuesta"),
        F.to_date("__local").alias("idTiempo"),
        clock_time("__local").alias("idHora"),
        (F.col("subtotal_iva") + F.col("iva_value")).cast(DecimalType(16, 2)).alias("valorTransaccion"),
        F.col("subtotal_iva").alias("valorTransaccionSinImpuesto"),
        F.col("ice_value").alias("ice"),
        F.lit(VAT_RATE).cast("int").alias("impuesto"),
        "binBanco",
        F.col("masked_card").alias("numeroVisible"),
        F.col("card_type").alias("tipoTarjeta"),
        F.col("payment_brand").alias("franquicia"),
        F.lit(country).alias("codPais"),
    )


COLLECTION_COLUMNS = ["idOrd", "referencia", "pedido", "direccionIp", "estado", "codigoRespuesta",
                      "idTiempo", "idHora", "valorTransaccion", "valorTransaccionSinImpuesto",
                      "ice", "impuesto", "binBanco", "numeroVisible", "tipoTarjeta", "franquicia",
                      "codPais"]


def publish_collections(df: DataFrame, target: str, slice_value: str = "EC",
                        gateway: str = "card") -> DataFrame:
    """Replace the collections partition (slice, gateway) of ``target``."""
    spec = {"etlSourceDatabase": slice_value, "gateway": gateway}
    staged = df.withColumns({k: F.lit(v) for k, v in spec.items()})
    ensure_table(staged, target, partition_by=list(spec))
    replace_partition(staged, target, spec)
    back = read_back(df.sparkSession, target, staged.schema)
    return back.where((F.col("etlSourceDatabase") == slice_value) & (F.col("gateway") == gateway))


def build_collections(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Card collections fact, written to its gateway partition and read back."""
    target = target or new_location(spark, "ro_recaudaciones")
    fact = collections(distinct_payments(spark, base))
    return publish_collections(fact, target).select(*COLLECTION_COLUMNS)


BUILD_COLLECTIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM gateway_payments),
m AS (SELECT masked_card, card_type, payment_brand, max(issuing_bank) AS bin FROM gateway_payments GROUP BY ALL),
x AS (SELECT p.*, CASE WHEN day(created - INTERVAL 5 HOUR) <> day(created)
                       THEN created - INTERVAL 5 HOUR + INTERVAL 1 DAY ELSE created - INTERVAL 5 HOUR END AS loc, m.bin
      FROM p LEFT JOIN m ON m.masked_card IS NOT DISTINCT FROM p.masked_card
        AND m.card_type IS NOT DISTINCT FROM p.card_type AND m.payment_brand IS NOT DISTINCT FROM p.payment_brand)
SELECT coalesce(ticket_number, '') || coalesce(strftime(loc, '%Y-%m-%d %H:%M:%S'), '') || coalesce(masked_card, '') AS idOrd,
  ticket_number AS referencia, ticket_number AS pedido, ip AS direccionIp,
  CASE WHEN trim(transaction_status) IN ('', 'NULL', 'NO DEFINIDO') THEN NULL ELSE transaction_status END AS estado,
  CASE WHEN trim(response_text) IN ('', 'NULL', 'NO DEFINIDO') THEN NULL ELSE response_text END AS codigoRespuesta,
  CAST(loc AS DATE) AS idTiempo, strftime(loc, '%H:%M:%S') AS idHora,
  CAST(subtotal_iva + iva_value AS DECIMAL(16,2)) AS valorTransaccion,
  subtotal_iva AS valorTransaccionSinImpuesto, ice_value AS ice, 12 AS impuesto, bin AS binBanco,
  masked_card AS numeroVisible, card_type AS tipoTarjeta, payment_brand AS franquicia, 'EC' AS codPais
FROM x
"""


def clean_payment_text(spark: SparkSession, base: str) -> DataFrame:
    """Gateway text fields trimmed, upper-cased and with sentinels nulled."""
    p = read_raw(spark, base, "gateway_payments")
    return p.select("txn_id", clean_upper("transaction_status").alias("estado"),
                    clean_upper("response_text").alias("respuesta"),
                    clean_upper("payment_brand").alias("marca"),
                    clean_upper("issuing_bank").alias("banco"),
                    clean_upper("card_type").alias("tipo_tarjeta"))


_CLEAN = "CASE WHEN upper(trim({c})) IN ('', 'NULL', 'NO DEFINIDO') THEN NULL ELSE upper(trim({c})) END"
CLEAN_PAYMENT_TEXT_SQL = f"""
SELECT txn_id, {_CLEAN.format(c='transaction_status')} AS estado, {_CLEAN.format(c='response_text')} AS respuesta,
  {_CLEAN.format(c='payment_brand')} AS marca, {_CLEAN.format(c='issuing_bank')} AS banco,
  {_CLEAN.format(c='card_type')} AS tipo_tarjeta
FROM gateway_payments
"""


def shift_payment_clock(spark: SparkSession, base: str) -> DataFrame:
    """Reported local date and time of each payment (five-hour shift that
    keeps the original day)."""
    p = distinct_payments(spark, base).withColumn("__local", shift_clock("created"))
    return p.select("txn_id", F.to_date("__local").alias("fecha_local"),
                    clock_time("__local").alias("hora_local"))


SHIFT_PAYMENT_CLOCK_SQL = """
WITH x AS (SELECT DISTINCT txn_id, CASE WHEN day(created - INTERVAL 5 HOUR) <> day(created)
       THEN created - INTERVAL 5 HOUR + INTERVAL 1 DAY ELSE created - INTERVAL 5 HOUR END AS loc FROM gateway_payments)
SELECT txn_id, CAST(loc AS DATE) AS fecha_local, strftime(loc, '%H:%M:%S') AS hora_local FROM x
"""


def latest_attempt_per_ticket(spark: SparkSession, base: str) -> DataFrame:
    """Final attempt per ticket: latest creation time, then the larger
    gateway id.  ``max(struct)`` is an ordinary partial aggregate, so a ticket
    with very many attempts never gathers in one task."""
    p = distinct_payments(spark, base)
    agg = p.groupBy("ticket_number").agg(
        F.max(F.struct("created", "txn_id", "transaction_status")).alias("__last"),
        F.count(F.lit(1)).alias("attempts"))
    return agg.select("ticket_number", F.col("__last.txn_id").alias("txn_id"),
                      F.col("__last.created").alias("created"),
                      F.col("__last.transaction_status").alias("transaction_status"), "attempts")


LATEST_ATTEMPT_PER_TICKET_SQL = """
WITH p AS (SELECT DISTINCT * FROM gateway_payments)
SELECT ticket_number, arg_max_null(txn_id, (created, txn_id)) AS txn_id, max(created) AS created,
  arg_max_null(transaction_status, (created, txn_id)) AS transaction_status, count(DISTINCT txn_id) AS attempts
FROM p GROUP BY ticket_number
"""


def payment_methods(spark: SparkSession, base: str, country: str = "EC") -> DataFrame:
    """Payment-method dimension: one row per masked card, type and brand."""
    m = payment_methods_of(read_raw(spark, base, "gateway_payments"))
    return m.select(F.col("masked_card").alias("numeroVisible"),
                    F.col("card_type").alias("tipoTarjeta"),
                    F.col("payment_brand").alias("medioDePago"), "binBanco",
                    F.lit(country).alias("paisBinIso"),
                    F.col("payment_brand").alias("franquicia"))


PAYMENT_METHODS_SQL = """
SELECT masked_card AS numeroVisible, card_type AS tipoTarjeta, payment_brand AS medioDePago,
  max(issuing_bank) AS binBanco, 'EC' AS paisBinIso, payment_brand AS franquicia
FROM gateway_payments GROUP BY masked_card, card_type, payment_brand
"""


def payment_approval_rate(spark: SparkSession, base: str) -> DataFrame:
    """Daily approval rate of card attempts per brand."""
    p = distinct_payments(spark, base)
    status = F.upper(F.trim(F.col("transaction_status")))
    agg = p.groupBy(F.to_date("created").alias("fecha"),
                    F.upper(F.trim(F.col("payment_brand"))).alias("brand")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(status == F.lit("APPROVAL"), F.lit(1))).alias("approved"))
    return agg.withColumn("rate", (F.col("approved") / F.col("attempts")).cast("double"))


PAYMENT_APPROVAL_RATE_SQL = """
WITH p AS (SELECT DISTINCT * FROM gateway_payments)
SELECT CAST(created AS DATE) AS fecha, upper(trim(payment_brand)) AS brand, count(*) AS attempts,
  count(*) FILTER (WHERE upper(trim(transaction_status)) = 'APPROVAL') AS approved,
  CAST(count(*) FILTER (WHERE upper(trim(transaction_status)) = 'APPROVAL') AS DOUBLE) / count(*) AS rate
FROM p GROUP BY ALL
"""


def approx_payment_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of approved payment value per
    brand.  ``percentile_approx`` keeps a bounded sketch per group, so a brand
    with a third of all payments costs no more memory than a small one."""
    p = distinct_payments(spark, base).where(
        F.upper(F.trim(F.col("transaction_status"))) == F.lit("APPROVAL"))
    value = (F.col("subtotal_iva") + F.col("iva_value")).cast("double")
    agg = p.groupBy(F.upper(F.trim(F.col("payment_brand"))).alias("brand")).agg(
        F.percentile_approx(value, [0.25, 0.5, 0.75, 0.99], 10000).alias("__q"))
    return agg.select("brand", *[F.col("__q")[i].alias(n)
                                 for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def web_payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Approved card collections against invoiced gross per web order.

    Both sides are reduced to one row per order before they meet the order
    headers, so neither payments nor invoice lines are joined row by row.
    """
    orders = read_raw(spark, base, "sales_orders").where(
        (F.col("mandt") == LIVE_CLIENT) & F.col("bstnk").isNotNull()).select("vbeln", "bstnk")
    pays = distinct_payments(spark, base).where(
        (F.upper(F.trim(F.col("transaction_status"))) == F.lit("APPROVAL"))
        & (F.col("transaction_type") == F.lit("SALE")) & F.col("order_code").isNotNull())
    collected = pays.groupBy(F.col("order_code").alias("bstnk")).agg(
        F.sum(F.col("subtotal_iva") + F.col("iva_value")).alias("collected"))
    heads = read_raw(spark, base, "billing_docs").where(
        (F.col("mandt") == LIVE_CLIENT) & (F.col("fksto") != F.lit("X"))).select("mandt", "vbeln")
    lines = distinct_lines(read_raw(spark, base, "billing_items").where(F.col("mandt") == LIVE_CLIENT))
    invoiced = lines.join(heads, ["mandt", "vbeln"]).groupBy(F.col("aubel").alias("vbeln")).agg(
        F.sum(F.col("kzwi1") + F.col("mwsbp")).alias("invoiced"))
    x = orders.join(collected, "bstnk", "left").join(invoiced, "vbeln", "left")
    money = DecimalType(38, 2)
    x = x.select("bstnk", "vbeln",
                 F.coalesce("collected", F.lit(0)).cast(money).alias("collected"),
                 F.coalesce("invoiced", F.lit(0)).cast(money).alias("invoiced"))
    x = x.where((F.col("collected") != 0) | (F.col("invoiced") != 0))
    return x.withColumn("difference", (F.col("collected") - F.col("invoiced")).cast(money))


WEB_PAYMENT_RECONCILIATION_SQL = """
WITH o AS (SELECT vbeln, bstnk FROM sales_orders WHERE mandt = '300' AND bstnk IS NOT NULL),
p AS (SELECT DISTINCT * FROM gateway_payments),
c AS (SELECT order_code, sum(subtotal_iva + iva_value) AS collected FROM p
      WHERE upper(trim(transaction_status)) = 'APPROVAL' AND transaction_type = 'SALE' GROUP BY order_code),
l AS (SELECT DISTINCT * FROM billing_items WHERE mandt = '300'),
i AS (SELECT l.aubel, sum(l.kzwi1 + l.mwsbp) AS invoiced FROM l
      JOIN billing_docs h ON h.vbeln = l.vbeln AND h.mandt = l.mandt AND h.fksto <> 'X' GROUP BY l.aubel),
x AS (SELECT o.bstnk, o.vbeln, CAST(coalesce(c.collected, 0) AS DECIMAL(38,2)) AS collected,
        CAST(coalesce(i.invoiced, 0) AS DECIMAL(38,2)) AS invoiced
      FROM o LEFT JOIN c ON c.order_code = o.bstnk LEFT JOIN i ON i.aubel = o.vbeln)
SELECT bstnk, vbeln, collected, invoiced, CAST(collected - invoiced AS DECIMAL(38,2)) AS difference
FROM x WHERE collected <> 0 OR invoiced <> 0
"""


def payment_outages(spark: SparkSession, base: str, min_attempts: int = 5) -> DataFrame:
    """Spells of at least ``min_attempts`` consecutive attempts of an issuing
    bank without an approved one.

    A spell is numbered by the bank's approvals before it.  They are counted
    within each hour first and then over the hours, so that no task has to sort
    all attempts of a large bank.
    """
    bank = F.upper(F.trim("issuing_bank"))
    attempts = distinct_payments(spark, base).select(
        bank.alias("bank"), "txn_id", "created", F.to_date("created").alias("day"), F.hour("created").alias("hour"),
        F.coalesce(F.upper(F.trim("transaction_status")) == "APPROVAL", F.lit(False)).alias("approved"),
        (F.col("subtotal_iva") + F.col("iva_value")).alias("value")).where(~F.col("bank").isin("", "NULL", "NO DEFINIDO"))
    hours = attempts.groupBy("bank", "day", "hour").agg(F.count_if("approved").alias("approvals"))
    before = F.sum("approvals").over(Window.partitionBy("bank").orderBy("day", "hour")) - F.col("approvals")
    in_hour = F.count_if("approved").over(Window.partitionBy("bank", "day", "hour").orderBy("created", "txn_id")
                                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = attempts.withColumn("in_hour", in_hour).join(
        hours.select("bank", "day", "hour", before.alias("before")), ["bank", "day", "hour"])
    # The approval that ends a spell belongs to it.
    spell = F.col("before") + F.col("in_hour") - F.col("approved").cast("int")
    failed = ~F.col("approved")
    return numbered.groupBy("bank", spell.alias("spell")).agg(
        F.min(F.when(failed, F.struct("created", "txn_id"))).alias("first"), F.max(F.when(failed, F.col("created"))).alias("ended"),
        F.count_if(failed).alias("attempts"), F.sum(F.when(failed, F.col("value"))).cast(DecimalType(38, 2)).alias("value"),
        F.max(F.when(F.col("approved"), F.col("created"))).alias("recovered"),
    ).where(F.col("attempts") >= min_attempts).select(
        "bank", F.col("first.txn_id").alias("first_txn_id"), F.col("first.created").alias("started"), "ended", "attempts", "value", "recovered")


PAYMENT_OUTAGES_SQL = """
WITH p AS (SELECT DISTINCT ON (txn_id) txn_id, created, upper(trim(issuing_bank)) AS bank, subtotal_iva + iva_value AS value,
             coalesce(upper(trim(transaction_status)) = 'APPROVAL', false) AS ok FROM gateway_payments),
r AS (SELECT *, lead(created) OVER (PARTITION BY bank ORDER BY created, txn_id) AS following,
        row_number() OVER (PARTITION BY bank ORDER BY created, txn_id)
        - row_number() OVER (PARTITION BY bank, ok ORDER BY created, txn_id) AS run
      FROM p WHERE bank NOT IN ('', 'NULL', 'NO DEFINIDO'))
SELECT bank, arg_min(txn_id, (created, txn_id)) AS first_txn_id, min(created) AS started, max(created) AS ended, count(*) AS attempts,
  CAST(sum(value) AS DECIMAL(38,2)) AS value, max_by(coalesce(following, TIMESTAMP '1900-01-01'), (created, txn_id)) AS recovered
FROM r WHERE NOT ok GROUP BY bank, run HAVING count(*) >= 5
"""
PAYMENT_OUTAGES_SQL = f"SELECT * REPLACE (nullif(recovered, TIMESTAMP '1900-01-01') AS recovered) FROM ({PAYMENT_OUTAGES_SQL})"
