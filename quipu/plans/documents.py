"""Document catalog (order and invoice lines) and web-order details."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.functions.dates import clock_time, decode_date, decode_time
from quipu.operators.relational import attach_texts, stack
from quipu.operators.tables import ensure_table, read_back, replace_where
from quipu.plans.common import live_order_lines, live_texts
from quipu.rules.fulfilment import delivery_terms, fulfilment_milestones, shipping_address
from quipu.session import new_location
from quipu.sources.raw import live_headers, live_lines, read_raw, scope_to_client

DOCUMENT_COLUMNS = [
    "numeroDocumento", "posicionDocumento", "fechaCreacion", "horaCreacion", "fechaFacturacion",
    "docReferenciaComercial1", "docReferenciaComercial2", "docReferenciaComercial3",
    "docReferenciaComercial4", "codTipoDocComercial", "descTipoDocComercial", "codClaseDocumento",
    "codTipoFactura", "descTipoFactura", "descClaseDocumento", "codGrupoTransaccion",
    "descGrupoComercial", "codEstadoDocumento", "descEstadoDocumento1", "descEstadoDocumento2",
    "idPago", "codFormaPago", "descFormaPago", "codFormaPago1", "descFormaPago1",
    "canalTransaccion", "codListaPrecios", "vtaIndicadorAnulacion", "vtaIndicadorAnulacionVofa",
    "vtaDocEstadoContable", "vtaRefDocPedido", "vtaRefPosPedido", "vtaNumeroDocContable",
    "pedFechaPickingFinal", "pedHoraPickingFinal", "pedFechaPackingInicio",
    "pedHoraPackingInicio", "pedFechaPackingFinal", "pedHoraPackingFinal", "pedFechaTransito",
    "pedHoraTransito", "pedFechaEntrega", "pedHoraEntrega", "pedGuia", "pedGuiaRemision",
    "pedNombreTransporte", "pedPedidoTraslado", "pedMotivoRechazo", "pedDescMotivoRechazo",
    "pedUsuario", "pedDocumentoReferencia", "jdeDocCodDorPag", "jdeDocDesc", "jdeDocDesDocPag",
    "jdeDocNumDocCon", "jdeDocDesDocCon", "jdeDocTipDocCon", "jdeDocTipCam",
    "jdeDocBaseImponible", "jdePorcenImp", "jdeCodDesc2", "jdeDocNumFac", "jdeDocNumFacCre",
    "jdeDocCalCre", "fuenteDocumento", "matnr", "etlSourceDatabase", "etlSourceSystem",
    "etlTimestamp",
]
DATE_COLUMNS = {"fechaCreacion", "fechaFacturacion", "pedFechaPickingFinal", "pedFechaPackingInicio",
                "pedFechaPackingFinal", "pedFechaTransito", "pedFechaEntrega"}
# Document kinds of the catalog.
ORDER_KIND, INVOICE_KIND = "C", "M"
ORDER_SOURCE, INVOICE_SOURCE = "PEDIDO", "VENTA"


def _conform_documents(x: DataFrame, slice_value: str, loaded_at: dt.datetime) -> DataFrame:
    present = set(x.columns)
    cols = []
    for c in DOCUMENT_COLUMNS:
        if c == "etlSourceDatabase":
            cols.append(F.lit(slice_value).alias(c))
        elif c == "etlSourceSystem":
            cols.append(F.lit("SAP").alias(c))
        elif c == "etlTimestamp":
            cols.append(F.lit(loaded_at).cast("timestamp_ntz").alias(c))
        else:
            dtype = "date" if c in DATE_COLUMNS else "string"
            cols.append((F.col(c) if c in present else F.lit(None)).cast(dtype).alias(c))
    return x.select(cols)


def order_milestones(spark: SparkSession, base: str) -> DataFrame:
    """Latest picking, packing, transit and delivery date and time of every
    live order line, with waybill and carrier."""
    return live_order_lines(spark, base).select(
        "vbeln", "posnr", *[value.alias(name) for name, value in fulfilment_milestones().items()])


_CLOCK = "substr({0}, 1, 2) || ':' || substr({0}, 3, 2) || ':' || substr({0}, 5, 2)"


def _latest_sql(events: str, clock: str) -> str:
    """DuckDB text for the latest date and the latest time among a list of events."""
    day = "CASE e.erdat WHEN '00000000' THEN DATE '1900-01-01' ELSE try_strptime(e.erdat, '%Y%m%d')::DATE END"
    return (f"(SELECT max({day}) FROM (SELECT unnest({events}) AS e)), "
            f"(SELECT max({_CLOCK.format('e.' + clock)}) FROM (SELECT unnest({events}) AS e))")


ORDER_MILESTONES_SQL = f"""
WITH l AS (SELECT DISTINCT ON (vbeln, posnr) *, list_filter(transport, lambda e: e.kind = 'TRANSIT') AS transit,
             list_filter(transport, lambda e: e.kind = 'DELIVERY') AS delivery FROM order_items WHERE mandt = '300'),
x(vbeln, posnr, pedFechaPickingFinal, pedHoraPickingFinal, pedFechaPackingInicio, pedHoraPackingInicio,
  pedFechaPackingFinal, pedHoraPackingFinal, pedFechaTransito, pedHoraTransito, pedFechaEntrega, pedHoraEntrega,
  pedGuia, pedNombreTransporte) AS (
  SELECT vbeln, posnr, {_latest_sql('packing', 'start_time')}, {_latest_sql('packing', 'start_time')},
    {_latest_sql('packing', 'end_time')}, {_latest_sql('transit', 'start_time')}, {_latest_sql('delivery', 'start_time')},
    (SELECT max(e.waybill) FROM (SELECT unnest(transport) AS e)), (SELECT max(e.carrier) FROM (SELECT unnest(transport) AS e))
  FROM l)
SELECT * FROM x
"""


def described_orders(spark: SparkSession, base: str) -> DataFrame:
    """Live orders with the Spanish text of their status."""
    orders = scope_to_client(read_raw(spark, base, "sales_orders"))
    return attach_texts(orders, live_texts(spark, base), {"descEstadoDocumento1": ("STATUS", "zzestado")})


def described_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Live invoices with payment terms and method, document category, and the
    Spanish texts of invoice type, terms and method."""
    terms = scope_to_client(read_raw(spark, base, "billing_terms")).select("vbeln", "zterm", "zlsch", "vbtyp")
    return attach_texts(live_headers(spark, base).join(terms, "vbeln", "left"), live_texts(spark, base), {
        "descClaseDocumento": ("FKART", "fkart"), "descFormaPago": ("ZTERM", "zterm"), "descFormaPago1": ("ZLSCH", "zlsch")})


def describe_documents(spark: SparkSession, base: str) -> DataFrame:
    """Codes of every live order and invoice with their Spanish texts."""
    orders = described_orders(spark, base).select(
        F.lit(ORDER_SOURCE).alias("fuenteDocumento"), F.col("vbeln").alias("numeroDocumento"),
        F.col("auart").alias("codClaseDocumento"), F.col("zzestado").alias("codEstadoDocumento"), "descEstadoDocumento1")
    invoices = described_invoices(spark, base).select(
        F.lit(INVOICE_SOURCE).alias("fuenteDocumento"), F.col("vbeln").alias("numeroDocumento"),
        F.col("fkart").alias("codClaseDocumento"), "descClaseDocumento", F.col("zterm").alias("codFormaPago"),
        "descFormaPago", F.col("zlsch").alias("codFormaPago1"), "descFormaPago1")
    return stack(orders, invoices).select(
        "fuenteDocumento", "numeroDocumento", "codClaseDocumento", "descClaseDocumento", "codEstadoDocumento",
        "descEstadoDocumento1", "codFormaPago", "descFormaPago", "codFormaPago1", "descFormaPago1")


def _text_sql(domain: str, code: str) -> str:
    """DuckDB text for the Spanish text of a code in the row's country, else in all countries."""
    found = f"FROM t WHERE t.domain = '{domain}' AND t.code = d.{code} AND t.land1"
    return (f"CASE WHEN EXISTS (SELECT 1 {found} = d.land1) THEN (SELECT any_value(text) {found} = d.land1) "
            f"ELSE (SELECT any_value(text) {found} = '') END")


DESCRIBE_DOCUMENTS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM code_texts WHERE mandt = '300' AND spras = 'S')
SELECT 'PEDIDO' AS fuenteDocumento, vbeln AS numeroDocumento, auart AS codClaseDocumento, NULL AS descClaseDocumento,
  zzestado AS codEstadoDocumento, {_text_sql('STATUS', 'zzestado')} AS descEstadoDocumento1,
  NULL AS codFormaPago, NULL AS descFormaPago, NULL AS codFormaPago1, NULL AS descFormaPago1
FROM sales_orders d WHERE mandt = '300'
UNION ALL
SELECT 'VENTA', vbeln, fkart, {_text_sql('FKART', 'fkart')}, NULL, NULL,
  zterm, {_text_sql('ZTERM', 'zterm')}, zlsch, {_text_sql('ZLSCH', 'zlsch')}
FROM (SELECT h.*, b.zterm, b.zlsch FROM billing_docs h
      LEFT JOIN (SELECT * FROM billing_terms WHERE mandt = '300') b ON b.vbeln = h.vbeln WHERE h.mandt = '300') d
"""


def document_lines(spark: SparkSession, base: str, country: str = "EC",
                   start: dt.date | None = None, end: dt.date | None = None,
                   loaded_at: dt.datetime | None = None) -> DataFrame:
    """Order lines stacked on invoice lines, one row per document and line.

    Order lines carry their status text, rejection reason and fulfilment
    milestones, invoice lines the texts of type, payment terms and payment
    method; orders without any line are dropped.  Orders are windowed on their
    creation date, invoices on their billing date, when a window is given.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    orders = described_orders(spark, base).where(F.col("land1") == country)
    docs = described_invoices(spark, base).where(F.col("land1") == country)
    if start is not None and end is not None:
        first, last = f"{start:%Y%m%d}", f"{end:%Y%m%d}"
        orders = orders.where(F.col("erdat").between(first, last))
        docs = docs.where(F.col("fkdat").between(first, last))
    order_lines = live_order_lines(spark, base).join(orders.drop("mandt"), "vbeln").select(
        F.col("vbeln").alias("numeroDocumento"), F.col("posnr").alias("posicionDocumento"),
        decode_date("erdat").alias("fechaCreacion"), decode_time("erzet").alias("horaCreacion"),
        F.col("bstnk").alias("docReferenciaComercial1"),
        F.lit(ORDER_KIND).alias("codTipoDocComercial"), F.col("auart").alias("codClaseDocumento"),
        F.col("zzestado").alias("codEstadoDocumento"), "descEstadoDocumento1", F.col("vtweg").alias("canalTransaccion"),
        F.col("abgru").alias("pedMotivoRechazo"), F.lit(ORDER_SOURCE).alias("fuenteDocumento"), "matnr",
        *[value.alias(name) for name, value in fulfilment_milestones().items()])
    invoice_lines = live_lines(spark, base).drop("extracted_at").join(docs, ["mandt", "vbeln"]).select(
        F.col("vbeln").alias("numeroDocumento"), F.col("posnr").alias("posicionDocumento"),
        decode_date("fkdat").alias("fechaFacturacion"), decode_time("erzet").alias("horaCreacion"),
        F.col("xblnr").alias("docReferenciaComercial1"), F.col("zuonr").alias("docReferenciaComercial2"),
        F.coalesce("vbtyp", F.lit(INVOICE_KIND)).alias("codTipoDocComercial"),
        F.col("fkart").alias("codClaseDocumento"), "descClaseDocumento",
        F.col("zterm").alias("codFormaPago"), "descFormaPago", F.col("zlsch").alias("codFormaPago1"), "descFormaPago1",
        F.col("vtweg").alias("canalTransaccion"), F.col("fksto").alias("vtaIndicadorAnulacion"),
        F.when(F.col("aubel") != "", F.col("aubel")).alias("vtaRefDocPedido"),
        F.when(F.col("aupos") != "", F.col("aupos")).alias("vtaRefPosPedido"),
        F.lit(INVOICE_SOURCE).alias("fuenteDocumento"), "matnr")
    return _conform_documents(stack(order_lines, invoice_lines), country, loaded_at)


def build_documents(spark: SparkSession, base: str, target: str | None = None,
                    country: str = "EC") -> DataFrame:
    """Document catalog written to its slice (partitioned by slice and kind)
    and read back."""
    target = target or new_location(spark, "cat_documento_vta_ped")
    cat = document_lines(spark, base, country)
    parts = ["etlSourceDatabase", "codTipoDocComercial"]
    ensure_table(cat, target, parts)
    pred = F.col("etlSourceDatabase") == F.lit(country)
    replace_where(spark, target, cat, pred, parts, cat.schema)
    return read_back(spark, target, cat.schema).where(pred).select(*DOCUMENT_COLUMNS)


WEB_ORDER_COLUMNS = [
    "pedido", "estadoPedido", "segumientoEstado", "envioCedula", "envioTipoDocumento",
    "envioNombre", "envioApellido", "envioPais", "envioProvincia", "envioCiudad",
    "envioCallePrincipal", "envioNumero", "envioReferencia", "envioCalleSecundaria",
    "envioTelefono", "ENVIO_EMAIL", "envioCodigoPostal", "envioDistrito", "ENVIO_ZONA",
    "envioZonaP", "envioTipo", "envioDiasMinimo", "envioDiasMaximo", "envioValor",
    "codigoCentroRetiro", "nombreCentroRetiro", "horaPedido", "etlSourceDatabase",
    "etlSourceSystem", "etlTimestamp",
]


def resolve_shipping_address(spark: SparkSession, base: str) -> DataFrame:
    """Recipient and address of every web order."""
    orders = read_raw(spark, base, "web_orders").distinct()
    return orders.select(F.col("code").alias("pedido"), *[v.alias(n) for n, v in shipping_address().items()])


RESOLVE_SHIPPING_ADDRESS_SQL = """
SELECT DISTINCT code AS pedido, coalesce(address.doc_number, customer.doc_number) AS envioCedula,
  coalesce(address.first_name, customer.name, store.first_name) AS envioNombre,
  coalesce(address.last_name, store.last_name) AS envioApellido, coalesce(address.province, store.province) AS envioProvincia,
  coalesce(address.city, store.city) AS envioCiudad, coalesce(address.district, store.district) AS envioDistrito,
  coalesce(address.street, store.street) AS envioCallePrincipal, coalesce(address.street_number, store.street_number) AS envioNumero,
  coalesce(address.phone, customer.phone, store.phone) AS envioTelefono,
  coalesce(address.email, customer.email, store.email) AS ENVIO_EMAIL,
  coalesce(address.postal_code, store.postal_code) AS envioCodigoPostal
FROM web_orders
"""


def web_delivery_terms(spark: SparkSession, base: str) -> DataFrame:
    """Zone, mode, promised days and fee of every web order."""
    orders = read_raw(spark, base, "web_orders").distinct()
    return orders.select(F.col("code").alias("pedido"), *[v.alias(n) for n, v in delivery_terms().items()])


WEB_DELIVERY_TERMS_SQL = """
SELECT DISTINCT code AS pedido, coalesce(city_tariff.zone, district_tariff.zone) AS ENVIO_ZONA,
  coalesce(city_tariff.mode_name, district_tariff.mode_name) AS envioTipo,
  coalesce(city_tariff.min_days, district_tariff.min_days) AS envioDiasMinimo,
  coalesce(city_tariff.max_days, district_tariff.max_days) AS envioDiasMaximo,
  coalesce(city_tariff.fee, district_tariff.fee) AS envioValor
FROM web_orders
"""


def web_orders(spark: SparkSession, base: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """One row per web order: status, recipient, address, delivery terms,
    pickup store and time; the country comes from its sales order."""
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    orders = read_raw(spark, base, "sales_orders").where(F.col("bstnk").isNotNull())
    country = orders.groupBy(F.col("bstnk").alias("code")).agg(F.min("land1").alias("land1"))
    x = read_raw(spark, base, "web_orders").distinct().join(country, "code", "left")
    shipping = shipping_address() | delivery_terms()
    return x.select(
        F.col("code").alias("pedido"), F.col("status").alias("estadoPedido"), F.col("land1").alias("envioPais"),
        *[value.alias(name) for name, value in shipping.items()],
        F.col("store.store_code").alias("codigoCentroRetiro"), F.col("store.display_name").alias("nombreCentroRetiro"),
        clock_time("created").alias("horaPedido"),
        F.when(F.col("land1") == "EC", F.lit("EC")).otherwise(F.lit("PE")).alias("etlSourceDatabase"),
        F.lit("WEB").alias("etlSourceSystem"),
        F.lit(loaded_at).cast("timestamp_ntz").alias("etlTimestamp"),
    )


def build_web_orders(spark: SparkSession, base: str) -> DataFrame:
    """Web-order shipping details in the published column order."""
    x = web_orders(spark, base)
    present = set(x.columns)
    return x.select([F.col(c) if c in present else F.lit(None).cast("string").alias(c)
                     for c in WEB_ORDER_COLUMNS])
