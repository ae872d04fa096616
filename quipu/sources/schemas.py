"""Declared schemas of the raw ERP, gateway and master-data extracts.

SAP codes stay strings (leading zeros matter), ``yyyyMMdd`` dates and
``HHmmss`` times arrive as strings and are decoded by the jobs, money is
decimal(15,2), quantities decimal(13,3) and load times are zone-less
timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(15, 2)
QTY = DecimalType(13, 3)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def _strings(*names: str) -> list[tuple[str, object]]:
    return [(n, StringType()) for n in names]


_ADDRESS = _strings("first_name", "last_name", "province", "city", "district", "street", "street_number",
                    "phone", "email", "postal_code")
_TARIFF = [*_strings("zone", "mode_name"), ("min_days", IntegerType()), ("max_days", IntegerType()), ("fee", MONEY)]

RAW_SCHEMAS: dict[str, StructType] = {
    "sales_orders": _schema(
        *_strings("vbeln", "mandt", "erdat", "erzet", "auart", "vtweg", "zzestado",
                  "bstnk", "land1", "vkorg"),
        ("extracted_at", TimestampNTZType()),
    ),
    "billing_docs": _schema(
        *_strings("vbeln", "mandt", "fkart", "vtweg", "fkdat", "erzet", "knumv", "kunag",
                  "bukrs", "land1", "waerk", "xblnr", "zuonr", "fksto"),
        ("extracted_at", TimestampNTZType()),
    ),
    "billing_items": _schema(
        *_strings("vbeln", "posnr", "mandt", "matnr", "werks", "lgort"),
        ("fkimg", QTY), ("vrkme", StringType()),
        ("netwr", MONEY), ("kzwi1", MONEY), ("kzwi2", MONEY), ("mwsbp", MONEY),
        *_strings("aubel", "aupos"),
        ("extracted_at", TimestampNTZType()),
    ),
    "order_items": _schema(
        *_strings("vbeln", "posnr", "mandt", "matnr", "werks"),
        ("kwmeng", QTY), ("netwr", MONEY), ("mwsbp", MONEY), ("wavwr", MONEY), ("abgru", StringType()),
        ("packing", ArrayType(_schema(*_strings("erdat", "start_time", "end_time")))),
        ("transport", ArrayType(_schema(*_strings("kind", "erdat", "start_time", "waybill", "carrier")))),
        ("ledger", ArrayType(_schema(*_strings("matnr", "werks", "hkont"), ("dmbtr", MONEY)))),
        ("partners", ArrayType(_schema(*_strings("parvw", "pernr")))),
    ),
    "billing_terms": _schema(
        *_strings("vbeln", "mandt", "zterm", "zlsch", "vbtyp", "ktokd", "stcd1"),
        ("tills", ArrayType(_schema(*_strings("xblnr_a", "zid", "zpoestado")))),
        ("sellers", ArrayType(_schema(*_strings("posnr", "werks", "seller")))),
    ),
    "code_texts": _schema(*_strings("domain", "mandt", "land1", "code", "spras", "text", "parent")),
    "web_orders": _schema(
        *_strings("code", "status"), ("created", TimestampNTZType()), ("mode", StringType()),
        ("customer", _schema(*_strings("name", "doc_number", "phone", "email"))),
        ("address", _schema(("doc_number", StringType()), *_ADDRESS)),
        ("store", _schema(*_strings("store_code", "display_name"), *_ADDRESS)),
        ("city_tariff", _schema(*_TARIFF)), ("district_tariff", _schema(*_TARIFF)),
    ),
    "web_costs": _schema(*_strings("land1", "matnr", "fecha"), ("costo", MONEY), ("fuente", StringType())),
    "pricing_conds": _schema(
        *_strings("knumv", "kposn", "mandt", "kschl"),
        ("kwert", MONEY), ("kwert_k", MONEY), ("waers", StringType()),
    ),
    "goods_moves": _schema(
        *_strings("mandt", "mblnr", "mjahr", "zeile", "budat", "bwart", "werks", "lgort",
                  "lifnr", "matnr", "waers", "shkzg"),
        ("dmbtr", MONEY), ("menge", QTY), ("salk3", MONEY),
        ("extracted_at", TimestampNTZType()),
    ),
    "gateway_payments": _schema(
        ("txn_id", LongType()),
        *_strings("ticket_number", "order_code"),
        ("created", TimestampNTZType()),
        *_strings("transaction_status", "transaction_type", "response_text", "payment_brand",
                  "currency_code", "masked_card"),
        ("subtotal_iva", MONEY), ("iva_value", MONEY), ("ice_value", MONEY),
        *_strings("ip", "issuing_bank", "card_type"),
        ("ingested_at", TimestampNTZType()),
    ),
    "materials": _schema(*_strings("matnr", "maktx", "matkl", "brand", "ersda")),
    "material_prices": _schema(
        *_strings("matnr", "bwkey"), ("verpr", MONEY), ("peinh", IntegerType()),
    ),
    "sign_rules": _schema(
        *_strings("country", "fkart"),
        ("ind_value", IntegerType()), ("ind_qty", IntegerType()), ("ind_tax", IntegerType()),
        ("doc_kind", StringType()),
    ),
    "fx_rates": _schema(
        *_strings("mandt", "kurst", "fcurr", "tcurr", "gdatu"), ("ukurs", DecimalType(9, 5)),
    ),
    "store_area": _schema(
        ("cod_centro", StringType()), ("anio", IntegerType()), ("mes", IntegerType()),
        ("metros", MONEY), ("metros_ex", MONEY), ("metros_bo", MONEY), ("source", StringType()),
    ),
}

# Natural keys of the raw tables; rows equal in these columns are replayed
# copies of one record.
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "billing_items": ("mandt", "vbeln", "posnr"),
    "order_items": ("mandt", "vbeln", "posnr"),
    "gateway_payments": ("txn_id",),
    "sales_orders": ("vbeln",),
    "billing_docs": ("vbeln",),
    "materials": ("matnr",),
    "billing_terms": ("vbeln",),
    "code_texts": ("domain", "mandt", "land1", "code", "spras"),
    "web_orders": ("code",),
}
