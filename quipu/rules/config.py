"""Country rule sets: the document codes, plants and cutovers each rule uses."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Invoice types that are returns, per country (used to date returns twice).
RETURN_TYPES_EC = ("ZTNE", "ZTNC")
RETURN_TYPES_PE = ("ZTNE", "ZTNS", "ZANB", "ZNCE")
# Invoice types treated as returns by the monthly return-share and top-product
# reports, across countries.
ALL_RETURN_TYPES = ("ZTNE", "ZTNC", "ZTNCE", "ZTNS", "ZANB", "ZNCE", "ZANF", "ZNCB")

# Price condition types: cost, and the five discount conditions.
COST_CONDITION = "VPRS"
DISCOUNT_CONDITIONS = ("ZED1", "ZED2", "ZADE", "ZDCE", "ZDGL")

# Peruvian wholesale: invoice types and plant prefixes that mark a wholesale line.
WHOLESALE_TYPES = ("ZNCD", "ZNCL", "ZNCP", "ZNCB", "ZFMY", "ZNCQ", "ZFIN", "ZNDV", "S1",
                   "ZFRG", "ZANF", "S2", "ZFVG", "ZNCV", "ZFXT", "ZFXI", "ZFXX", "ZINT", "ZNCI")
WHOLESALE_PLANT_PREFIXES = ("CP", "CF", "CT", "CV")

WEB_CHANNEL = "50"
WALK_IN_CUSTOMER = "9999999999"
# Account group of one-time customers.
ONE_TIME_GROUP = "ZCDT"
# Ledger accounts that hold costs begin with this digit.
COST_ACCOUNTS = "5"
# Ecuadorian invoice type whose net value is published unsigned.
RAW_NET_TYPE_EC = "ZTKF"
# Product groups whose cost is repaired (goods); other groups are services
# or non-stock items and get cost 0.
STOCK_GROUPS = ("R", "C", "A")
SERVICE_GROUP = "S"


@dataclass(frozen=True)
class CountryRules:
    country: str
    return_types: tuple[str, ...]
    web_plants: tuple[str, ...]
    web_location: str
    microsite_cutover: dt.date
    cost_repair_from: dt.date
    web_cost_from: dt.date
    price_plants: tuple[str, ...] = field(default_factory=tuple)


EC = CountryRules(
    country="EC", return_types=RETURN_TYPES_EC, web_plants=("MWEC", "WC03"),
    web_location="PR01", microsite_cutover=dt.date(2022, 4, 20),
    cost_repair_from=dt.date(2020, 9, 28), web_cost_from=dt.date(2021, 1, 1),
    price_plants=("WC03",),
)
PE = CountryRules(
    country="PE", return_types=RETURN_TYPES_PE, web_plants=("ETR1",),
    web_location="PR01", microsite_cutover=dt.date(2020, 4, 20),
    cost_repair_from=dt.date(2020, 9, 28), web_cost_from=dt.date(2021, 1, 1),
    price_plants=("ETR1", "ETB1"),
)
BO = CountryRules(
    country="BO", return_types=(), web_plants=("ECB1",),
    web_location="PR01", microsite_cutover=dt.date(2020, 4, 20),
    cost_repair_from=dt.date(2020, 9, 28), web_cost_from=dt.date(2021, 1, 1),
    price_plants=("ETB1",),
)
