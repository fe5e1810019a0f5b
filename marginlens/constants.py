"""Fixed vocabularies of the domain: filing tags, annual forms, fuels and statistics."""

from __future__ import annotations

# Wanted us-gaap tags per metric, best first.  The position is the tag rank.
REVENUE_TAGS = (
    "RevenueFromContractWithCustomerExcludingAssessedTax",
    "RevenueFromContractWithCustomerIncludingAssessedTax",
    "SalesRevenueNet",
    "Revenues",
)
GROSS_PROFIT_TAGS = ("GrossProfit",)
COST_TAGS = (
    "CostOfRevenue",
    "CostOfGoodsAndServicesSold",
    "CostOfGoodsSold",
    "CostOfGoodsSoldExcludingDepreciationDepletionAndAmortization",
)

METRIC_TAGS = {
    "revenue": REVENUE_TAGS,
    "gross_profit": GROSS_PROFIT_TAGS,
    "cost": COST_TAGS,
}

# (metric, tag, tag_rank) rows of the tag-priority table.
TAG_PRIORITY = tuple(
    (metric, tag, rank) for metric, tags in METRIC_TAGS.items() for rank, tag in enumerate(tags)
)

TAXONOMY = "us-gaap"
UNIT = "USD"

# Annual report forms and their amendments.
ANNUAL_FORMS = ("10-K", "10-K/A", "20-F", "20-F/A", "40-F", "40-F/A")
MIN_ANNUAL_DAYS = 300
MAX_ANNUAL_DAYS = 380

# Headers a constituent table must carry, and the columns they become.
CONSTITUENT_HEADERS = {
    "Symbol": "ticker",
    "Security": "security",
    "GICS Sector": "sector",
    "GICS Sub-Industry": "sub_industry",
    "CIK": "cik",
}
REQUIRED_HEADERS = tuple(sorted(CONSTITUENT_HEADERS))

HISTORY_SOURCE = "SEC companyfacts"
DERIVED_GROSS_PROFIT = "derived:revenue_minus_cost"

# Fuels of the annual price panel, in panel order, and its statistics.
PANEL_FUELS = (
    "Coal",
    "CrudeOil",
    "Diesel",
    "Electricity",
    "Gas",
    "Gasoline",
    "HeatingOil",
    "NaturalGas",
)
PRICE_STATISTICS = ("min_price", "max_price", "mean_price", "median_price", "std_price_change")

LEVEL_SENSITIVITY_FUELS = ("CrudeOil", "NaturalGas", "Electricity")

ANALYSIS_FIRST_YEAR = 2009
ANALYSIS_LAST_YEAR = 2025
DEFAULT_SHOCK = 0.10

# Panel study sources and the measures they carry.
INSOLVENCY_SOURCE = "insolvency"
ENERGY_SOURCE = "energy"
OUTPUT_SOURCE = "output"
PANEL_SOURCES = (INSOLVENCY_SOURCE, ENERGY_SOURCE, OUTPUT_SOURCE)
