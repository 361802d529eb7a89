"""Domain constants for the card portfolio."""

from datetime import date

# Country sites available in the report: Argentina, Brazil and Mexico.
SITES = ("MLA", "MLB", "MLM")

# Display name of each known card product.
PRODUCT_NAMES = {
    1: "Full Brasil",
    2: "Full México",
    3: "Colateral Brasil",
    4: "PJ Brasil",
    5: "Micro Brasil",
    6: "Express México",
    7: "Micro México",
    8: "Full Argentina",
    9: "PJ México",
}

# Card types available in the report.
CARD_TYPES = ("contactless", "virtual")

# Wildcard filter option that matches every value, including unknown values and nulls.
ALL = "all"

# Proposals before this date are ignored when deciding whether a customer is new.
HISTORY_START = date(2020, 1, 1)

# Early spend covers the issue date (day 0) through this day, inclusive.
EARLY_SPEND_DAYS = 30
