"""Fixed parameters of the monthly gold-price workload.

These values define the data model (column names, the panel span, the splits)
and the cleaning rules; operators take them as defaults so callers can override.
"""

# Indicator roles of a panel, in column order.
ROLES = (
    "cpi",
    "fedfunds",
    "usd_inr",
    "usd_aud",
    "usd_cad",
    "usd_jpy",
    "usd_chf",
    "usd_gbp",
    "treasury_10y",
)

# Exchange-rate roles reported with a forecast (never predictors).
FX_ROLES = ("usd_inr", "usd_aud", "usd_cad", "usd_jpy", "usd_chf", "usd_gbp")

TARGET = "gold_usd_per_gram"
PANEL_COLUMNS = ("instrument_id", "year_month", TARGET) + ROLES

# The eleven predictors, in their saved order, and the label.
PREDICTORS = (
    "gold_return_1m",
    "gold_return_3m",
    "gold_return_6m",
    "gold_return_12m",
    "gold_ma3_ratio",
    "gold_volatility_3m",
    "real_rate",
    "real_rate_lag1",
    "fedfunds_lag1",
    "cpi_yoy_lag1",
    "yield_spread",
)
LABEL = "gold_return_next"
LABEL_NAMES = (LABEL, "target", "label")

# Inclusive span of the panel.
FIRST_MONTH = "1975-01"
LAST_MONTH = "2025-12"
PANEL_MONTHS = 612

# Chronological splits, inclusive month bounds, in order.
SPLITS = (
    ("train", "1977-01", "2019-12"),
    ("validation", "2020-01", "2022-12"),
    ("test", "2023-01", "2025-12"),
)

# Grams in one troy ounce: quotes are per ounce, the panel is per gram.
TROY_OUNCE_GRAMS = 31.1035

# Plausible price bands per ounce, inclusive: before 2000 and from 2000 on.
BAND_CUTOVER_YEAR = 2000
BAND_BEFORE = (50.0, 2000.0)
BAND_FROM = (200.0, 5000.0)
# Open/high/low values must lie strictly inside this range to feed the fallback mean.
FALLBACK_RANGE = (50.0, 5000.0)

# Share of unparsed quote dates above which the part-wise date fallback applies.
DATE_FAILURE_LIMIT = 0.1

# Forecast step bounds: a monthly return is held to -5%..+10%.
CLIP_LOW = 0.95
CLIP_HIGH = 1.10

# Model names, in report order, and the ones that may be selected as best.
MODEL_NAMES = (
    "Boosted Depthwise",
    "Boosted Leafwise",
    "Random Forest",
    "Ensemble",
    "Ridge",
    "Naive Baseline",
)
TREE_MODELS = ("Boosted Depthwise", "Boosted Leafwise", "Random Forest")
FITTED_MODELS = ("Boosted Depthwise", "Boosted Leafwise", "Random Forest", "Ridge")
ELIGIBLE_MODELS = ("Boosted Depthwise", "Boosted Leafwise", "Random Forest", "Ensemble")
SEED = 42
