"""Constants for the years, income bins and percentile bands shared by all tables.

A *bin* is a dollar range and a *band* is a range of national income percentiles. Band k
corresponds to bin k in the base year, which allows national growth to be applied to a county's
base-year bin counts.
"""

BASE_YEAR = 2006
FIRST_PANEL_YEAR = BASE_YEAR + 1
LAST_YEAR = 2018

# Sentinel income code for "not applicable", used for group quarters.
INCOME_NOT_APPLICABLE = 9999999

# Inclusive lower bounds of bins 2 to 16, in dollars of annual income. Bin 1 has no lower bound.
BIN_EDGES = (
    10000,
    15000,
    20000,
    25000,
    30000,
    35000,
    40000,
    45000,
    50000,
    60000,
    75000,
    100000,
    125000,
    150000,
    200000,
)

# Inclusive upper bounds of bands 1 to 15: the national percent ranks of the bin edges in 2006.
BAND_BREAKS = (
    0.074,
    0.132,
    0.187,
    0.245,
    0.299,
    0.355,
    0.406,
    0.457,
    0.503,
    0.589,
    0.696,
    0.815,
    0.887,
    0.926,
    0.962,
)

N_BINS = len(BIN_EDGES) + 1
BIN_IDS = range(1, N_BINS + 1)

# Published labels and column names, indexed by bin_id. Bin 0 is the total over all bins.
BIN_LABELS = (
    "All households",
    "< $10,000",
    "$10,000 to $14,999",
    "$15,000 to $19,999",
    "$20,000 to $24,999",
    "$25,000 to $29,999",
    "$30,000 to $34,999",
    "$35,000 to $39,999",
    "$40,000 to $44,999",
    "$45,000 to $49,999",
    "$50,000 to $59,999",
    "$60,000 to $74,999",
    "$75,000 to $99,999",
    "$100,000 to $124,999",
    "$125,000 to $149,999",
    "$150,000 to $199,999",
    "$200,000 or more",
)
COUNT_COLUMNS = tuple(f"e{bin_id:02d}" for bin_id in range(N_BINS + 1))
MARGIN_COLUMNS = tuple(f"m{bin_id:02d}" for bin_id in range(N_BINS + 1))
