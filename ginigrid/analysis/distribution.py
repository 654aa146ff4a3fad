"""Exact income distribution statistics computed from household microdata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ginigrid.analysis.members import compute_equivalised_incomes
from ginigrid.analysis.observed import STATE_YEAR, compute_bin_medians, income_tally
from ginigrid.definitions import BASE_YEAR, BIN_IDS, COUNT_COLUMNS, LAST_YEAR
from ginigrid.functions.arithmetic import ratio_to_positive
from ginigrid.functions.binned import array_sum, gini_of_points
from ginigrid.functions.intervals import income_bin
from ginigrid.operators.gini import weighted_gini
from ginigrid.operators.lorenz import lorenz_points
from ginigrid.operators.quantiles import medians, weighted_quantiles
from ginigrid.operators.ranks import join_by_value
from ginigrid.operators.tally import merge_groups, with_running_totals
from ginigrid.sources.survey import Vintages, filter_valid_weighted_incomes
from ginigrid.workspace import store

NATION = "all"
REPORTED_PERCENTILES = (10, 25, 50, 75, 90, 99)

# Divide by a typical income before taking logs to keep the sums small. The factor cancels out.
_LOG_SCALE = 50_000.0


def compute_county_medians(households: DataFrame) -> DataFrame:
    """Compute the household count and unweighted and weighted median income per year and county."""
    incomes = income_tally(households.filter("fips IS NOT NULL"), "fips")
    return medians(incomes, ["year", "fips"]).selectExpr(
        "year",
        "fips",
        "n AS n_households",
        "median AS median_inc",
        "weighted_median AS w_median_inc",
    )


def explode_geo_levels(rows: DataFrame) -> DataFrame:
    """Repeat each row for its county (if known), state and nation, adding ``level``/``area``."""
    stack_expr = f"stack(3, 'county', fips, 'state', state, 'nation', '{NATION}') AS (level, area)"
    return rows.selectExpr("*", stack_expr).filter("area IS NOT NULL")


def compute_ginis_by_level(households: DataFrame) -> DataFrame:
    """Compute the weighted Gini per year at county, state and national level."""
    counts = explode_geo_levels(
        income_tally(filter_valid_weighted_incomes(households), "state", "fips")
    )
    keys = ["year", "level", "area"]
    return weighted_gini(counts, keys).selectExpr(*keys, "n AS n_households", "gini")


def compute_state_quantiles(households: DataFrame) -> DataFrame:
    """Compute weighted income quantiles ``p10``-``p99`` and the 90/10 ratio per year and state."""
    probabilities = {f"p{pct}": pct / 100 for pct in REPORTED_PERCENTILES}
    incomes = income_tally(filter_valid_weighted_incomes(households), "state")
    return weighted_quantiles(incomes, STATE_YEAR, probabilities).withColumn(
        "ratio_90_10", ratio_to_positive(F.col("p90"), F.col("p10"))
    )


def compute_national_lorenz_curve(households: DataFrame) -> DataFrame:
    """Compute the cumulative income share at each household percentile (0 to 100) per year."""
    points = lorenz_points(
        income_tally(filter_valid_weighted_incomes(households)), ["year"], range(101)
    )
    return points.selectExpr(
        "year",
        "pct AS pct_households",
        "try_divide(income, income_total) AS income_share",
    )


def compute_state_income_shares(households: DataFrame) -> DataFrame:
    """Compute quintile, top 5% and top 1% income shares and the Palma ratio per year and state."""
    percentiles = [0, 20, 40, 60, 80, 90, 95, 99, 100]
    points = lorenz_points(
        income_tally(filter_valid_weighted_incomes(households), "state"),
        STATE_YEAR,
        percentiles,
    )
    cum_income = {
        pct: F.expr(f"max(if(pct = {pct}, income, null))") for pct in percentiles
    }

    def income_share(low: int, high: int) -> Column:
        return F.try_divide(cum_income[high] - cum_income[low], cum_income[100])

    return points.groupBy(*STATE_YEAR).agg(
        *[
            income_share(20 * quintile - 20, 20 * quintile).alias(f"q{quintile}_share")
            for quintile in range(1, 6)
        ],
        income_share(95, 100).alias("top5_share"),
        income_share(99, 100).alias("top1_share"),
        ratio_to_positive(cum_income[100] - cum_income[90], cum_income[40]).alias(
            "palma"
        ),
    )


def with_weighted_ranks(households: DataFrame) -> DataFrame:
    """Add ``national_rank`` and ``state_rank``, the weighted share of lower-income households."""
    households = store(households, "households")
    incomes = income_tally(households, "state")
    rank_expr = "try_divide(weight_below, weight_total)"
    national_totals = with_running_totals(
        merge_groups(incomes, ["year"]), ["year"], ["weight"]
    )
    ranks = (
        with_running_totals(incomes, STATE_YEAR, ["weight"])
        .selectExpr(*STATE_YEAR, "value", "n", f"{rank_expr} AS state_rank")
        .join(
            national_totals.selectExpr(
                "year", "value", f"{rank_expr} AS national_rank"
            ),
            ["year", "value"],
        )
    )
    return join_by_value(
        households, ranks, STATE_YEAR, "hhincome", ["national_rank", "state_rank"]
    )


def decompose_theil_index(households: DataFrame) -> DataFrame:
    """Decompose each year's Theil T into between-state, between-county and within-county parts.

    Let L(level) be the sum of income times the log of that level's mean income. Each component is
    the difference in L between two levels over total income, so only a rollup of sums is needed.
    """
    weighted_income = F.col("hhincome") * F.col("hhwt")
    totals = households.filter("hhincome > 0 AND hhwt > 0").select(
        *STATE_YEAR,
        F.coalesce("fips", F.concat("state", F.lit("000"))).alias("fips"),
        F.lit(1).alias("n_households"),
        F.col("hhwt").alias("weight"),
        weighted_income.alias("income"),
        (weighted_income * F.log(F.col("hhincome") / _LOG_SCALE)).alias("l_household"),
    )
    sum_cols = ["n_households", "weight", "income", "l_household"]
    keys_by_level = {
        "l_county": [*STATE_YEAR, "fips"],
        "l_state": STATE_YEAR,
        "l_nation": ["year"],
    }
    for level, keys in keys_by_level.items():
        totals = (
            totals.groupBy(*keys)
            .agg(*[F.sum(name).alias(name) for name in sum_cols])
            .withColumn(level, F.expr(f"income * ln(income / weight / {_LOG_SCALE}D)"))
        )
        sum_cols.append(level)
    return totals.selectExpr(
        "year",
        "n_households",
        "(l_household - l_nation) / income AS theil",
        "(l_state - l_nation) / income AS between_states",
        "(l_county - l_state) / income AS between_counties",
        "(l_household - l_county) / income AS within_counties",
    )


def compute_equivalised_ginis(vintages: Vintages) -> DataFrame:
    """Compute the person-level mean and Gini of equivalised household income per year and state."""
    incomes = compute_equivalised_incomes(vintages).drop("min_weight", "max_weight")
    counts = merge_groups(incomes, STATE_YEAR)
    return weighted_gini(counts, STATE_YEAR).selectExpr(
        *STATE_YEAR, "n AS n_persons", "income / weight AS mean_income", "gini"
    )


def aggregate_survey_bin_counts(households: DataFrame) -> DataFrame:
    """Compute the sample size ``n_households`` and weighted bin ``counts`` per year and county."""
    bin_sums_sql = ", ".join(
        f"sum(if(bin_id = {bin_id}, hhwt, 0D))" for bin_id in BIN_IDS
    )
    return (
        filter_valid_weighted_incomes(households)
        .filter("fips IS NOT NULL")
        .withColumn("bin_id", income_bin(F.col("hhincome")))
        .groupBy("year", "fips")
        .agg(
            F.count("*").alias("n_households"),
            F.expr(f"array({bin_sums_sql}) AS counts"),
        )
    )


def to_published_layout(survey_counts: DataFrame) -> DataFrame:
    """Expand :func:`aggregate_survey_bin_counts` output into published columns ``e00``-``e16``."""
    bin_cols = [
        F.expr(f"counts[{bin_id - 1}] AS {COUNT_COLUMNS[bin_id]}") for bin_id in BIN_IDS
    ]
    total = array_sum("counts").alias(COUNT_COLUMNS[0])
    return survey_counts.select("year", "fips", "n_households", total, *bin_cols)


def compute_binning_bias(households: DataFrame) -> DataFrame:
    """Compute the exact Gini, the bin-median Gini and their difference per year and state."""
    incomes = income_tally(filter_valid_weighted_incomes(households), "state")
    exact = weighted_gini(incomes, STATE_YEAR).selectExpr(
        *STATE_YEAR, "gini AS gini_exact"
    )
    binned = (
        compute_bin_medians(incomes, "state")
        .groupBy(*STATE_YEAR)
        .agg(F.collect_list(F.struct("w_median_inc", "weight")).alias("bins"))
        .select(*STATE_YEAR, "bins.w_median_inc", "bins.weight")
        .select(
            *STATE_YEAR, gini_of_points("w_median_inc", "weight").alias("gini_binned")
        )
    )
    return exact.join(binned, STATE_YEAR).withColumn(
        "bias", F.expr("gini_binned - gini_exact")
    )


def compute_pooled_county_ginis(
    households: DataFrame,
    span: int = 5,
    first_year: int = BASE_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute county Ginis per ``end_year`` over full rolling windows of ``span`` (1-63) years."""
    if not 1 <= span <= 63:
        raise ValueError(f"a period spans 1 to 63 years, not {span}")
    in_range = F.isnotnull("fips") & F.col("year").between(first_year, last_year)
    yearly_incomes = income_tally(
        filter_valid_weighted_incomes(households).filter(in_range), "fips"
    )
    periods = (
        yearly_incomes.withColumn(
            "end_year", F.explode(F.sequence("year", F.col("year") + (span - 1)))
        )
        .filter(F.col("end_year").between(first_year + span - 1, last_year))
        .withColumn("years_seen", F.expr("shiftleft(1L, end_year - year)"))
    )
    return weighted_gini(
        periods, ["end_year", "fips"], {"years_seen": F.bit_or}
    ).selectExpr(
        "end_year",
        "fips",
        "bit_count(years_seen) AS n_years",
        "n AS n_households",
        "gini",
    )
