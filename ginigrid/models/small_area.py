"""Model-based Gini estimates for counties that are too small to have published bin tables.

This is an area-level model with random effects that persist across years (Fay and Herriot, 1979;
Rao and Yu, 1994). A county-year's Gini is regressed on year, GDP, rent, population and rural-urban
code, plus a state effect, a county effect and a county-year error. A county's direct estimates
(its published Ginis and its noisy survey Ginis) are combined with the model by precision
weighting. The regression, variance components and survey measurement error are all estimated from
county-years with a published Gini.

Where a county has a profile, the publisher's Gini in that profile is a much stronger predictor.
Those counties get a second model, with the profile Gini as a feature and separate variance
components. If there are too few published Ginis to fit it, the profile Gini is only corrected by
its mean offset from the published values.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ginigrid.analysis.panel import PANEL_KEY
from ginigrid.analysis.uncertainty import with_confidence_interval
from ginigrid.definitions import FIRST_PANEL_YEAR, LAST_YEAR
from ginigrid.functions.arithmetic import weighted_mean
from ginigrid.functions.cells import extract_state_fips
from ginigrid.models.linear import feature_vector, with_linear_prediction
from ginigrid.operators.gini import weighted_gini
from ginigrid.workspace import collect_bounded, materialize, run_concurrently

# A Gini computed from fewer households is too noisy to be informative about the county.
MIN_SURVEY_SAMPLE_SIZE = 5

# With fewer published Ginis for counties with a profile, a separate model would overfit.
MIN_PROFILE_SIZE = 200

_COVARIATES = ("ln(population_2010)", "ln(real_gdp)", "ln(med_rent_2br)", "rucc_2013")
_PROFILE_TERMS = ("usual_gini3", "gini3 - usual_gini3")

# Floor for variances that cannot be estimated from the data or are estimated as zero.
_MIN_VARIANCE = 1e-8

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _VarianceComponents:
    """Residual variance components and the parameters of the survey measurement error model.

    A survey residual is ``bias`` plus ``loading`` times the published residual, plus an error with
    variance ``noise`` divided by the number of households.
    """

    states: float
    counties: float
    years: float
    bias: float
    loading: float
    noise: float


def compute_survey_ginis(incomes: DataFrame) -> DataFrame:
    """Compute ``n_surveyed`` and small-sample corrected ``gini_surveyed`` from counts by FIPS."""
    ginis = weighted_gini(incomes.filter("fips IS NOT NULL AND weight > 0"), PANEL_KEY)
    corrected_gini = F.expr(
        f"if(n >= {MIN_SURVEY_SAMPLE_SIZE}, gini * n / (n - 1), null) AS gini_surveyed"
    )
    return ginis.select(*PANEL_KEY, F.col("n").alias("n_surveyed"), corrected_gini)


def build_county_features(
    county_list: DataFrame,
    observed_ginis: DataFrame,
    survey_ginis: DataFrame,
    gdp: DataFrame,
    rents: DataFrame,
    measures: DataFrame,
    first_year: int = FIRST_PANEL_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Join all model inputs into one row per year for every listed or published county."""
    published_ginis = materialize(
        observed_ginis.selectExpr(*PANEL_KEY, "gini_w AS gini_published")
    )
    features_df = county_list.join(
        published_ginis.select("fips").distinct(), "fips", "full"
    ).withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
    profile_ginis = measures.selectExpr(
        *PANEL_KEY, "if(gini3 BETWEEN 0 AND 1, gini3, null) AS gini3"
    )
    for yearly_df in (published_ginis, survey_ginis, gdp, rents, profile_ginis):
        features_df = features_df.join(yearly_df, PANEL_KEY, "left")
    return features_df.fillna({"n_surveyed": 0})


def estimate_county_ginis(features_df: DataFrame) -> DataFrame:
    """Estimate ``gini``, ``std_error`` and a 95% CI for each row of :func:`build_county_features`.

    Published Ginis pass through with a standard error of zero. ``basis`` names the best available
    source: 'published', the county's 'other_years', its 'profile', the household 'survey', or the
    'regression'.
    """
    mean_profile_gini = F.avg("gini3").over(Window.partitionBy("fips"))
    features_df = materialize(
        features_df.withColumns(
            {"state": extract_state_fips("fips"), "usual_gini3": mean_profile_gini}
        )
    )
    profiled_df = features_df.filter("usual_gini3 IS NOT NULL")
    n_training_rows = profiled_df.filter("gini_published IS NOT NULL").count()
    if n_training_rows >= MIN_PROFILE_SIZE:
        base_estimates, profile_estimates = run_concurrently(
            features_df.sparkSession,
            lambda: _compute_estimates(_fit_regression(features_df)),
            lambda: _compute_estimates(
                _fit_regression(profiled_df, _PROFILE_TERMS), by_profile=True
            ),
        )
    elif (
        profiled_df.isEmpty()
        or features_df.filter("gini_published IS NOT NULL").isEmpty()
    ):
        return _compute_estimates(_fit_regression(features_df))
    else:
        _log.warning(
            "%d published Ginis have a profile: only shifting profiles", n_training_rows
        )
        base_fit = _fit_regression(features_df)
        profile_fit = _predict_from_profiles(profiled_df)
        base_components = _estimate_variance_components(base_fit)
        base_estimates = _compute_estimates(base_fit, base_components)
        profile_estimates = _compute_estimates(
            profile_fit,
            _estimate_variance_components(profile_fit, base_components),
            by_profile=True,
        )
    return (
        base_estimates.join(profiled_df, "fips", "left_anti")
        .unionByName(profile_estimates)
        .select(*base_estimates.columns)
    )


def _fit_regression(
    features_df: DataFrame, profile_terms: Sequence[str] = ()
) -> DataFrame:
    """Fit the regression on a materialized ``features_df`` and add predictions and residuals."""
    years = collect_bounded(features_df.select("year").distinct(), "panel years")
    year_dummies = [f"year = {year}" for (year,) in sorted(years)]
    features = feature_vector([*year_dummies, *profile_terms], _COVARIATES)
    return _with_residuals(
        with_linear_prediction(features_df, features, F.col("gini_published"))
    )


def _predict_from_profiles(profiled_df: DataFrame) -> DataFrame:
    """Predict using the profile Gini plus its mean offset from the published Ginis, if any."""
    profile_gini = F.coalesce("gini3", "usual_gini3")
    (mean_offset,) = profiled_df.agg(
        F.avg(F.col("gini_published") - profile_gini)
    ).first()
    return _with_residuals(
        profiled_df.withColumn("prediction", profile_gini + (mean_offset or 0.0))
    )


def _with_residuals(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.selectExpr(
        "*",
        "gini_published - prediction AS residual",
        "gini_surveyed - prediction AS hint",
    )


def _compute_estimates(
    fitted_df: DataFrame,
    components: _VarianceComponents | None = None,
    by_profile: bool = False,
) -> DataFrame:
    """Compute final estimates from predictions, fitting ``components`` to residuals if omitted."""
    published_gini = F.col("gini_published")
    basis = (
        F.when(published_gini.isNotNull(), "published")
        .when(
            F.count(published_gini).over(Window.partitionBy("fips")) > 0, "other_years"
        )
        .when(F.lit(by_profile), "profile")
        .when(F.col("county_precision") > 0, "survey")
        .otherwise("regression")
    )
    estimates = _with_shrinkage_estimates(
        fitted_df, components or _estimate_variance_components(fitted_df)
    ).select(
        *PANEL_KEY,
        basis.alias("basis"),
        "n_surveyed",
        F.coalesce(published_gini, "estimate").alias("gini"),
        F.when(published_gini.isNotNull(), 0.0)
        .when(F.isnotnull("estimate"), F.sqrt("variance"))
        .alias("std_error"),
    )
    return with_confidence_interval(estimates, "gini")


def _with_shrinkage_estimates(
    fitted_df: DataFrame, components: _VarianceComponents
) -> DataFrame:
    """Add the best linear ``estimate`` and its error ``variance``.

    Precisions and precision-weighted residuals are aggregated from years to counties to states.
    Each level's effect is then propagated down, scaled by the shrinkage factor of the level below.
    """
    county_window = Window.partitionBy("state", "fips")
    state_window = Window.partitionBy("state")
    sampling_variance = F.try_divide(F.lit(components.noise), "n_surveyed")
    survey_variance = components.loading**2 * components.years + sampling_variance
    survey_weight = F.when(F.isnotnull("hint"), components.loading / survey_variance)
    published_precision = F.when(F.isnotnull("residual"), 1 / components.years)
    precision = F.coalesce(
        published_precision, survey_weight * components.loading, F.lit(0.0)
    )
    weighted_residual = F.coalesce(
        published_precision * F.col("residual"),
        survey_weight * (F.col("hint") - components.bias),
        F.lit(0.0),
    )
    county_sums_df = fitted_df.withColumns(
        {
            "county_precision": F.sum(precision).over(county_window),
            "county_pull": F.sum(weighted_residual).over(county_window),
        }
    )

    county_shrinkage = 1 / (1 + components.counties * F.col("county_precision"))
    variance = 1 / (
        1 / components.states + F.sum(county_shrinkage * precision).over(state_window)
    )
    effect = variance * F.sum(county_shrinkage * weighted_residual).over(state_window)
    effect = county_shrinkage * (effect + components.counties * F.col("county_pull"))
    variance = county_shrinkage * (county_shrinkage * variance + components.counties)
    year_shrinkage = 1 - components.years * precision
    return county_sums_df.withColumns(
        {
            "estimate": F.col("prediction")
            + year_shrinkage * effect
            + components.years * weighted_residual,
            "variance": year_shrinkage * (year_shrinkage * variance + components.years),
        }
    )


def _estimate_variance_components(
    fitted_df: DataFrame, fallback: _VarianceComponents | None = None
) -> _VarianceComponents:
    """Estimate variance components from published county-years by the method of moments.

    For small samples, ``fallback`` supplies the survey parameters and any inestimable variance.
    """
    published_df = fitted_df.filter("residual IS NOT NULL")
    county_stats = published_df.groupBy("state", "fips").agg(
        F.expr("avg(residual) AS mean"), F.expr("var_samp(residual) AS years")
    )
    state_stats = county_stats.groupBy("state").agg(
        F.expr("count(*) AS n"),
        F.expr("avg(mean) AS mean"),
        F.expr("var_pop(mean) AS counties"),
        F.expr("avg(years) AS years"),
    )
    county_var, year_var, state_var = state_stats.selectExpr(
        "try_divide(sum(n * counties), sum(n - 1)) AS within",
        "try_divide(sum(n * years), sum(if(years IS NULL, 0, n)))",
        "try_divide(sum(n * mean * mean) - (count(*) - 1) * within, sum(n))",
    ).first()
    if fallback:
        variances = {"states": state_var, "counties": county_var, "years": year_var}
        overrides = {
            name: max(value, _MIN_VARIANCE)
            for name, value in variances.items()
            if value is not None
        }
        return replace(fallback, **overrides)

    terms = [
        "residual",
        "hint",
        "residual * residual",
        "residual * hint",
        "hint * hint",
    ]
    sample_size = F.col("n_surveyed")
    paired_df = published_df.filter("hint IS NOT NULL")
    moments = paired_df.agg(
        *[weighted_mean(F.expr(term), sample_size) for term in terms],
        F.avg(sample_size),
    )
    mean_x, mean_y, mean_xx, mean_xy, mean_yy, mean_size = (
        moment or 0.0 for moment in moments.first()
    )
    loading = min(
        max(
            (mean_xy - mean_x * mean_y) / max(mean_xx - mean_x * mean_x, _MIN_VARIANCE),
            0.0,
        ),
        1.0,
    )
    bias = mean_y - loading * mean_x
    noise = mean_size * (
        mean_yy - 2 * loading * mean_xy + loading**2 * mean_xx - bias**2
    )

    def clamp_variance(variance: float | None) -> float:
        return max(variance or 0.0, _MIN_VARIANCE)

    return _VarianceComponents(
        *map(clamp_variance, (state_var, county_var, year_var)),
        bias,
        loading,
        clamp_variance(noise),
    )
