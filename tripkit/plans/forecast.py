"""Forecast each region's daily trips from a weekly level, a regularized trend and day-of-week seasonality.

* All history is used, with weights that decay exponentially by week.
* Outliers, such as a festival or an outage, are clipped to a range around the weekday median before fitting.
* The trend is shrunk toward zero, more strongly when the weekly totals are noisy.
* Seasonality is shrunk toward the global weekday pattern, more strongly for low-volume regions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.times import DAYS_PER_WEEK
from tripkit.workspace import checkpoint_with_metrics

# Weights decay by this factor per week of age, down to a floor of MIN_WEIGHT.
WEEKLY_DECAY = 0.9
MIN_WEIGHT = 1e-12

# Training uses every day of this many recent weeks. An earlier day is used only if some region has a trip on it and
# it is not before the region's own first trip. A bad date in 1970 therefore adds one day, not fifty years of zeros.
RECENT_WEEKS = 8

# Daily counts are clipped to within this many Poisson standard deviations of the weekday median, plus this
# fraction of the median.
OUTLIER_DEVIATIONS = 3.0
OUTLIER_SHARE = 0.2

# Prior standard deviation of weekly growth, as a fraction of the region's level.
TYPICAL_WEEKLY_GROWTH = 0.01

# Prior strength of the global weekday pattern, as a pseudocount of trips.
PATTERN_PRIOR_TRIPS = 100.0


def forecast_daily_trips(
    trips: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Return ``predicted_trips`` and ``actual_trips`` for ``horizon_days`` from ``start_date``, fit on earlier trips."""
    if horizon_days < 1:
        raise ValueError("the forecast must cover at least one day")
    day_offset = F.datediff(F.to_date("departure_time"), F.lit(start_date)).alias("day")
    counts = (
        trips.select("region", day_offset)
        .dropna()
        .filter(F.col("day") < horizon_days)
        .groupBy("region", "day")
        .count()
    )
    # Add-one smoothing keeps the weekday pattern defined when there is no history.
    smoothed_count_sql = (
        "1 + coalesce(sum(if(day < 0 AND pmod(day, 7) = {weekday}, count, 0)), 0)"
    )
    weekday_counts = F.array(
        *(
            F.expr(smoothed_count_sql.format(weekday=weekday))
            for weekday in range(DAYS_PER_WEEK)
        )
    )
    counts, metrics = checkpoint_with_metrics(
        counts, per_weekday=weekday_counts, present=F.collect_set("day")
    )
    global_pattern = F.lit(
        [count / sum(metrics["per_weekday"]) for count in metrics["per_weekday"]]
    )

    calendar = _clip_outliers(
        _build_weighted_calendar(counts, metrics["present"], horizon_days)
    )
    weekday_window = Window.partitionBy("region", "weekday")
    total_weight = F.sum("weight").over(weekday_window)
    with_means = calendar.withColumn(
        "typical", F.sum(F.expr("weight * trips")).over(weekday_window) / total_weight
    )
    region_window = Window.partitionBy("region")
    weekly_total = F.sum(F.when(F.col("week_no") == -1, F.col("typical"))).over(
        region_window
    )
    weighted_trips = F.sum(F.expr("weight * trips")).over(region_window)
    observed_count = (
        F.coalesce(F.try_divide("typical", weekly_total), F.lit(0.0)) * weighted_trips
    )
    prior_count = global_pattern[F.col("weekday")] * PATTERN_PRIOR_TRIPS
    with_shares = with_means.withColumn(
        "share", (observed_count + prior_count) / (weighted_trips + PATTERN_PRIOR_TRIPS)
    )

    forecast = with_shares.filter("day >= 0").join(
        _fit_trends(with_shares.filter("day < 0")), "region"
    )
    return forecast.select(
        "region",
        F.date_add(F.lit(start_date), "day").alias("trip_date"),
        F.expr(
            "share * greatest(level + growth * (week_no - middle_week), 0D) AS predicted_trips"
        ),
        F.col("trip_count").alias("actual_trips"),
    )


def _build_weighted_calendar(
    counts: DataFrame, observed_days: list[int], horizon_days: int
) -> DataFrame:
    """Return each region's ``trip_count`` and ``weight`` for training days and for forecast days (weight 0)."""
    recent_start = -RECENT_WEEKS * DAYS_PER_WEEK
    days_csv = ",".join(
        map(str, sorted({*observed_days, *range(recent_start, horizon_days)}))
    )
    counts_by_day = F.map_from_entries(F.collect_list(F.struct("day", "count"))).alias(
        "by_day"
    )
    region_counts = (
        counts.groupBy("region")
        .agg(counts_by_day, F.min("day").alias("first"))
        .filter("first < 0")
    )
    date_spine = region_counts.withColumn(
        "day", F.explode(F.split(F.lit(days_csv), ",").cast("array<int>"))
    )
    return date_spine.filter(f"day >= least(first, {recent_start})").selectExpr(
        "region",
        "day",
        "coalesce(by_day[day], 0) AS trip_count",
        "pmod(day, 7) AS weekday",
        "floor(day / 7) AS week_no",
        f"if(day < 0, greatest(pow({WEEKLY_DECAY}D, -1 - floor(day / 7)), {MIN_WEIGHT}D), 0D) AS weight",
    )


def _clip_outliers(calendar: DataFrame) -> DataFrame:
    weighted_median = F.percentile(
        "trip_count", 0.5, F.ceil(F.col("weight") * 1e6)
    ).over(Window.partitionBy("region", "weekday"))
    tolerance_sql = (
        f"({OUTLIER_DEVIATIONS}D * sqrt(usual + 1) + {OUTLIER_SHARE}D * usual)"
    )
    clipped_count = F.expr(
        f"least(greatest(trip_count, usual - {tolerance_sql}), usual + {tolerance_sql})"
    )
    return calendar.withColumn("usual", weighted_median).withColumn(
        "trips", clipped_count
    )


def _fit_trends(history: DataFrame) -> DataFrame:
    """Fit a weighted linear trend per region: the mean weekly ``level`` at ``middle_week``, and weekly ``growth``."""
    # Scale partial weeks up to a full week and reduce their weight proportionally.
    weekly_totals = history.groupBy("region", "week_no").agg(
        F.expr("sum(trips) / sum(share) AS trips"),
        F.expr("sum(weight * share) AS weight"),
    )
    terms = {
        "level": "trips",
        "middle_week": "week_no",
        "xx": "pow(week_no, 2)",
        "xy": "week_no * trips",
    }
    weighted_means = (
        F.expr(f"sum(weight * {term}) / sum(weight) AS {name}")
        for name, term in terms.items()
    )
    moments = weekly_totals.groupBy("region").agg(
        *weighted_means,
        F.expr("sum(weight * pow(trips, 2)) / sum(weight) AS yy"),
        F.expr("pow(sum(weight), 2) / sum(pow(weight, 2)) AS weeks"),
    )
    week_variance = F.expr("xx - pow(middle_week, 2)")
    slope = F.expr("xy - middle_week * level") / week_variance
    # Floor the residual variance at the mean, assuming counts have at least Poisson variance.
    residual_variance = F.greatest(
        F.expr("yy - pow(level, 2)") - slope * slope * week_variance,
        F.col("level"),
        F.lit(1.0),
    )
    prior_variance = F.pow(F.col("level") * TYPICAL_WEEKLY_GROWTH, 2.0)
    growth = (
        slope
        * prior_variance
        / (prior_variance + residual_variance / (week_variance * F.col("weeks")))
    )
    return moments.select("region", "level", "middle_week", growth.alias("growth"))
