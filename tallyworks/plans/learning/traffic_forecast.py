"""One-week forecast of hourly traffic based on daily and weekly seasonality."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from tallyworks.functions.clock import (
    HOUR,
    from_epoch_seconds,
    time_bucket,
    to_epoch_seconds,
)
from tallyworks.plans.weblog.parsing import timed_requests
from tallyworks.sources.tables import ACCESS_LOG
from tallyworks.sources.workspace import materialize

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY
# The shortest lookback whose median is robust to one spike or outage. A longer one would lag behind growth.
RECENT_WEEKS = range(1, 4)


def forecast_last_week(requests: DataFrame) -> DataFrame:
    """Return ``actual`` and ``forecast`` request counts for each hour of the log's last seven days.

    The forecast uses only requests before that week. Daily volume is the median of the same weekday in
    the previous three weeks, allocated by the hourly distribution of all historical traffic, with that
    weekday weighted double. A weekday with no history falls back to the average daily volume.
    """
    hourly = requests.groupBy(
        time_bucket(to_epoch_seconds("timestamp"), HOUR).alias("hour")
    ).count()
    hourly = materialize(hourly, "hourly-traffic")
    day = time_bucket(col("hour"), HOURS_PER_DAY)
    first_day, last_day = hourly.agg(F.min(day), F.max(day)).first()
    if last_day is None:
        return _format_forecast(hourly.withColumnRenamed("count", "actual"), lit(0.0))

    week = _group_by_hour_of_week(hourly, (last_day - 6) * HOURS_PER_DAY)
    day_window = Window.partitionBy(day)
    hour_of_day_window = Window.partitionBy(pmod("hour", HOURS_PER_DAY))
    week = week.withColumn(
        "weight", col("earlier") + F.sum("earlier").over(hour_of_day_window)
    )

    recent_volumes = [
        when(day - 7 * lag >= first_day, F.sum(f"back_{lag}").over(day_window))
        for lag in RECENT_WEEKS
    ]
    historical_total = F.sum(col("weight") - col("earlier")).over(day_window)
    volume = coalesce(
        _median(recent_volumes), historical_total / max(last_day - 6 - first_day, 1)
    )
    return _format_forecast(
        week,
        zeroifnull(volume * try_divide("weight", F.sum("weight").over(day_window))),
    )


def _group_by_hour_of_week(hourly: DataFrame, first_hour: int) -> DataFrame:
    """Return one row per hour of the forecast week, with its actual, total historical and lagged request counts."""
    hour_spine = hourly.sparkSession.range(
        first_hour, first_hour + HOURS_PER_WEEK, numPartitions=1
    )
    weeks_back = -time_bucket(col("hour") - first_hour, HOURS_PER_WEEK)

    def sum_requests_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        hourly.union(hour_spine.select("id", lit(0)))
        .withColumn("weeks_back", weeks_back)
        .groupBy((col("hour") + col("weeks_back") * HOURS_PER_WEEK).alias("hour"))
        .agg(
            sum_requests_if(col("weeks_back") == 0).alias("actual"),
            sum_requests_if(col("weeks_back") > 0).alias("earlier"),
            *(
                sum_requests_if(col("weeks_back") == lag).alias(f"back_{lag}")
                for lag in RECENT_WEEKS
            ),
        )
    )


def _median(values: list[Column]) -> Column:
    """Return the row-wise median of ``values``, ignoring nulls."""
    sorted_values = sort_array(array_compact(array(*values)))
    lower = shiftright(size(sorted_values) - 1, 1)
    upper = shiftright(size(sorted_values), 1)
    return (get(sorted_values, lower) + get(sorted_values, upper)) / 2


def _format_forecast(week: DataFrame, forecast: Column) -> DataFrame:
    hour_start = from_epoch_seconds(col("hour") * HOUR)
    return week.select(
        hour_start.alias("hour_start"), "actual", forecast.alias("forecast")
    )


def learn_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hourly traffic forecast against the last week of the access log."""
    return forecast_last_week(timed_requests(ACCESS_LOG.load(spark, data_dir)))
