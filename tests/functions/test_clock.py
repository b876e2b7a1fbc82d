from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tallyworks.functions.clock import (
    format_date,
    from_epoch_seconds,
    parse_log_time,
    time_bucket,
    to_epoch_seconds,
)
from tests.builders import table

# Local times that do not exist in one of the time zones below, plus one before the Unix epoch.
TIMES = {
    "10/Mar/2024:02:30:00": datetime(2024, 3, 10, 2, 30),
    "31/mar/2024:02:00:01": datetime(2024, 3, 31, 2, 0, 1),
    "30/DEC/2011:12:00:00": datetime(2011, 12, 30, 12),
    "31/Dec/1969:23:59:59": datetime(1969, 12, 31, 23, 59, 59),
}


@pytest.mark.parametrize(
    "zone", ["UTC", "America/New_York", "Europe/Madrid", "Pacific/Apia"]
)
def test_time_functions_are_independent_of_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    times = table(spark, [(text,) for text in TIMES], "text string").withColumn(
        "time", parse_log_time(col("text"))
    )
    seconds = to_epoch_seconds("time")
    result = times.select(
        "text",
        "time",
        format_date("time"),
        seconds,
        time_bucket(seconds, 60),
        from_epoch_seconds(seconds),
    )
    for text, *actual in result.collect():
        timestamp = TIMES[text]
        epoch_seconds = int((timestamp - datetime(1970, 1, 1)).total_seconds())
        assert actual == [
            timestamp,
            timestamp.date().isoformat(),
            epoch_seconds,
            epoch_seconds // 60,
            timestamp,
        ]


def test_invalid_and_malformed_timestamps_parse_to_null(spark):
    texts = [
        "29/Feb/2023:00:00:00",
        "00/Mar/2024:00:00:00",
        "01/Mar/2024:24:00:00",
        "01/Mar/2024:00:60:00",
    ]
    texts += [
        "01/Mar/2024:00:00:60",
        "1/Mar/2024:00:00:00",
        "01/Xxx/2024:00:00:00",
        "01/Mar/2024:00:00:000",
        "",
    ]
    df = table(spark, [(text,) for text in texts], "text string")
    assert df.filter(parse_log_time(col("text")).isNotNull()).collect() == []
