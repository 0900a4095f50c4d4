"""A stored table as a feed: its rows land and are streamed in the order of their delivery."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_times(readings: DataFrame, deliveries: int) -> list[dt.datetime]:
    """Times that cut ``readings`` into about equal ``deliveries`` by loaded_at."""
    parts = [(i + 1) / deliveries for i in range(deliveries - 1)]
    cuts = readings.agg(F.percentile_approx(F.unix_micros(F.col("loaded_at").cast("timestamp")), parts, F.lit(1000))).first()[0] if parts else []
    return [dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=c) for c in sorted(set(cuts or []))]


def feed_in_order(tables: dict[str, DataFrame], times: Iterable[dt.datetime], run: Callable[[], None]) -> None:
    """Lands the rows of ``tables`` (landing folder: readings) up to each of ``times`` and then the rest.
    After each landing, ``run`` streams what is new, so no micro-batch holds rows delivered
    before those of an earlier one, however the tables are stored."""
    after = None
    for until in [*times, None]:
        for folder, readings in tables.items():
            part = readings
            if after is not None:
                part = part.where(F.col("loaded_at") > F.lit(after).cast("timestamp_ntz"))
            if until is not None:
                part = part.where(F.col("loaded_at") <= F.lit(until).cast("timestamp_ntz"))
            part.write.mode("append").parquet(folder)
        run()
        after = until


def end_of_feed(readings: DataFrame) -> DataFrame:
    """One made-up row of an unknown station, a month after the last reading. Landed last, it lets
    streams that wait for later rows finish what is still open."""
    after = F.date_add(F.greatest(F.max("date"), F.max("loaded_at").cast("date")), 31)
    values = {"station": F.lit("end of feed"), "date": F.col("after"), "time": F.lit("12:00:00"), "value": F.lit(1e9), "loaded_at": F.col("after").cast("timestamp_ntz")}
    return readings.agg(after.alias("after")).where("after is not null").select(
        *(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in readings.schema))
