"""Repeats, corrections and late deliveries in the readings feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.numeric import EXACT
from meteoflow.operators.dedupe import READING_KEY, drop_exact_repeats, latest_versions

#: So many station-months of a delivery are sent to every task; they take a few MB.
MONTHS_TO_SEND = 100_000


def dedupe_readings(t: DataFrame) -> DataFrame:
    return drop_exact_repeats(t)


def merge_reading_corrections(t: DataFrame) -> DataFrame:
    """The latest delivered version of each (station, date, time)."""
    return latest_versions(t, READING_KEY)


def correction_report(t: DataFrame) -> DataFrame:
    """Readings delivered in two or more distinct (value, quality) versions.

    One distinct aggregate (versions) and otherwise plain min/max over the
    key: a key has two (value, quality) versions
    exactly when the smallest and largest (value, quality) struct differ
    (structs compare nulls as equal); the first and latest versions are the
    min and max of a struct whose field order is the tie-break.
    """
    v = F.col("value")
    kind = F.struct(v.alias("value"), F.col("quality").alias("quality"))
    latest = F.max(F.struct(F.col("loaded_at"), v.isNotNull().alias("has"), v.alias("value")))
    first = F.min(F.struct(F.col("loaded_at"), v.isNull().alias("missing"), (-v).alias("neg")))
    out = t.groupBy(*READING_KEY).agg(
        F.min(kind).alias("_lo"),
        F.max(kind).alias("_hi"),
        F.count_distinct(F.struct("value", "quality", "loaded_at")).alias("versions"),
        first.alias("_first"),
        latest.alias("_latest"),
    )
    return out.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        *READING_KEY,
        "versions",
        (-F.col("_first.neg")).alias("first_value"),
        F.col("_latest.value").alias("latest_value"),
        F.col("_first.loaded_at").alias("first_loaded_at"),
        F.col("_latest.loaded_at").alias("latest_loaded_at"),
    )


def in_delivered_months(readings: DataFrame, delivered: DataFrame) -> DataFrame:
    """The readings of station-months with a delivered reading: all that a delivery can change or report.

    A delivery that touches more than ``MONTHS_TO_SEND`` station-months gets all
    readings, as finding out which it needs would take a shuffle of them all.
    """
    month = F.trunc("date", "month")
    touched = delivered.select("station", month.alias("_month")).distinct()
    if touched.limit(MONTHS_TO_SEND + 1).count() > MONTHS_TO_SEND:
        return readings
    return readings.withColumn("_month", month).join(F.broadcast(touched), ["station", "_month"], "left_semi").select(*readings.columns)


def compare_delivery(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Each delivered reading beside the current one of the same station, date and time.

    Of several lines for one reading the last counts, of several stored versions the latest.
    ``known`` tells whether there is a current reading; ``old_value``, ``old_quality`` and
    ``old_loaded_at`` are its own. ``total`` and ``n`` add up the current values of the station-month.
    All of it is worked out within a station-month, so the readings are shuffled once.
    """
    last = F.row_number().over(Window.partitionBy(*READING_KEY).orderBy(F.desc("line_id")))
    lines = delivered.withColumn("_place", last).where("_place = 1").select(*READING_KEY, "value", "quality", F.lit(True).alias("_delivered"))
    both = stored.withColumn("_delivered", F.lit(False)).unionByName(lines, allowMissingColumns=True)
    by_month = both.withColumn("_month", F.trunc("date", "month")).repartition("station", "_month")
    key, month = ["station", "_month", "date", "time"], Window.partitionBy("station", "_month")
    latest = latest_versions(by_month, [*key, "_delivered"])
    old = F.lag(F.struct("value", "quality", "loaded_at")).over(Window.partitionBy(*key).orderBy("_delivered"))
    current = F.when(~F.col("_delivered"), F.col("value"))
    beside = latest.withColumns({"_old": old, "total": F.sum(current.cast(EXACT)).over(month), "n": F.count(current).over(month)})
    return beside.where("_delivered").select(
        *READING_KEY, "value", "quality", F.col("_old").isNotNull().alias("known"),
        *(F.col(f"_old.{c}").alias(f"old_{c}") for c in ("value", "quality", "loaded_at")), "total", "n")


def delivery_changes(compared: DataFrame) -> DataFrame:
    """The readings that a delivery adds or alters, newer than what they replace."""
    same = F.col("value").eqNullSafe(F.col("old_value")) & F.col("quality").eqNullSafe(F.col("old_quality"))
    newer = F.greatest(F.localtimestamp(), F.col("old_loaded_at") + F.expr("INTERVAL 1 SECOND"))
    return compared.where(~(F.col("known") & same)).select(*READING_KEY, "value", "quality", newer.alias("loaded_at"))


def delivery_report(compared: DataFrame) -> DataFrame:
    """Per station-month with a delivered reading: readings added, replaced and
    unchanged, and the mean before and after. The mean after follows from the
    sums before and the differences, so the merged table is not read again."""
    changed = ~F.col("value").eqNullSafe(F.col("old_value"))
    exact = lambda c: F.coalesce(F.sum(F.col(c).cast(EXACT)), F.lit(0).cast(EXACT))
    touched = compared.groupBy("station", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count_if(~F.col("known")).alias("added"), F.count_if(F.col("known") & changed).alias("replaced"),
        F.count_if(F.col("known") & ~changed).alias("unchanged"), F.coalesce(F.max("total"), F.lit(0)).alias("total"), F.max("n").alias("n"),
        (exact("value") - exact("old_value")).alias("more"), (F.count("value") - F.count("old_value")).alias("n_more"))
    return touched.select(
        "station", "year", "month", "added", "replaced", "unchanged",
        F.try_divide(F.col("total").cast("double"), F.col("n")).alias("avg_before"),
        F.try_divide((F.col("total") + F.col("more")).cast("double"), F.col("n") + F.col("n_more")).alias("avg_after"))


def late_flag(delay_days: int) -> F.Column:
    """True when loaded_at is after the start of the reading's date plus one day plus the delay."""
    return F.col("loaded_at") > F.date_add(F.col("date"), 1 + int(delay_days)).cast("timestamp_ntz")


def late_readings_report(t: DataFrame, p: DataFrame, delay_days: int = 3) -> DataFrame:
    """Rows, late rows and the largest delivery delay per table and month."""
    def one(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"),
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            late_flag(delay_days).cast("int").alias("late"),
            F.datediff(F.to_date("loaded_at"), F.col("date")).alias("delay"),
        )

    both = one(t, "temperature").unionByName(one(p, "precipitation"))
    return both.groupBy("kind", "year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("late").cast("long").alias("late"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )
