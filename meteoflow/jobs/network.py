"""Jobs on the network as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.jobs._tables import stations, temperature
from meteoflow.jobs.climate import MONTHLY_TEMPERATURE_SQL
from meteoflow.plans import network as N


def temperature_records(spark: SparkSession, root: str) -> DataFrame:
    """New heat and cold records per year beside the number that chance would give."""
    return N.temperature_records(temperature(spark, root))


def network_temperature_index(spark: SparkSession, root: str) -> DataFrame:
    """How much warmer or colder each year was over the whole area."""
    return N.network_temperature_index(temperature(spark, root), stations(spark, root))


def temperature_patterns(spark: SparkSession, root: str, patterns: int = 3) -> DataFrame:
    """The few patterns in which the stations' monthly temperatures vary together."""
    return N.temperature_patterns(temperature(spark, root), patterns)


def similar_days(spark: SparkSession, root: str, most: int = 10) -> DataFrame:
    """For every day the ten days of other years with the most similar temperatures."""
    return N.similar_days(temperature(spark, root), most)


TEMPERATURE_RECORDS_SQL = """
WITH y AS (SELECT station, year(date) AS year, max(value) AS high, min(value) AS low FROM temperature_readings
           WHERE isfinite(value) AND year(date) BETWEEN 1950 AND 2014 GROUP BY 1, 2),
c AS (SELECT a.station, a.year, a.high > max(b.high) AS hottest, a.low < min(b.low) AS coldest, count(*) + 1 AS n
      FROM y a JOIN y b ON a.station = b.station AND b.year < a.year GROUP BY a.station, a.year, a.high, a.low)
SELECT CAST(year AS INTEGER) AS year, count(*) AS stations, count(*) FILTER (WHERE hottest) AS high_records,
       count(*) FILTER (WHERE coldest) AS low_records, sum(1.0::DOUBLE / n) AS expected_records FROM c GROUP BY 1
"""

NETWORK_TEMPERATURE_INDEX_SQL = f"""
WITH m AS ({MONTHLY_TEMPERATURE_SQL}),
n AS (SELECT station, month, avg(avg_temp) AS normal FROM m WHERE year BETWEEN 1961 AND 1990 GROUP BY 1, 2 HAVING count(*) >= 10),
a AS (SELECT m.year, m.month, m.station, floor(lat) AS south, floor(lon) AS west, avg_temp - normal AS anomaly
      FROM m JOIN n USING (station, month) JOIN stations s ON s.station = m.station WHERE lat IS NOT NULL AND lon IS NOT NULL),
c AS (SELECT year, month, south, avg(anomaly) AS anomaly FROM a GROUP BY year, month, south, west),
w AS (SELECT year, month, sum(anomaly * cos(radians(south + 0.5))) / sum(cos(radians(south + 0.5))) AS anomaly FROM c GROUP BY 1, 2)
SELECT year, round(avg(anomaly), 6) AS anomaly, CAST(count(*) AS INTEGER) AS months,
       (SELECT count(DISTINCT station) FROM a WHERE a.year = w.year) AS stations FROM w GROUP BY year
"""
