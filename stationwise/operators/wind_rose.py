"""How often, and how strongly, the wind blows from each direction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwise.functions.rounding import mean_exact
from stationwise.operators.current import KEY, current_readings

# The compass points clockwise from north, 22.5 degrees apart.
POINTS = "N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW".split()


def wind_rose(readings: DataFrame) -> DataFrame:
    """Per station and nearest compass point, or ``calm``: readings, their share in percent, mean
    wind and top gust. Readings without a wind speed are left out, and so are windy ones without
    a direction from 0 to 360."""
    point = F.floor(F.col("winddir") / 22.5 + 0.5) % len(POINTS)
    sector = F.when(F.col("windspeedmph") <= 0, "calm").when(
        F.col("winddir").between(0, 360),
        F.element_at(F.array(*map(F.lit, POINTS)), (point + 1).cast("int")),
    )
    sectors = (
        current_readings(readings)
        .filter(F.col("windspeedmph").isNotNull())
        .groupBy(KEY, sector.alias("sector"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            mean_exact(F.col("windspeedmph"), 1).alias("avg_wind_mph"),
            F.max("windgustmph").alias("max_gust_mph"),
        )
        .filter(F.col("sector").isNotNull())
    )
    # At most 17 rows a station are left here.
    n, total = F.col("n_readings").cast("decimal(19,0)"), F.sum("n_readings").over(Window.partitionBy(KEY))
    pct = F.round(n * 100 / total.cast("decimal(19,0)"), 1).cast("double")
    return sectors.select(KEY, "sector", "n_readings", pct.alias("pct"), "avg_wind_mph", "max_gust_mph")
