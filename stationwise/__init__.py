"""stationwise: Spark analytics for fleets of home weather-station consoles.

Raw console reports (URL query strings) are parsed into a typed readings log,
deduplicated by latest arrival, and analysed per station: outages, windy and
rainy spells, gap-filled daily and hourly summaries, record days and hours.
Everything is expressed with the DataFrame API so that Catalyst plans it and
the work spreads over (station, day) buckets rather than whole stations.
"""

from stationwise.schema import MEASURES, READING_COLUMNS, READINGS_SCHEMA, REPORT_SCHEMA

__all__ = ["MEASURES", "READING_COLUMNS", "READINGS_SCHEMA", "REPORT_SCHEMA"]
