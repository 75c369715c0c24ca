"""The site lookup table: each site's time zone, tracker link and coordinates."""

import zoneinfo
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliolog.functions.text import string_array_literal
from heliolog.operators.keyed import join_lookup

# Time zone database entries that the JVM does not support.
_UNSUPPORTED_ZONES = {"Factory", "ROC", "localtime"}


@cache
def iana_zones() -> tuple[str, ...]:
    """Return the IANA names that are valid as a site's `time_zone`."""
    return tuple(sorted(zoneinfo.available_timezones() - _UNSUPPORTED_ZONES))


def with_site_columns(df: DataFrame, sites: DataFrame, *columns: str) -> DataFrame:
    """Join `columns` from the site lookup table onto a batch or streaming DataFrame.

    The columns are null for unknown sites. `time_zone` is also null if it is not a valid IANA name.
    """
    zone = F.col("time_zone")
    site_lookup = sites.withColumn(
        "time_zone",
        F.when(F.array_contains(string_array_literal(iana_zones()), zone), zone),
    )
    return join_lookup(df, site_lookup.select("site_id", *columns), "site_id")
