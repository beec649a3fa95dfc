"""Column expressions for SMS rating."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tariff:
    """SMS prices: free destinations, inclusive region bands, and a fallback.

    Rules are tried in order and the first match wins: a free destination,
    then each ``(low, high, rate)`` band of ``region``; anything else,
    NULL and out-of-range regions included, pays ``fallback_rate``.
    """

    bands: tuple[tuple[int, int, float], ...] = ((1, 5, 1.5),)
    fallback_rate: float = 2.0
    free_rate: float = 0.0


# The standard tariff: regions 1-5 pay 1.5 per SMS, every other region 2.0.
STANDARD_TARIFF = Tariff()

# A three-band tariff: 1-3 pay 1.0, 4-6 pay 1.75, 7-9 pay 2.25, anything else 3.0.
THREE_BAND_TARIFF = Tariff(bands=((1, 3, 1.0), (4, 6, 1.75), (7, 9, 2.25)),
                           fallback_rate=3.0)


def sms_rate(is_free: Column, region: Column, tariff: Tariff = STANDARD_TARIFF) -> Column:
    """Price of one SMS under ``tariff``; the first matching rule wins."""
    rate = F.when(is_free, F.lit(tariff.free_rate))
    for low, high, price in tariff.bands:
        rate = rate.when(region.between(low, high), F.lit(price))
    return rate.otherwise(F.lit(tariff.fallback_rate)).cast("double")


def sms_amount(rate: Column, sms: Column) -> Column:
    """Rate times message count; NULL when ``sms`` is NULL."""
    return rate * sms.cast("double")


def md5_id(col: Column) -> Column:
    """Unsalted MD5 of the id's UTF-8 bytes as 32 lowercase hex digits."""
    return F.md5(col.cast("string"))
