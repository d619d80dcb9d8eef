"""Synthetic mobile numbers for users with no phone number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, element_at, floor, lit, lpad

from carrel.functions.draws import SeededRandom

# Phone number format: country code, carrier prefix and seven digits.
COUNTRY_CODE = "+57 "
CARRIER_PREFIXES = ("300", "310", "315", "321")
SUBSCRIBER_DIGITS = 7

PHONE_NUMBER_COUNT = len(CARRIER_PREFIXES) * 10**SUBSCRIBER_DIGITS


def phone_from_index(index: Column) -> Column:
    """Map a zero-based index to a phone number, cycling through carriers before incrementing the subscriber number."""
    index = index % PHONE_NUMBER_COUNT
    prefix = element_at(
        lit(list(CARRIER_PREFIXES)), (index % len(CARRIER_PREFIXES) + 1).cast("int")
    )
    subscriber = floor(index / len(CARRIER_PREFIXES)).cast("string")
    return concat(lit(COUNTRY_CODE), prefix, lpad(subscriber, SUBSCRIBER_DIGITS, "0"))


def random_phone(rng: SeededRandom) -> Column:
    """Generate a phone number uniformly at random. Numbers are not guaranteed to be unique."""
    return phone_from_index(rng.below("phone", PHONE_NUMBER_COUNT))
