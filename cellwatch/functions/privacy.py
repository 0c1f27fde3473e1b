"""Phone number pseudonymization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def daily_pseudonym(phone_number: Column, day: Column, secret: str = "") -> Column:
    """Return the SHA-256 hex digest of the number, day (YYYY-MM-DD) and secret. Nulls propagate.

    Pseudonyms are stable within a day and rotate daily. This is not anonymization: the day is
    public, so without a secret anyone can recover a number by hashing all possible numbers.
    """
    return F.sha2(F.concat(phone_number, day.cast("string"), F.lit(secret)), 256)


def pack_pseudonym(pseudonym: Column) -> Column:
    """Pack lowercase hex into half the bytes. A prefix byte distinguishes it from other text."""
    raw_bytes = F.unhex(pseudonym)
    return F.when(
        F.lower(F.hex(raw_bytes)) == pseudonym, F.concat(F.lit(b"x"), raw_bytes)
    ).otherwise(F.concat(F.lit(b"t"), pseudonym.cast("binary")))


def unpack_pseudonym(value: Column) -> Column:
    """Restore the string encoded by ``pack_pseudonym``."""
    prefix = F.substring(value, 1, 1)
    payload = F.substr(value, F.lit(2))
    return F.when(prefix == F.lit(b"x"), F.lower(F.hex(payload))).otherwise(
        payload.cast("string")
    )
