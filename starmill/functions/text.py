"""String length and contact detail normalization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 8


def utf16_length(text: Column | str) -> Column:
    """Return the length in UTF-16 code units, which databases use to size NCHAR and NVARCHAR columns."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)


def comparable_email(email: Column | str) -> Column:
    """Normalize an email address by trimming spaces and lowercasing ASCII letters. Return null if it has no '@'."""
    address = F.translate(F.trim(email), ascii_uppercase, ascii_lowercase)
    return F.when(address.contains("@"), address)


def comparable_phone(phone: Column | str) -> Column:
    """Normalize a phone number to digits only. Return null if it is too short to identify a phone line."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)
