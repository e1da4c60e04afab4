"""Format labels and normalize contact details.

"Space" means U+0020 only; tabs and non-breaking spaces are treated as ordinary characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7
MIN_NAME_LENGTH = 3


def format_link_label(name: Column | str, code: Column | str) -> Column:
    """Format as ``name (code)``, or return null if either input is null."""
    return F.concat(name, F.lit(" ("), code, F.lit(")"))


def format_contact_label(person: Column | str, phone: Column | str) -> Column:
    """Format as ``person phone``, or return null if either input is null."""
    return F.concat(person, F.lit(" "), phone)


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address. Return null for placeholders such as ``n/a``."""
    return F.when(F.contains(email, F.lit("@")), F.lower(F.trim(email)))


def normalize_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number. Return null if too few remain to identify anyone."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def normalize_name(name: Column | str) -> Column:
    """Reduce a name to lowercase alphanumerics. Return null for placeholders such as ``n/a``."""
    normalized = F.lower(F.regexp_replace(name, r"[^\p{L}\p{M}\p{N}]+", ""))
    return F.when(F.length(normalized) >= MIN_NAME_LENGTH, normalized)
