"""Join key normalization. A normalizer maps text to a canonical form for equality comparison."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

KeyNormalizer = Callable[[Column], Column]


def exact_key(text: Column) -> Column:
    """Return the text unchanged, for exact matching."""
    return text


def case_insensitive_key(text: Column | str) -> Column:
    """Lowercase and strip trailing spaces, like a case-insensitive SQL collation."""
    return F.lower(F.rtrim(text))


def trimmed_key(text: Column | str) -> Column:
    """Lowercase and strip leading and trailing spaces."""
    return F.lower(F.trim(text))


def composite_key(parts: Sequence[Column], null_safe: bool = False) -> Column:
    """Combine ``parts`` into one key that matches if and only if every part matches.

    The key is null if any part is null, as in a multi-column equi-join. With ``null_safe``, nulls
    match each other instead. Parts are length-prefixed, so ('ab', 'c') differs from ('a', 'bc').
    """
    if len(parts) == 1 and not null_safe:
        return parts[0]
    string_parts = [part.cast("string") for part in parts]
    prefixed = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in string_parts
    ]
    if null_safe:
        prefixed = [F.coalesce(text, F.lit("-")) for text in prefixed]
    return F.concat(*prefixed)
