"""String clean-up expressions for keys and codes, all evaluated inside Spark."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space of any kind (spaces, tabs, line breaks).
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space of any kind."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def upper_ascii(c: Column) -> Column:
    """Upper-case ASCII letters only, leaving other characters as they are."""
    return F.translate(c, string.ascii_lowercase, string.ascii_uppercase)


def normalize_key(c: Column) -> Column:
    """A business key with surrounding white space removed and ASCII letters upper-cased."""
    return upper_ascii(strip_space(c))


def currency_code(c: Column) -> Column:
    """An ISO currency code cleaned of case and surrounding blanks; NULL becomes UNKNOWN."""
    return F.coalesce(F.upper(strip_space(c)), F.lit("UNKNOWN"))


def status_name(c: Column) -> Column:
    """A run status compared after trimming and ignoring case."""
    return F.upper(strip_space(c))
