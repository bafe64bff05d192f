"""Email comparison key.

Emails are unique under a collation that ignores case and accents. The key is
the email after canonical decomposition (NFD), removal of combining marks and
lower-casing; blanks and all other characters are kept.

An email of ASCII characters only needs lower-casing, which Spark does itself.
Spark has no Unicode normalisation function, so the key of every other email
comes from a vectorised pandas UDF, which sees null in place of ASCII emails.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def email_key_text(value: str | None) -> str | None:
    """Plain-Python form of the key, for one string."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    stripped = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return stripped.lower()


@F.pandas_udf(T.StringType())
def _email_key_udf(values: pd.Series) -> pd.Series:
    return values.map(email_key_text, na_action="ignore")


def email_key(email: Column) -> Column:
    """Case- and accent-insensitive comparison key of an email column."""
    other = email.rlike(r"[^\x00-\x7F]")
    return F.coalesce(F.when(~other, F.lower(email)), _email_key_udf(F.when(other, email)))
