"""Text normalization for case, surrounding whitespace and Unicode form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def canonical(col_name: str) -> Column:
    """Trim, lowercase and NFC-normalize a text column, returning null if the result is empty."""
    lowercased = F.lower(F.nullif(F.btrim(col_name, F.lit(WHITE_SPACE)), F.lit("")))
    # Spark has no built-in NFC function, but it ships with ICU. ASCII text is already in NFC.
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    normalized = F.java_method(normalizer, F.lit("compose"), lowercased, F.lit(False))
    has_non_ascii = F.octet_length(col_name) > F.length(col_name)
    return F.when(has_non_ascii & lowercased.isNotNull(), normalized).otherwise(
        lowercased
    )
