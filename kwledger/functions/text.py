"""Text normalisation that Spark has no built-in for (Unicode normal forms)."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every character that counts as white space in Unicode, and the four separator controls.
_SPACES = r"[\x09-\x0D\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


@F.arrow_udf(T.StringType())
def _decomposed(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, form="NFD")


def loose_form(col: Column) -> Column:
    """Lower-cased, canonically decomposed (NFD), trimmed, inner white space runs reduced to one space.

    Texts that differ only in Unicode form, case or white space get the same loose
    form. Only the decomposition leaves the JVM, as whole Arrow arrays.
    """
    return F.trim(F.regexp_replace(_decomposed(F.lower(col)), _SPACES, " "))
