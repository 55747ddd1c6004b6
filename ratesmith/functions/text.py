"""Text helpers for URLs and keys, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def form_encode(value: Column) -> Column:
    """Form-encode text: ASCII letters, digits and ``-._~`` kept, space as ``+``,
    every other UTF-8 byte as ``%XX`` with upper-case hex.

    Spark's ``url_encode`` differs in two characters only: it keeps ``*`` and
    encodes ``~``. Its output is a sequence of kept characters, ``+`` and
    ``%XX`` triples, so ``*`` there can only be a kept ``*`` and ``%7E`` only
    an encoded ``~``; both are swapped back.
    """
    encoded = F.url_encode(value)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))
