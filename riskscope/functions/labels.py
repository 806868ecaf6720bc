"""Outcome label normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskscope.functions.dates import WHITE_SPACE
from riskscope.schema import LABEL_NO, LABEL_YES


def normalise_label(text: Column | str) -> Column:
    """'Ja' or 'Nee' from label text trimmed with case ignored; anything else is NULL."""
    t = F.lower(F.trim(F.col(text) if isinstance(text, str) else text, F.lit(WHITE_SPACE)))
    return (F.when(t == LABEL_YES.lower(), F.lit(LABEL_YES))
            .when(t == LABEL_NO.lower(), F.lit(LABEL_NO)))
