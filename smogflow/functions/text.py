"""Text folding used to compare spellings of one city name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _nfc_strip_lower(names: pd.Series) -> pd.Series:
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower(),
        na_action="ignore",
    )


def fold_city_name(name: str | Column) -> Column:
    """Name in Unicode NFC, trimmed of white space at both ends, lower-cased.

    Spark has no Unicode normalization function, so this is a vectorized
    pandas UDF; callers apply it to distinct spellings, not to every reading.
    """
    col = F.col(name) if isinstance(name, str) else name
    return _nfc_strip_lower(col)
