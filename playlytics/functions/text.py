"""Text parsing and normalisation."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    trim,
)


def client_app(user_agent: Column | str) -> Column:
    """Extract the lowercase app from a user agent such as ``App/1.2 (Device; System 3)``."""
    return _normalize_label(substring_index(_strip_quotes(user_agent), "/", 1))


def client_device(user_agent: Column | str) -> Column:
    """Extract the lowercase device from a user agent such as ``App/1.2 (Device; System 3)``."""
    return _normalize_label(regexp_extract(_strip_quotes(user_agent), r"\(([^;)]*)", 1))


def normalize_name(name: Column | str) -> Column:
    """Normalise ``name`` to lowercase Unicode NFC, trimming and collapsing whitespace.

    Spark has no built-in Unicode normalisation, so this uses a pandas UDF. Apply it to distinct
    names rather than to every event.
    """

    @pandas_udf("string")
    def to_lowercase_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return trim(regexp_replace(to_lowercase_nfc(name), r"[ \t\r\n]+", " "))


def _strip_quotes(text: Column | str) -> Column:
    return replace(text, lit('"'))


def _normalize_label(text: Column) -> Column:
    return nullif(lower(trim(text)), lit(""))
