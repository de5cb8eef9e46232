"""Parse typed values from manually entered or fixed-width text. Invalid input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_INTEGER_PATTERN = r"\A *[+-]?\d+(\.0*)? *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?0*\d{1,3})? *\z"
_YEAR_PATTERN = r"\A *([1-9]\d{3})(\.0*)? *\z"
_BIGINT_DIGITS = 19


def parse_bigint(text: Column) -> Column:
    """Parse a bigint such as ``12``, ``12.000`` or ``1.2e+001``, ignoring surrounding spaces."""
    value = F.trim(text).try_cast(f"decimal({2 * _BIGINT_DIGITS}, {_BIGINT_DIGITS})")
    # The cast rounds off digits beyond the decimal scale, which could make a fraction look like an
    # integer.
    mantissa = F.regexp_replace(text, r"[eE].*|\D", "")
    n_digits = F.length(F.btrim(mantissa, F.lit("0")))
    is_exact = (n_digits == 0) | ((n_digits <= _BIGINT_DIGITS) & (value != 0))
    return F.when(
        text.rlike(_PLAIN_INTEGER_PATTERN),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    ).when(
        text.rlike(_DECIMAL_PATTERN),
        F.when(is_exact & (value % 1 == 0), value.try_cast("bigint")),
    )


def parse_year(text: Column) -> Column:
    """Parse a four-digit year, also accepting spreadsheet exports such as ``2018.0``."""
    return F.regexp_extract(text, _YEAR_PATTERN, 1).try_cast("int")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def normalize_verdict() -> Column:
    """Trim and lowercase the ``verdict`` column."""
    return F.lower(F.trim("verdict"))


def quoted_name(name: str) -> str:
    """Quote a column name derived from data so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
