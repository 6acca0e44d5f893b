"""Strict parsers for raw string columns. Malformed values become null.

Spark's casts alone are too lenient: they accept '1d' and 'NaN' as numbers and '2024-1-5' as a date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType

DECIMAL_NUMBER = r"^ *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
ISO_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_number(text: Column) -> Column:
    """Parse a decimal number, allowing leading and trailing spaces. Flagged readings such as '45s' become null."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(rf"^{ISO_DAY}\z"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp in strict yyyy-MM-ddTHH:mm:ss format as `timestamp_ntz`."""
    return F.when(
        text.rlike(rf"^{ISO_DAY}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a field as its declared type. Integer types accept '77.00'; fractions and overflows become null."""
    if isinstance(data_type, IntegralType):
        number = text.try_cast("double")
        return F.when(
            text.rlike(DECIMAL_NUMBER) & (number % 1 == 0), number.try_cast(data_type)
        )
    if data_type == DoubleType():
        return parse_number(text)
    if data_type == DateType():
        return parse_date(text)
    return text


def normalize_code(code: Column) -> Column:
    """Uppercase an airport or carrier code and trim leading and trailing Unicode whitespace."""
    return F.upper(F.regexp_replace(code, r"(?U)^\s+|\s+\z", ""))


def relative_path(uri: Column, base_dir: str) -> Column:
    """Convert an encoded file URI reported by Spark to a decoded path relative to the absolute `base_dir`."""
    path = F.regexp_replace(uri, r"^[^:/]+:(?://[^/]*)?", "")
    # Escape plus signs: they are literal in a URI, but url_decode would convert them to spaces.
    decoded = F.url_decode(F.regexp_replace(path, r"\+", "%2B"))
    return F.substr(decoded, F.lit(len(base_dir.rstrip("/")) + 2))


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"
