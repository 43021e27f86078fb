"""Parse and normalize a report's coded and free-text fields. Malformed input never raises an error."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    translate,
    when,
)

# The marker reporters use for unknown values, and the flag value for yes.
UNKNOWN_MARKER = "UNK"
YES = "1"

# Age unit codes (decades, years, months, weeks, days, hours) mapped to years per unit as (numerator, denominator).
AGE_UNITS = {
    "800": (10, 1),
    "801": (1, 1),
    "802": (1, 12),
    "803": (1, 52),
    "804": (1, 365),
    "805": (1, 8760),
}

# Sex codes: male and female.
KNOWN_SEXES = ("1", "2")

MAX_AGE_YEARS = 120
MAX_WEIGHT_KG = 500


def nullify_unknown(text: Column, marker: str = UNKNOWN_MARKER) -> Column:
    """Replace text containing `marker` with null, so unknown and missing values are treated the same."""
    return when(~text.contains(marker), text)


def ascii_upper(text: Column | str) -> Column:
    """Convert ASCII letters to uppercase, leaving accented letters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional fractional part as a double; return null for any other format."""
    return when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def is_death_report() -> Column:
    """Return whether the report's death flag is set; never null."""
    return col("seriousnessdeath").eqNullSafe(YES)


def report_version() -> Column:
    """Parse the report version as an integer, so '10' sorts after '9'; return 0 if it is invalid."""
    text = col("safetyreportversion")
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int")).otherwise(0)


def age_years(age: Column, unit: Column) -> Column:
    """Convert an age in any of the `AGE_UNITS` to years; return null if it is unparseable or out of range."""
    value = parse_decimal(age)
    years = coalesce(
        *[
            when(unit == code, value * num / denom)
            for code, (num, denom) in AGE_UNITS.items()
        ]
    )
    return when(years <= MAX_AGE_YEARS, years)


def weight_kg(weight: Column) -> Column:
    """Parse a body weight in kilograms; return null if it is unparseable or out of range."""
    value = parse_decimal(weight)
    return when((value > 0) & (value <= MAX_WEIGHT_KG), value)


def dose_amount(dose: Column) -> Column:
    """Parse a dose without converting its unit; return null unless it is a positive number."""
    value = parse_decimal(dose)
    return when(value > 0, value)


def floor_to_bin(value: Column, width: int) -> Column:
    """Round a value down to a multiple of `width`."""
    return (floor(value / width) * width).cast("int")


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the given bounds; null becomes `lower_bound`."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))
