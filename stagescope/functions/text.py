"""Column expressions for parsing log text and normalizing config values."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def setting_value(value: Column | str) -> Column:
    """Normalize a config value for comparison by trimming spaces and lowercasing ASCII letters."""
    return F.translate(F.trim(value), string.ascii_uppercase, string.ascii_lowercase)


def rolling_index(file_name: Column | str) -> Column:
    """Extract ``n`` from a rolling event log file name, ``events_<n>_<app>``. Return 0 for any other name."""
    digits = F.regexp_extract(file_name, "^events_([0-9]+)_", 1)
    return F.when(digits == "", 0).otherwise(
        F.coalesce(digits.try_cast("bigint"), F.lit(2**63 - 1))
    )


def stage_name_or_default() -> Column:
    """Return the stage name, falling back to ``stage-<id>`` if it is null."""
    return F.expr("coalesce(stage_name, concat('stage-', stage_id))")


def extract_join_types(plan_description: Column | str) -> Column:
    """Return the distinct join operators in a physical plan as a sorted, comma-separated string."""
    join_types = F.regexp_extract_all(
        plan_description, F.lit("(?<![A-Za-z])[A-Za-z]*Join(?![A-Za-z])"), 0
    )
    return F.array_join(F.sort_array(F.array_distinct(join_types)), ",")


def parse_unsigned_long(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits, which always fit in a bigint. Return null for any other text."""
    return F.when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("bigint"))
