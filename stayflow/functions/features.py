"""Feature expressions derived from the feed text: age, sex, breed, outcome.

Each function returns native Column expressions so cleaning a feed is one
narrow projection with no shuffle and no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayflow.functions.rounding import round_half_even_1
from stayflow.functions.text import as_column, strip, tokens

# Days per age unit of the feeds' age text, singular and plural.
AGE_UNIT_DAYS = {
    "year": 365, "years": 365,
    "month": 30, "months": 30,
    "week": 7, "weeks": 7,
    "day": 1, "days": 1,
}

# A number as Python's float() reads it, restricted to plain decimal notation.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?$"

# Age bands by age in days: upper bounds (exclusive) and labels, in order.
AGE_BANDS = (
    (90, "< 3 months"),
    (365, "3-12 months"),
    (365 * 3, "1-3 years"),
    (365 * 7, "3-7 years"),
)
AGE_BAND_TOP = "7+ years"
AGE_BAND_UNKNOWN = "Unknown"

# Outcome categories: the first keyword found in the lower-cased outcome type
# wins, in this order; no hit gives Other.
OUTCOME_KEYWORDS = (
    ("adopt", "Adoption"),
    ("transfer", "Transfer"),
    ("return", "Return to Owner"),
    ("euthan", "Euthanasia"),
    ("died", "Died"),
    ("rto", "Return to Owner"),
)
OUTCOME_OTHER = "Other"

# Categories that count as a live outcome.
LIVE_CATEGORIES = ("Adoption", "Transfer", "Return to Owner")

UNKNOWN = "Unknown"


def age_days(age_text: Column | str) -> Column:
    """Age text such as '2 years' to days; null when it cannot be read.

    The text is stripped, lower-cased and split on white space. The first
    token must be a number and the second a known unit; further tokens are
    ignored and negative ages are kept.
    """
    return age_days_from_tokens(age_tokens(age_text))


def age_tokens(age_text: Column | str) -> Column:
    return tokens(F.lower(as_column(age_text)))


def age_days_from_tokens(parts: Column) -> Column:
    """Days from the lower-cased white-space tokens of an age text."""
    number = F.get(parts, 0)
    unit = F.get(parts, 1)
    units = F.create_map(*[x for k, v in AGE_UNIT_DAYS.items() for x in (F.lit(k), F.lit(v))])
    value = F.when(number.rlike(NUMBER_PATTERN), number.try_cast("double"))
    return value * F.try_element_at(units, unit).cast("double")


def age_years(days: Column | str) -> Column:
    """Days / 365 to one decimal, ties to even."""
    return round_half_even_1(as_column(days) / 365.0)


def age_group(days: Column | str) -> Column:
    d = as_column(days)
    expr = F.when(d.isNull(), F.lit(AGE_BAND_UNKNOWN))
    for bound, label in AGE_BANDS:
        expr = expr.when(d < bound, F.lit(label))
    return expr.otherwise(F.lit(AGE_BAND_TOP))


def sex_status(sex_text: Column | str) -> tuple[Column, Column]:
    """Split text such as 'Neutered Male' into (neuter status, sex).

    Null, blank or exactly 'Unknown' gives (Unknown, Unknown); one token
    gives (Unknown, token); three or more give (Unknown, Unknown). Case is
    kept.
    """
    return sex_status_from_tokens(tokens(sex_text))


def sex_status_from_tokens(parts: Column) -> tuple[Column, Column]:
    """(neuter status, sex) from the white-space tokens of a sex text.

    Null or blank text has no tokens and gives (Unknown, Unknown); so does
    exactly 'Unknown', through the one-token rule.
    """
    n = F.size(parts)
    status = F.when(n == 2, F.get(parts, 0)).otherwise(F.lit(UNKNOWN))
    sex = F.when(n == 2, F.get(parts, 1)).when(n == 1, F.get(parts, 0)).otherwise(F.lit(UNKNOWN))
    return status, sex


def primary_breed(breed_text: Column | str) -> Column:
    """Text before the first '/', every ' Mix' removed, stripped; else Unknown."""
    b = as_column(breed_text)
    first = F.substring_index(b, "/", 1)
    cleaned = strip(F.replace(first, F.lit(" Mix"), F.lit("")))
    return F.coalesce(F.nullif(cleaned, F.lit("")), F.lit(UNKNOWN))


def is_mix(breed_text: Column | str) -> Column:
    """True when the breed text contains 'Mix' or '/', case-sensitive."""
    b = as_column(breed_text)
    return F.coalesce(b.contains("Mix") | b.contains("/"), F.lit(False))


def outcome_category(outcome_type: Column | str) -> Column:
    t = F.lower(strip(outcome_type))
    expr = None
    for key, label in OUTCOME_KEYWORDS:
        cond = t.contains(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr, F.lit(OUTCOME_OTHER))


def is_live_outcome(category: Column | str) -> Column:
    return F.coalesce(as_column(category).isin(*LIVE_CATEGORIES), F.lit(False))
