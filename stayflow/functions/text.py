"""Text normalisation as native Column expressions.

Python's ``str.strip`` / ``str.split`` treat every Unicode white-space
character as a separator and ``str.title`` capitalises after any non-letter.
Spark's ``trim`` only removes ASCII spaces and ``initcap`` only capitalises
after a space, so both are rebuilt here from regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Every character Python's str.isspace() accepts: ASCII white space, the
# information separators 0x1C-0x1F, NEL, and the Unicode space separators.
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]"

_STRIP_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

_PLAIN_WORDS = r"\A[A-Za-z]+(?: [A-Za-z]+)*\z"

# Texts a headed CSV reader of the feed dialect reads as missing values.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.regexp_replace(as_column(c), _STRIP_PATTERN, "")


def tokens(c: Column | str) -> Column:
    """Split stripped text on runs of Unicode white space.

    Empty or all-blank text gives an empty array, as ``str.split()`` does.
    """
    s = strip(c)
    return F.when(s == "", F.array().cast("array<string>")).otherwise(
        F.split(s, rf"{WHITESPACE_CLASS}+")
    )


def title_case(c: Column | str) -> Column:
    """Python-style title case of stripped text.

    In every maximal run of letters the first letter is upper-cased and the
    rest lower-cased; other characters are kept. Null stays null and blank
    text becomes the empty string. Plain words, which most labels are, need
    no cutting into runs.
    """
    s = strip(c)
    runs = F.regexp_extract_all(s, F.lit(r"\p{L}+|\P{L}+"), 0)
    titled = F.array_join(F.transform(runs, lambda w: F.initcap(w)), "")
    return F.when(as_column(c).rlike(_PLAIN_WORDS), F.initcap(as_column(c))).otherwise(titled)


def is_null_token(c: Column | str) -> Column:
    return as_column(c).isin(*NULL_TOKENS)


def null_if_token(c: Column | str) -> Column:
    """Null when the text exactly equals a null token, else the text."""
    col = as_column(c)
    return F.when(is_null_token(col), F.lit(None).cast("string")).otherwise(col)


def nullify_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Map null tokens to null in the given (default: all) string columns."""
    names = columns if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    ]
    if not names:
        return df
    return df.withColumns({n: null_if_token(n) for n in names})
