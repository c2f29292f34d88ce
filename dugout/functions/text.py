"""Text expressions: null tokens, white space, names, match keys, positions, handedness."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that a CSV reader with pandas-style defaults turns into missing values.
# They are matched exactly: case-sensitive and without trimming.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Characters that count as white space when trimming names and codes: the Unicode
# White_Space set plus the four ASCII separators U+001C..U+001F, which is the set a
# Python str.strip() removes.  Spark's trim() only removes spaces.
_WS = "".join(map(chr, [
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c) -> Column:
    """Null when the text equals one of NULL_TOKENS exactly, else the text unchanged."""
    c = _col(c)
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs included)."""
    return F.btrim(_col(c), F.lit(_WS))


def full_name(first, last) -> Column:
    """First and last name joined by one space, each null taken as '', then stripped."""
    return strip_space(
        F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))
    )


def norm_name(c) -> Column:
    """Name match key: lower-cased and stripped; null gives ''.  Accents, punctuation
    and inner spaces are kept."""
    return F.coalesce(strip_space(F.lower(_col(c))), F.lit(""))


def strip_id(c) -> Column:
    """ID match key: lower-cased, everything outside a-z and 0-9 removed."""
    return F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]", "")


def trunc_id(c) -> Column:
    """Truncated ID key: first six letters of strip_id plus its last two digits."""
    return trunc_stripped(strip_id(c))


def trunc_stripped(s: Column) -> Column:
    """trunc_id of an ID that strip_id has already been applied to."""
    letters = F.translate(s, "0123456789", "")
    digits = F.translate(s, "abcdefghijklmnopqrstuvwxyz", "")
    return F.concat(F.substring(letters, 1, 6), F.right(digits, F.lit(2)))


def clean_position(c) -> Column:
    """Fielding position stripped of outer white space, LF/CF/RF folded into OF.
    Case-sensitive: 'ss' stays 'ss'."""
    s = strip_space(_col(c))
    return F.when(s.isin("LF", "CF", "RF"), F.lit("OF")).otherwise(s)


def hand_code(c) -> Column:
    """One hand letter: the stripped value, or '?' when null or the text 'nan'."""
    s = strip_space(_col(c))
    return F.when(s.isNull() | (s == "nan"), F.lit("?")).otherwise(s)


def handedness(bats, throws) -> Column:
    """'B<bats>/T<throws>', for example 'BL/T?' for bats 'L' and throws null."""
    return F.concat(F.lit("B"), hand_code(bats), F.lit("/T"), hand_code(throws))
