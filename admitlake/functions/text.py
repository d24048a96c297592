"""Column expressions for the text rules of extraction and name standardisation.

Everything here builds built-in Spark expressions (regular expressions,
higher-order array functions), so the rules run inside whole-stage code
generation instead of a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Unicode White_Space plus the
# four ASCII information separators. (?U) makes Java's \s Unicode-aware.
_WS = r"[\s\x{1c}-\x{1f}]"
WS_RUN = rf"(?U){_WS}+"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"

# Letters with case (upper, lower or title case), as Java's regex sees them.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_CASED_TOKENS = rf"((?U)[{_CASED}]+|[^{_CASED}]+)"
_CASED_RUN = rf"(?U)^[{_CASED}]"

# A run of ASCII letters with at most one inner apostrophe, or anything else.
_ASCII_TOKENS = r"([A-Za-z]+(?:'[A-Za-z]+)?|[^A-Za-z]+)"

# University abbreviations, tried in this order against the whole stripped
# name, ignoring case: McGill, British Columbia, Toronto.
UNIVERSITY_ABBREVIATIONS = [
    (r"mcg(\.|ill)?", "McGill University"),
    (r"(ubc|u\.?b\.?c\.?)", "University of British Columbia"),
    (r"uoft", "University of Toronto"),
]

# Exact, case-sensitive spelling fixes for whole program names.
PROGRAM_FIXES = {
    "Mathematic": "Mathematics",
    "Info Studies": "Information Studies",
}

# Exact, case-sensitive spelling fixes for whole university names.
UNIVERSITY_FIXES = {
    "McGiill University": "McGill University",
    "Mcgill University": "McGill University",
    "University Of British Columbia": "University of British Columbia",
}

# Expansions of the rule split of a combined program-and-university text;
# the patterns must match the whole university piece, ignoring case.
SPLIT_UNIVERSITY_EXPANSIONS = [
    (r"mcg(ill)?(\.)?", "McGill University"),
    (r"(ubc|u\.?b\.?c\.?|university of british columbia)", "University of British Columbia"),
]

# Three-letter English month abbreviations accepted in dates added.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
DATE_ADDED_PATTERN = rf"^({'|'.join(MONTHS)}) [0-9]{{1,2}}, [0-9]{{4}}$"

# A plain decimal literal: optional sign, digits with at most one point and at
# least one digit, optional surrounding white space.
PLAIN_DECIMAL = rf"(?U)^{_WS}*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+){_WS}*$"

# An optionally signed run of ASCII digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def strip_ws(c: Column) -> Column:
    """Python ``str.strip()``: remove Unicode white space at both ends."""
    return F.regexp_replace(c, _STRIP, "")


def collapse_ws(c: Column) -> Column:
    """Replace each run of white space by one space."""
    return F.regexp_replace(c, WS_RUN, " ")


def split_ws(c: Column) -> Column:
    """Python ``str.split()``: tokens between runs of white space."""
    return F.filter(F.split(strip_ws(c), WS_RUN), lambda t: t != "")


def titlecase_ascii(c: Column) -> Column:
    """Capitalise each ASCII letter run (one inner apostrophe allowed).

    The first letter of a run is upper-cased and the rest lower-cased; every
    other character, non-ASCII letters included, is kept and ends a run.
    """
    tokens = F.regexp_extract_all(c, F.lit(_ASCII_TOKENS), 1)
    cased = F.transform(
        tokens,
        lambda t: F.when(
            t.rlike("^[A-Za-z]"),
            F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, F.lit(2), F.length(t)))),
        ).otherwise(t),
    )
    return F.when(c.isNull(), None).otherwise(F.array_join(cased, ""))


def titlecase_cased(c: Column) -> Column:
    """Python ``str.title()``: title-case the first cased letter of each run.

    A cased letter is title-cased when the character before it is not a cased
    letter and lower-cased otherwise, so ``king's`` gives ``King'S``.
    """
    tokens = F.regexp_extract_all(c, F.lit(_CASED_TOKENS), 1)
    cased = F.transform(tokens, lambda t: F.when(t.rlike(_CASED_RUN), F.initcap(t)).otherwise(t))
    return F.when(c.isNull(), None).otherwise(F.array_join(cased, ""))


def lower_word_of(c: Column) -> Column:
    """Turn each whole word ``Of`` into ``of``."""
    return F.regexp_replace(c, r"(?U)\bOf\b", "of")


def _full_match(c: Column, pattern: str) -> Column:
    return c.rlike(rf"(?iu)^(?:{pattern})$")


def expand_abbreviations(c: Column) -> Column:
    """Replace a whole-name university abbreviation by the full name."""
    out = None
    for pattern, full in UNIVERSITY_ABBREVIATIONS:
        out = (F.when if out is None else out.when)(_full_match(c, pattern), F.lit(full))
    return out.otherwise(c)


def replace_exact(c: Column, mapping: dict[str, str]) -> Column:
    """Replace whole values found in ``mapping``; others pass unchanged."""
    out = None
    for old, new in mapping.items():
        out = (F.when if out is None else out.when)(c == F.lit(old), F.lit(new))
    return out.otherwise(c)


def expand_split_university(c: Column) -> Column:
    """The abbreviation rule of the combined-text split."""
    out = None
    for pattern, full in SPLIT_UNIVERSITY_EXPANSIONS:
        out = (F.when if out is None else out.when)(_full_match(c, pattern), F.lit(full))
    return out.otherwise(c)


def none_to_null(c: Column) -> Column:
    """The text ``None`` as SQL NULL."""
    return F.when(c == F.lit("None"), None).otherwise(c)


def null_to_none(c: Column) -> Column:
    """SQL NULL as the text ``None``."""
    return F.coalesce(c, F.lit("None"))


# The white-space characters Python's str.strip() removes, for SQL trim().
WHITE_SPACE_CHARS = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def sql_strip(expr: str) -> str:
    """SQL (DuckDB) for Python's str.strip() of ``expr``."""
    chars = WHITE_SPACE_CHARS.replace("'", "''")
    return f"trim({expr}, '{chars}')"


def is_json(c: Column) -> Column:
    """Whether a text is one valid JSON value: double quotes, nothing after it, no raw control characters.

    Spark's parser stops after the first value; as the only element of an
    array, the text has to be that value whole.
    """
    wrapped = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce(F.size(wrapped) == 1, F.lit(False))
