"""Column-level cleaning rules for roster text.

Every function here returns a ``Column`` built from Spark's own SQL
functions, so the rules run inside whole-stage code generation with no
Python in the data path.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a spreadsheet-style CSV reader treats as "missing": the empty
# cell plus the usual NA spellings. A cell equal to one of these, exactly and
# without trimming, reads as null.
NA_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Every code point that Python's ``str.isspace`` accepts (tab, no-break space,
# em space, ...). Spark's ``trim`` removes only U+0020, so emails are stripped
# with ``btrim`` against this set instead.
WHITESPACE: str = "".join(
    ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace()
)

# Accented vowels folded in emails, and what they become. The tilde of "ñ" is
# deliberately kept: it is a different letter, not an accent.
EMAIL_FOLD_FROM = "áéíóúü"
EMAIL_FOLD_TO = "aeiouu"

# Long role spellings mapped to the two role codes; other values pass through.
ROLE_CODES: dict[str, str] = {
    "Lead Instructor": "LI",
    "Teacher Assistant": "TA",
    "Instructor": "LI",
}

# Month names of the long-running cohorts, shortened as in cohort names.
MONTH_SHORT: dict[str, str] = {"Septiembre": "Sept", "Febrero": "Feb"}


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_read(c: Column | str, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """Null when the cell is null or exactly one of ``tokens``; else unchanged.

    For a column name the rule is one SQL expression (one call to build,
    planned as a hash-set lookup), which keeps wide frames cheap to declare.
    """
    listed = ", ".join(_sql_text(t) for t in tokens)
    if isinstance(c, str):
        name = "`" + c.replace("`", "``") + "`"
        return F.expr(f"CASE WHEN {name} IN ({listed}) THEN NULL ELSE {name} END")
    return F.when(
        F.array_contains(F.expr(f"array({listed})"), c), F.lit(None).cast("string")
    ).otherwise(c)


def normalize_email(
    c: Column | str,
    fold_from: str = EMAIL_FOLD_FROM,
    fold_to: str = EMAIL_FOLD_TO,
) -> Column:
    """Lower-case, strip surrounding Unicode white space, fold accented vowels.

    Idempotent: cleaning a cleaned email changes nothing. Null stays null.
    """
    c = _as_col(c)
    return F.translate(F.btrim(F.lower(c), F.lit(WHITESPACE)), fold_from, fold_to)


def map_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; every other value passes through."""
    c = _as_col(c)
    if not mapping:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def composite_key(*cols: Column | str, sep: str = "_") -> Column:
    """Join parts with ``sep``; null when any part is null (unlike ``concat_ws``)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_as_col(c))
    return F.concat(*parts)


def parse_iso_date(c: Column | str) -> Column:
    """Read ``yyyy-M-d`` text (four-digit year, one- or two-digit month and day).

    Anything else, or a day that does not exist in that month, gives null
    instead of failing the job.
    """
    c = _as_col(c)
    pattern = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
    padded = F.concat_ws(
        "-",
        F.regexp_extract(c, pattern, 1),
        F.lpad(F.regexp_extract(c, pattern, 2), 2, "0"),
        F.lpad(F.regexp_extract(c, pattern, 3), 2, "0"),
    )
    return F.when(
        c.rlike(pattern), F.try_to_date(padded, "yyyy-MM-dd")
    ).otherwise(F.lit(None).cast("date"))


def char_length_rtrimmed(c: Column | str) -> Column:
    """Length in characters after dropping trailing U+0020 spaces only."""
    return F.char_length(F.rtrim(_as_col(c)))
