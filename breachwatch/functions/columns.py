"""Column expressions shared by the jobs.

Every function here takes and returns a ``Column`` and compiles to built-in
Spark expressions, so it runs inside whole-stage code generation with no
Python in the data path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions for the lenient date and count rules.
_WS = r"(?U)^\s+|\s+$"
_SLASH_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_ISO_DATE = r"^(\d{4}-\d{2}-\d{2})([T ].*)?$"
_PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

#: Texts that mean "yes" for the catalog's ransomware-use field, compared
#: after lower-casing and without trimming.
TRUTHY_TOKENS = ("yes", "true", "1")

#: Records affected from which a breach counts as a mega breach.
MEGA_BREACH_THRESHOLD = 1_000_000


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove outer white space of any Unicode kind (``trim`` drops only spaces)."""
    return F.regexp_replace(col_(c), _WS, "")


def parse_date(c: Column | str) -> Column:
    """Lenient date: ``M/D/YYYY`` or ``YYYY-MM-DD`` with an optional time part.

    Outer white space is removed first.  Month and day take one or two digits
    in the slash form; the ISO form may be followed by a part starting with
    ``T`` or a space.  Anything else, impossible dates included, is NULL.
    """
    s = strip_ws(c)
    slash = F.concat_ws(
        "-",
        F.regexp_extract(s, _SLASH_DATE, 3),
        F.lpad(F.regexp_extract(s, _SLASH_DATE, 1), 2, "0"),
        F.lpad(F.regexp_extract(s, _SLASH_DATE, 2), 2, "0"),
    )
    iso = F.regexp_extract(s, _ISO_DATE, 1)
    return (F.when(s.rlike(_SLASH_DATE), F.try_to_date(slash, "yyyy-MM-dd"))
            .when(s.rlike(_ISO_DATE), F.try_to_date(iso, "yyyy-MM-dd")))


def is_plain_decimal(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number (NULL gives false)."""
    return F.coalesce(strip_ws(c).rlike(_PLAIN_DECIMAL), F.lit(False))


def parse_count(c: Column | str) -> Column:
    """Count text to a whole number, truncated toward zero; anything else is 0.

    ``1,200``, ``~500``, ``n/a``, blanks and NULL are not plain decimals and
    give 0, as do values beyond the range of a long.
    """
    s = strip_ws(c)
    whole = F.regexp_extract(s, r"^([+-]?)(\d*)", 0)
    digits = F.regexp_extract(s, r"^[+-]?(\d*)", 1)
    value = F.when(digits == "", F.lit(0)).otherwise(whole.try_cast("long"))
    return F.when(s.rlike(_PLAIN_DECIMAL), F.coalesce(value, F.lit(0))).otherwise(F.lit(0)).cast("long")


def truthy_flag(c: Column | str, tokens: Iterable[str] = TRUTHY_TOKENS) -> Column:
    """True when the lower-cased (untrimmed) text is one of ``tokens``; NULL is false."""
    return F.coalesce(F.lower(col_(c)).isin(list(tokens)), F.lit(False))


def ransomware_flag(breach_type: Column | str) -> Column:
    """Case-insensitive substring ``ransom`` in the breach type; NULL is false."""
    return F.coalesce(F.lower(col_(breach_type)).contains("ransom"), F.lit(False))


def mega_breach(records: Column | str, threshold: int = MEGA_BREACH_THRESHOLD) -> Column:
    """``records >= threshold`` with NULL read as 0."""
    return F.coalesce(col_(records), F.lit(0)) >= F.lit(threshold)


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(col_(d), "MM")


def safe_share(part: Column | str, total: Column | str) -> Column:
    """``part / total`` as a double, 0 when undefined."""
    return F.coalesce(F.try_divide(col_(part).cast("double"), col_(total).cast("double")),
                      F.lit(0.0))


def name_key(name: Column | str) -> Column:
    """An entity name as it appears in event ids; NULL when missing or blank.

    Outer white space (any Unicode kind) is removed, inner runs become ``-``
    and the text is lower-cased; punctuation stays.
    """
    stripped = strip_ws(name)
    return F.when(stripped != "", F.lower(F.regexp_replace(stripped, r"(?U)\s+", "-")))


def event_slug(name: Column | str, event_date: Column | str) -> Column:
    """Readable event id from an entity name and a parsed date.

    The name is written as by ``name_key``; a missing or blank one gives
    ``unknown``.  The suffix is ``-YYYYMMDD``, or ``-unknown`` without a date.
    """
    suffix = F.coalesce(F.date_format(col_(event_date), "yyyyMMdd"), F.lit("unknown"))
    return F.concat(F.coalesce(name_key(name), F.lit("unknown")), F.lit("-"), suffix)


def nonblank(c: Column | str) -> Column:
    """True when the text is not NULL and not blank after trimming."""
    return F.coalesce(strip_ws(c) != "", F.lit(False))
