"""Strict text conversions used when flattening posts.

Each function maps a text Column to a typed Column and gives NULL when the
text does not convert.  All of them are native Spark expressions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.schemas import ID_SQL

# An id is 1 to 20 ASCII digits; leading zeros are allowed.
ID_PATTERN = r"^[0-9]{1,20}\z"
# An integer count or flag: optional minus sign and ASCII digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"
ZERO_PATTERN = r"^-?0+\z"
# The only accepted post time layout: UTC wall time with a +0000 suffix.
CREATED_AT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\+0000\z"


def to_id(text: Column) -> Column:
    """Exact ``decimal(20,0)`` id of plain digit text; anything else is NULL.

    Signs, spaces, decimal points and exponents are refused, so no value ever
    passes through floating point."""
    return F.when(text.rlike(ID_PATTERN), text.try_cast(ID_SQL))


def to_count(text: Column) -> Column:
    """Integer text within int range as ``int``; NULL otherwise."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def flag_ok(text: Column) -> Column:
    """True when ``text`` is a valid bit value (or NULL)."""
    low = F.lower(text)
    return text.isNull() | low.isin("true", "false") | text.rlike(INTEGER_PATTERN)


def to_flag(text: Column) -> Column:
    """Bit semantics: ``true``/``false`` in any case, or an integer where zero
    is false and anything else true; other text is NULL."""
    low = F.lower(text)
    return (F.when(low == F.lit("true"), F.lit(True))
            .when(low == F.lit("false"), F.lit(False))
            .when(text.rlike(INTEGER_PATTERN), ~text.rlike(ZERO_PATTERN)))


def parse_created_at(text: Column) -> Column:
    """UTC post time from ``yyyy-MM-dd HH:mm:ss+0000``; other offsets, no
    offset, other layouts and impossible dates give NULL."""
    return F.when(text.rlike(CREATED_AT_PATTERN),
                  F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def fold_tag(tag: Column) -> Column:
    """Comparison key of a tag: each letter lowered by itself, trailing spaces
    removed. Leading spaces and inner text are significant."""
    # Lowering looks at the letters around a sigma and splits a dotted I.
    return F.rtrim(F.lower(F.translate(tag, "Σİ", "σi")))


def ts_literal(value: _dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal that does not depend on any time zone."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def seconds(time: Column) -> Column:
    """Seconds of a ``timestamp_ntz`` since 1970, exact to the microsecond and
    free of any time zone's jumps."""
    minutes = F.datediff(time, F.lit("1970-01-01")).cast("long") * 1440 + F.hour(time) * 60 + F.minute(time)
    return minutes * 60 + F.extract(F.lit("SECOND"), time)


def whole_hour(time: Column) -> Column:
    """A ``timestamp_ntz`` cut to the full hour."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_interval(hours=F.hour(time))


def stamp_time(df, name: str, now: _dt.datetime | str):
    """Add one audit time column, fixed for the whole run."""
    return df.withColumn(name, ts_literal(now))


def cursor_max_id(cursor: Column) -> Column:
    """Newest id of a search cursor ``<tag>-<oldest>-<newest>[-...]``: the
    third dash-separated field as an exact id, NULL when missing or not
    digits."""
    return to_id(F.get(F.split(cursor, "-"), 2))


def day_query(term: Column, since: Column, until: Column) -> Column:
    """Search text of one day window: ``<term> since:<d-1> until:<d>``."""
    return F.concat(term, F.lit(" since:"), F.date_format(since, "yyyy-MM-dd"),
                    F.lit(" until:"), F.date_format(until, "yyyy-MM-dd"))
