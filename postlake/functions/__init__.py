"""Column expressions: JSON access and strict value conversions."""

from postlake.functions.convert import (
    cursor_max_id,
    day_query,
    flag_ok,
    fold_tag,
    parse_created_at,
    stamp_time,
    to_count,
    to_flag,
    to_id,
    ts_literal,
)
from postlake.functions.json import json_fragment, json_scalar, parse_payload

__all__ = [
    "cursor_max_id", "day_query", "flag_ok", "fold_tag", "parse_created_at",
    "stamp_time", "to_count", "to_flag", "to_id", "ts_literal",
    "json_fragment", "json_scalar", "parse_payload",
]
