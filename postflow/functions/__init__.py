"""Column functions for post records: counts, text rules, JSON reading and UTC time."""

from postflow.functions.counts import legacy_count, lenient_int, parse_count, scaled_count
from postflow.functions.messages import (
    encode_json,
    json_int,
    json_int_or_digits,
    json_kind,
    json_present,
    json_string,
    json_text,
    parse_message,
    parse_object,
    read_issue,
    strip_bom,
    value_text,
)
from postflow.functions.text import (
    contains_word,
    normalize_text,
    null_placeholder,
    null_placeholders,
    save_folder,
    split_tags,
    strip_marker,
    tag_set,
    trim_space,
    url_host,
)
from postflow.functions.time import (
    iso_weekday,
    utc_date,
    utc_hour,
    utc_month_label,
    utc_month_start,
    utc_unix_day,
    utc_year,
)

__all__ = [name for name in dir() if not name.startswith("_")]
