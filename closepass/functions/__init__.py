"""Column functions: every cleaning and formatting step of the load as a `Column -> Column`.

All of them are built from Spark's native expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from closepass.functions.cleaning import (
    approach_time,
    is_dangerous,
    observation_date,
    parse_number,
    parse_int,
    parse_flag,
    remove_parentheses,
    summary_time,
)
from closepass.functions.formatting import range_text, size_number_text, tsar_bombs
from closepass.functions.urls import (
    api_link,
    api_link_prefix,
    feed_request_url,
    lookup_page_prefix,
    lookup_page_url,
    redact_api_keys,
    risk_request_url,
)

__all__ = [
    "approach_time",
    "is_dangerous",
    "observation_date",
    "parse_number",
    "parse_int",
    "parse_flag",
    "remove_parentheses",
    "summary_time",
    "range_text",
    "size_number_text",
    "tsar_bombs",
    "api_link",
    "api_link_prefix",
    "feed_request_url",
    "lookup_page_prefix",
    "lookup_page_url",
    "redact_api_keys",
    "risk_request_url",
]
