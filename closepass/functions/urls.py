"""URLs built from ids and dates, URL prefixes, and removal of API keys from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closepass.functions._col import ColumnOrName, as_col

# Public lookup page and API page of one asteroid; the id is appended.
LOOKUP_PAGE = "https://ssd.jpl.nasa.gov/tools/sbdb_lookup.html#/?sstr="
API_PAGE = "http://api.nasa.gov/neo/rest/v1/neo/"
API_PAGE_KEY = "?api_key=DEMO_KEY"
# Request templates of the daily feed (one day) and of the impact-risk lookup (one id).
FEED_REQUEST = "https://api.nasa.gov/neo/rest/v1/feed?start_date={day}&end_date={day}"
RISK_REQUEST = "https://ssd-api.jpl.nasa.gov/sentry.api?des="
# Characters kept of each URL kind by the links table: the part before the id.
LOOKUP_PREFIX_CHARS = 55
API_PREFIX_CHARS = 36

# An api_key parameter value runs to the next '&', '"', white space or the end.
_API_KEY_VALUE = r'(api_key=)[^&"\s]*'


def lookup_page_url(id_col: ColumnOrName) -> Column:
    return F.concat(F.lit(LOOKUP_PAGE), as_col(id_col).cast("string"))


def api_link(id_col: ColumnOrName) -> Column:
    return F.concat(F.lit(API_PAGE), as_col(id_col).cast("string"), F.lit(API_PAGE_KEY))


def lookup_page_prefix(url: ColumnOrName) -> Column:
    return F.substring(as_col(url), 1, LOOKUP_PREFIX_CHARS)


def api_link_prefix(url: ColumnOrName) -> Column:
    return F.substring(as_col(url), 1, API_PREFIX_CHARS)


def feed_request_url(day: ColumnOrName) -> Column:
    d = F.date_format(as_col(day), "yyyy-MM-dd")
    head, mid, tail = FEED_REQUEST.partition("{day}")
    return F.concat(F.lit(head), d, F.lit(tail.replace("{day}", "")), d)


def risk_request_url(id_col: ColumnOrName) -> Column:
    return F.concat(F.lit(RISK_REQUEST), as_col(id_col).cast("string"))


def redact_api_keys(text: ColumnOrName) -> Column:
    """Replace every api_key parameter value with 'REDACTED'."""
    return F.regexp_replace(as_col(text), _API_KEY_VALUE, "$1REDACTED")


def count_api_keys(text: ColumnOrName) -> Column:
    return F.regexp_count(as_col(text), F.lit(_API_KEY_VALUE)).cast("int")
