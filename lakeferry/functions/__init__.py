"""Column expressions used by the operators.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from lakeferry.functions.text import WHITESPACE, clean_text
from lakeferry.functions.urls import normalize_href, page_origin, url_host
from lakeferry.functions.paths import is_safe_name, object_key, staging_path
from lakeferry.functions.time import registration_time, utc_date

__all__ = [
    "WHITESPACE",
    "clean_text",
    "normalize_href",
    "page_origin",
    "url_host",
    "is_safe_name",
    "object_key",
    "staging_path",
    "registration_time",
    "utc_date",
]
