"""Shared column expressions that define errors, paths and page views on a parsed log."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, substring_index, when

from tallyworks.functions.clock import MINUTE

# A session ends when its host is inactive for longer than this.
VISIT_TIMEOUT = 30 * MINUTE


def status_in_class(status_class: int) -> Column:
    """Check whether the status code is in ``status_class``, e.g. 4 for client errors or 5 for server errors."""
    return col("status").between(100 * status_class, 100 * status_class + 99)


def is_error() -> Column:
    """Check whether the response was a client or server error."""
    return col("status").between(400, 599)


def is_not_found() -> Column:
    """Check whether the response had status 404."""
    return col("status") == 404


def request_path() -> Column:
    """Return the resource without its query string."""
    return substring_index("resource", "?", 1)


def file_extension() -> Column:
    """Return the lowercase extension after the file name's last dot, or an empty string if it has no dot."""
    file_name = substring_index(request_path(), "/", -1)
    return when(
        file_name.contains("."), lower(substring_index(file_name, ".", -1))
    ).otherwise("")


def is_page() -> Column:
    """Check whether the request was for a directory or an HTML file."""
    path = request_path()
    return path.endswith("/") | path.endswith(".html") | path.endswith(".htm")


def is_page_view() -> Column:
    """Check whether the request was a GET for a page served by the server (200) or the browser cache (304)."""
    return is_page() & (col("method") == "GET") & col("status").isin(200, 304)
