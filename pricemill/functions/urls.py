"""Extract file names from image URLs. Many are malformed, so they are split rather than parsed."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring_index

from pricemill.functions.text import before_first

_SCHEME_AND_HOST = r"\A[A-Za-z][A-Za-z0-9+.-]*://[^/]*"


def download_filename(url: Column) -> Column:
    """Return the file name the fetcher uses: everything after the last slash, query included."""
    return substring_index(url, "/", -1)


def path_basename(url: Column) -> Column:
    """Return the last segment of a URL's path, without parameters, query or fragment."""
    base_url = before_first(before_first(url, "?"), "#")
    path = regexp_replace(base_url, _SCHEME_AND_HOST, "")
    return before_first(substring_index(path, "/", -1), ";")
