"""Extract drug names from HTML index pages.

Whether a span contains a drug name depends on its ancestors, which requires a stack-based parser.
The parser runs in Python on Arrow batches of pages.
"""

import sys
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

# Drug names are inside the div with this id, whose parent div has this substring in its class.
CONTAINER_ID = "desktop-all-drugs-container"
PARENT_CLASS = "allDrugs"

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Pickle by value so executors can run the parser without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Element(NamedTuple):
    tag: str
    may_hold_container: bool = False
    in_container: bool = False


class _DrugNameParser(HTMLParser):
    """Collects the text of each span in the container, up to its first child or comment."""

    def __init__(self) -> None:
        super().__init__()
        self.names: list[str] = []
        self._open = [_Element("")]
        self._in_name = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent = self._open[-1]
        self._in_name = tag == "span" and parent.in_container
        if self._in_name:
            self.names.append("")
        if tag == "div":
            attributes = dict(attrs)
            is_container = (
                parent.may_hold_container and attributes.get("id") == CONTAINER_ID
            )
            has_parent_class = PARENT_CLASS in (attributes.get("class") or "")
            self._open.append(
                _Element(tag, has_parent_class, parent.in_container or is_container)
            )
        elif tag not in _VOID_TAGS:
            self._open.append(_Element(tag, in_container=parent.in_container))

    def handle_endtag(self, tag: str) -> None:
        self._in_name = False
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                break

    def handle_comment(self, data: str) -> None:
        self._in_name = False

    def handle_data(self, data: str) -> None:
        if self._in_name:
            self.names[-1] += data


def _parse_drug_names(html: str) -> list[str | None]:
    parser = _DrugNameParser()
    parser.feed(html)
    parser.close()
    return [name or None for name in parser.names]


@pandas_udf(ArrayType(StringType()))
def listed_names(pages: pd.Series) -> pd.Series:
    """Extract each page's untrimmed drug names in document order; null for a span without text."""
    return pages.map(_parse_drug_names, na_action="ignore")
