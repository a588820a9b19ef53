"""Parse store page HTML. Matching nested tags requires a stack, so this step runs in a Python UDF."""

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StructType

from launchcast.sources.schemas import PAGE_RECORD

# HTML id and classes that identify a store page's description, user tags and screenshots.
DESCRIPTION_ID = "game_area_description"
TAG_LINK_CLASS = "app_tag"
SCREENSHOT_CLASS = "highlight_screenshot"

_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Unicode whitespace: the characters matched by str.isspace(), excluding the four information separators.
_WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
_CLASS_NAME = re.compile(r"[^\t\n\f\r ]+")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")


def scrape_pages(responses: DataFrame) -> DataFrame:
    """Parse each HTML ``body`` once, returning ``appid``, ``description``, ``user_tags`` and ``n_screenshots``."""
    schema = StructType(PAGE_RECORD.fields[1:])

    @pandas_udf(schema)
    def scrape(bodies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_StorePageParser().read(body or "") for body in bodies],
            columns=schema.names,
        )

    return responses.select("appid", scrape("body").alias("page")).select(
        "appid", "page.*"
    )


class _StorePageParser(HTMLParser):
    """Collects a page's text fragments and tracks the span of fragments inside each target element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._fragments: list[str] = []
        self._text_node: list[str] = []
        self._open: list[tuple[str, list]] = []
        self._open_by_name: Counter[str] = Counter()
        self._description: list | None = None
        self._tag_links: list[list] = []
        self._screenshots = 0

    def read(self, html: str) -> tuple[str | None, list[str], int]:
        """Parse one page and return its description, tags and screenshot count."""
        self.feed(html)
        # If the page is truncated inside a tag or comment, drop the incomplete markup; close() would emit it as text.
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        self._end_text_node()
        description = self._description and " ".join(
            self._fragments[slice(*self._description)]
        )
        return (
            description,
            ["".join(self._fragments[slice(*span)]) for span in self._tag_links],
            self._screenshots,
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_text_node()
        attributes = dict(reversed(attrs))
        classes = _CLASS_NAME.findall(attributes.get("class") or "")
        span = [
            len(self._fragments),
            len(self._fragments) if tag in _VOID_ELEMENTS else None,
        ]
        self._screenshots += SCREENSHOT_CLASS in classes
        if tag == "a" and TAG_LINK_CLASS in classes:
            self._tag_links.append(span)
        if self._description is None and attributes.get("id") == DESCRIPTION_ID:
            self._description = span
        if tag not in _VOID_ELEMENTS:
            self._open.append((tag, span))
            self._open_by_name[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._end_text_node()
        closed_tag = None
        while self._open_by_name[tag] and closed_tag != tag:
            closed_tag, span = self._open.pop()
            self._open_by_name[closed_tag] -= 1
            span[1] = len(self._fragments)

    def handle_data(self, data: str) -> None:
        if self.cdata_elem not in ("script", "style"):
            self._text_node.append(data)

    def handle_comment(self, data: str) -> None:
        self._end_text_node()

    handle_decl = handle_pi = unknown_decl = handle_comment

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # The base class raises on an unknown '<![...' section. Treat it as a comment, as browsers do.
        return self.parse_bogus_comment(i, report)

    def _end_text_node(self) -> None:
        if fragment := "".join(self._text_node).strip(_WHITE_SPACE):
            self._fragments.append(fragment)
        self._text_node.clear()
