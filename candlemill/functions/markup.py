"""Text extraction from selected elements of an HTML page.

Tags are matched with a single regex. The standard library's parser is slower, fails on some malformed declarations,
and handles truncated pages differently across Python releases.
"""

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# HTML void elements, which have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_VALUE = r"""(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_ATTRIBUTES = rf"(?:[^>=/]++|/(?!>)|=\s*+{_VALUE})*+"
_ATTRIBUTE = re.compile(rf"([^\s/=]++)(?:\s*+=\s*+({_VALUE}))?", re.ASCII)
_MARKUP = re.compile(
    rf"""
      <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<code>script|style)(?=[\s/>]){_ATTRIBUTES}.*?(?:</(?P=code)(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?P<ending>/?>|\Z)
    | <[!?/][^>]*+>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


def find_element_texts(html: str, tag: str, class_name: str) -> list[str]:
    """Return the inner text of each ``tag`` element with the given class, in document order.

    Comments, scripts and styles are skipped, and entities are decoded. An unclosed element ends with its parent or
    the page, and unmatched end tags are ignored.
    """
    text_chunks: list[str] = []
    start_offsets: list[int] = []
    end_offsets: dict[int | None, int] = {}
    open_elements: list[tuple[str, int | None]] = []
    open_counts: Counter[str] = Counter()
    position = 0
    for token in _MARKUP.finditer(html):
        text_chunks.append(unescape(html[position : token.start()]))
        position = token.end()
        if not token["ending"]:
            continue
        tag_name = token["name"].lower()
        if not token["slash"]:
            is_match = tag_name == tag and class_name in _parse_class_names(
                token["attributes"]
            )
            open_elements.append((tag_name, len(start_offsets) if is_match else None))
            open_counts[tag_name] += 1
            if is_match:
                start_offsets.append(len(text_chunks))
        if open_counts[tag_name] and (
            token["slash"] or token["ending"] == "/>" or tag_name in _VOID_TAGS
        ):
            closed_tag = None
            while closed_tag != tag_name:
                closed_tag, match_idx = open_elements.pop()
                open_counts[closed_tag] -= 1
                end_offsets[match_idx] = len(text_chunks)
    text_chunks.append(unescape(html[position:]))
    return [
        "".join(text_chunks[start : end_offsets.get(match_idx)])
        for match_idx, start in enumerate(start_offsets)
    ]


def _parse_class_names(attributes: str) -> list[str]:
    value = next(
        (
            value
            for name, value in _ATTRIBUTE.findall(attributes)
            if name.lower() == "class"
        ),
        "",
    )
    return unescape(value[1:-1] if value.startswith(("'", '"')) else value).split()


def extract_element_texts(html: Column, tag: str, class_name: str) -> Column:
    """Apply :func:`find_element_texts` as a pandas UDF. Spark's string functions can't handle nesting or entities."""

    @pandas_udf("array<string>")
    def extract_texts(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: find_element_texts(page or "", tag, class_name))

    return extract_texts(html)
