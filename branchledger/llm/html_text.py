"""Extract a web page's visible text, title and links in one pass, tolerating malformed HTML."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Elements that start a new line of text.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary"
    " table td th tr ul".split()
)
# Elements that link to another resource, mapped to the attribute that holds the URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}

# Unclosed markup matches to the end of the page, so the same input is never rescanned.
_TAG_TAIL_PATTERN = r"""((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)(?:>|\Z)"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|template|title)(?=[\s/>]){_TAG_TAIL_PATTERN}(.*?)(?:</\1\s*+>|\Z)"
    rf"|(/?[a-z][^\s/>]*+){_TAG_TAIL_PATTERN}"
    r"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)


class Page(NamedTuple):
    text: str
    title: str | None = None
    links: tuple[dict[str, str], ...] = ()
    metas: tuple[dict[str, str], ...] = ()


def parse_page(html: str) -> Page:
    """Parse HTML into a `Page`.

    The text has one line per block element, with entities decoded and whitespace collapsed.
    """
    lines: list[list[str]] = [[]]
    title, links, metas, position = None, [], [], 0
    for match in _MARKUP_PATTERN.finditer(html):
        lines[-1].append(html[position : match.start()])
        position = match.end()
        hidden_tag, hidden_attributes, content, tag, attributes = match.groups("")
        tag_name = (hidden_tag or tag).lower()
        if tag_name.lstrip("/") in BLOCK_ELEMENTS:
            lines.append([])
        elif tag_name in LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes or hidden_attributes).get(
                LINK_ATTRIBUTES[tag_name]
            ):
                links.append(
                    {
                        "path": f"{tag_name.upper()}@/{LINK_ATTRIBUTES[tag_name]}",
                        "url": url,
                    }
                )
        elif tag_name == "meta":
            metas.append(_parse_attributes(attributes))
        elif tag_name == "title" and title is None:
            title = _normalize_text(content)
    lines[-1].append(html[position:])
    text = "\n".join(filter(None, (_normalize_text("".join(line)) for line in lines)))
    return Page(text, title, tuple(links), tuple(metas))


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value for duplicate names."""
    attributes: dict[str, str] = {}
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(text):
        attributes.setdefault(name.lower(), unescape("".join(value_groups)))
    return attributes


def _normalize_text(text: str) -> str:
    return " ".join(unescape(text).split())
