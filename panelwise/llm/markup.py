"""Extract visible text and metadata from HTML pages, including malformed ones.

The regexes avoid backtracking over the page, so parsing time is linear in the page length.
"""

import re
from dataclasses import dataclass, field
from html import unescape

# Elements that begin or end a line of text.
LINE_BREAK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table td th title tr ul".split()
)
# Elements that link to another resource, mapped to the attribute that holds the URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}

_INVISIBLE = r"!--.*?(?:-->|\Z)|(script|style|template)(?![^\s/>]).*?(?:</\1\s*+>|\Z)|[!?][^>]*+>?"
_TAG = r"""(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
_MARKUP = re.compile(f"<(?:{_INVISIBLE}|{_TAG})", re.IGNORECASE | re.DOTALL | re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


@dataclass
class Page:
    """A parsed page. `text` has one line per block, with whitespace collapsed to single spaces."""

    text: str = ""
    title: str | None = None
    language: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML, dropping scripts, styles and comments (to the end of the page if unclosed)."""
    page = Page()
    leading_text, *parts = _MARKUP.split(html)
    lines = [[unescape(leading_text)]]
    for tag, attributes, text_after in zip(parts[1::4], parts[2::4], parts[3::4]):
        tag = (tag or "").lower()
        text_after = unescape(text_after)
        if tag.lstrip("/") in LINE_BREAK_TAGS:
            lines.append([])
        lines[-1].append(text_after)
        if tag in LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes).get(LINK_ATTRIBUTES[tag]):
                page.links.append(
                    {"path": f"{tag.upper()}@/{LINK_ATTRIBUTES[tag]}", "url": url}
                )
        elif tag == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif tag == "html":
            page.language = _parse_attributes(attributes).get("lang")
        elif tag == "title" and page.title is None:
            page.title = " ".join(text_after.split())
    page.text = "\n".join(
        filter(None, (" ".join("".join(line).split()) for line in lines))
    )
    return page


def _parse_attributes(source: str) -> dict[str, str]:
    """Map each lowercased attribute name to its first value."""
    attributes = {}
    for name, *value_groups in _ATTRIBUTE.findall(source):
        attributes.setdefault(name.lower(), unescape("".join(value_groups)))
    return attributes
