"""Classify HTML elements by page zone and visibility using their tags and attributes."""

import re
from collections.abc import Mapping
from enum import Enum

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that begin and end a block of text.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not readable page text.
HIDDEN_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps a start tag to the open elements it implicitly closes, within the innermost list or table.
IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
CONTAINERS = frozenset("dl menu ol table ul".split())

# Keywords matched against tags, roles, classes and ids, grouped by the page zone they indicate.
_BOILERPLATE = frozenset(
    """ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog footer menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply search share
    sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_HEADERS = frozenset("header masthead".split())
_CONTENT = frozenset("article articlebody content entry main post story".split())
# Classes that describe a page's layout or topics rather than the element, like "has-sidebar".
_MODIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Zone(Enum):
    """The page region an element belongs to, as inferred from the markup."""

    UNMARKED = "unmarked"
    CONTENT = "content"
    # Forms and page headers. Some sites wrap the whole page in them, so they may contain content.
    FRAME = "frame"
    BOILERPLATE = "boilerplate"


def classify_zone(
    tag: str, attributes: Mapping[str, str | None], parent_zone: Zone
) -> Zone:
    """Return an element's zone based on its tag, attributes and ``parent_zone``."""
    if tag in ("html", "body"):
        return parent_zone
    if tag == "main" or attributes.get("role") == "main":
        return Zone.CONTENT
    tokens = {tag}
    for attribute in ("class", "id", "itemprop", "role"):
        if value := attributes.get(attribute):
            tokens.update(
                token.lower() for token in _NAME.findall(_MODIFIER.sub("", value))
            )
    if parent_zone is Zone.BOILERPLATE or tokens & _BOILERPLATE:
        return Zone.BOILERPLATE
    if tag == "form" or (tokens & _HEADERS and parent_zone is not Zone.CONTENT):
        return Zone.FRAME
    if tag == "article" or (tokens & _CONTENT and parent_zone is not Zone.FRAME):
        return Zone.CONTENT
    return parent_zone


def is_hidden(tag: str, attributes: Mapping[str, str | None]) -> bool:
    """Return whether the element renders no visible text in a browser."""
    if tag in HIDDEN_TAGS or "hidden" in attributes:
        return True
    return bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
