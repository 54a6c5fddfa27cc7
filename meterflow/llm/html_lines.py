"""Parse HTML into one line of text per block in linear time, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# A line's zone, inferred from markup alone: unclassified, inside <main>, inside an article, or boilerplate.
UNMARKED, MAIN, ARTICLE, FURNITURE = range(4)

_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_ELEMENTS = frozenset("dd dt li option td th tr".split())
_BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form menu nav select".split()
)
_NON_TEXT_ELEMENTS = frozenset("audio canvas object svg template video".split())
# Keywords that indicate boilerplate in a class, id or role attribute.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog discussion footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply respond share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
# Names such as 'has-sidebar' or 'tag-social' describe the layout or the topic, not the element.
_QUALIFIED_NAME = re.compile(r"(?:^|[-_])(?:and|category|has|no|tag|with|without)[-_]")

# Every alternative can also terminate at end of input, so unclosed markup is never rescanned.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|>?(.*?)(?:</\1[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile("&#[0-9]{64,};?")


@dataclass
class ParsedPage:
    """A page's visible ``lines`` in document order, their ``zones``, its ``title`` and the URLs of its ``links``."""

    lines: list[str] = field(default_factory=list)
    zones: bytearray = field(default_factory=bytearray)
    title: str | None = None
    links: list[str] = field(default_factory=list)


def parse_page(html: str) -> ParsedPage:
    """Parse an HTML page, decoding entities, collapsing whitespace within blocks and dropping blank lines."""
    parser, parts = _PageParser(), _MARKUP.split(html)
    parser.add_text(parts[0])
    for i in range(1, len(parts), 6):
        raw_element, raw_text, closing_slash, element, attributes, text = parts[
            i : i + 6
        ]
        if closing_slash:
            parser.close(element.lower())
        elif element:
            parser.open(element.lower(), attributes)
        elif raw_text and parser.page.title is None and raw_element.lower() == "title":
            parser.page.title = " ".join(_decode_entities(raw_text).split())
        if text:
            parser.add_text(text)
    parser.end_line()
    return parser.page


class _PageParser:
    """Tracks open elements and buffers text until the next block boundary."""

    def __init__(self):
        self.page = ParsedPage()
        # One (element, zone) pair per open element. The zone is None for hidden content.
        self._stack = [("", UNMARKED)]
        self._open = Counter()
        self._pieces = []
        self._zone = UNMARKED
        self._in_link = False
        self._only_links = True

    def open(self, element: str, attribute_text: str) -> None:
        attributes = _parse_attributes(attribute_text) if attribute_text else {}
        is_block = element in _BLOCK_ELEMENTS
        if is_block:
            self.end_line()
        elif element == "a" and "href" in attributes:
            self.page.links.append(_decode_entities(attributes["href"]))
            self._in_link = True
        if element in _VOID_ELEMENTS or (not is_block and attribute_text.endswith("/")):
            return

        current_element = self._stack[-1][0]
        if is_block and (
            current_element == "p"
            or (current_element == element and element in _IMPLICITLY_CLOSED_ELEMENTS)
        ):
            self.close(current_element)
        parent_zone = self._stack[-1][1]
        zone = _zone(element, attributes, parent_zone)
        # Inline elements are often unclosed, so track them only if they change the zone or the same tag is open.
        if is_block or zone != parent_zone or self._open.get(element):
            self._stack.append((element, zone))
            self._open[element] += 1

    def close(self, element: str) -> None:
        if element in _BLOCK_ELEMENTS:
            self.end_line()
        if element in _BLOCK_ELEMENTS or element == "a":
            self._in_link = False
        closed_element = None
        while closed_element != element and self._open.get(element):
            closed_element, _ = self._stack.pop()
            self._open[closed_element] -= 1

    def add_text(self, text: str) -> None:
        """Append visible text to the current line, skipping inline boilerplate such as buttons."""
        zone = self._stack[-1][1]
        if zone is None or (zone == FURNITURE != self._zone and self._pieces):
            return
        if not text.isspace():
            if self._zone == FURNITURE != zone:
                self.end_line()
            self._zone, self._only_links = zone, self._only_links and self._in_link
        elif not self._pieces:
            return
        self._pieces.append(_decode_entities(text))

    def end_line(self) -> None:
        """Flush the buffered line. Unmarked lines containing only links are treated as navigation boilerplate."""
        if not self._pieces:
            return
        if line := " ".join("".join(self._pieces).split()):
            self.page.lines.append(line)
            self.page.zones.append(
                FURNITURE if self._only_links and self._zone == UNMARKED else self._zone
            )
        self._pieces, self._only_links = [], True


def _zone(
    element: str, attributes: dict[str, str], parent_zone: int | None
) -> int | None:
    if element in ("html", "body"):
        return parent_zone
    if parent_zone is None or element in _NON_TEXT_ELEMENTS or "hidden" in attributes:
        return None
    if "style" in attributes and _HIDING_STYLE.search(attributes["style"]):
        return None
    if element == "main" or attributes.get("role") == "main":
        return ARTICLE if element == "article" or parent_zone == ARTICLE else MAIN

    name_tokens = _extract_name_tokens(attributes) if attributes else ()
    if (
        parent_zone == FURNITURE
        or element in _BOILERPLATE_ELEMENTS
        or not _BOILERPLATE_KEYWORDS.isdisjoint(name_tokens)
    ):
        return FURNITURE
    if element == "article" or attributes.get("role") == "article":
        return ARTICLE
    # A header inside an article contains the headline, so it is not boilerplate.
    return (
        FURNITURE
        if parent_zone == UNMARKED and (element == "header" or "header" in name_tokens)
        else parent_zone
    )


def _extract_name_tokens(attributes: dict[str, str]) -> list[str]:
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    return [
        token.lower()
        for name in names
        if not _QUALIFIED_NAME.search(name)
        for token in _NAME_WORD.findall(name)
    ]


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(text)
    }


def _decode_entities(text: str) -> str:
    # Replace overlong numeric references first, since they can exceed Python's digit limit for int conversion.
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
