"""Extract lines of text from an HTML page, each with flags derived from its enclosing markup."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape

# Bit flags that a line inherits from its enclosing elements. SKIPPED text, such as a menu or a script, yields no line.
SKIPPED, IN_MAIN, IN_ARTICLE, IN_CONTENT, PROSE, IN_HEADER, HEADING, LINK = (
    1 << bit for bit in range(8)
)

# HTML elements grouped by role.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr noscript picture q "
    "ruby s samp script select small source span strike strong style sub sup svg template time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())

# Words in a class, id or ARIA role that indicate boilerplate, and modifiers that cancel the match, as in "has-sidebar".
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies search share sidebar social sponsor sponsored subscribe".split()
)
MODIFIER_WORDS = frozenset(
    "category closed enabled has layout no open tag with without".split()
)
# A class or id made of only these words, such as "entry-content", suggests article content.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Matches a comment, a tag (closing slash, name, attributes) or a declaration, even if truncated at the end of the page.
MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?|[!?/][^>]*+>?)""",
    re.S,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
HINT_ATTRIBUTE_PATTERN = re.compile("class|id|role|style|itemprop", re.I)
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.I) for name in RAW_TEXT_TAGS
}


def _has_boilerplate_name(names: str) -> bool:
    for name in names.split():
        words = set(re.findall("[a-z]+", name))
        if words & BOILERPLATE_WORDS and not words & MODIFIER_WORDS:
            return True
    return False


@lru_cache(maxsize=1024)
def _get_content_flags(outer: int, tag: str, attribute_text: str) -> int:
    """Return the flags for an element's content, given its parent's flags in `outer`."""
    attributes = {
        name: "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    if not hidden and (tag == "main" or attributes.get("role") == "main"):
        # Treat ancestors of the main element as layout, even if they are forms or are named like a sidebar.
        return outer & IN_ARTICLE | IN_MAIN
    if (
        tag in BOILERPLATE_TAGS
        or hidden
        or (tag not in ("html", "body") and _has_boilerplate_name(names))
    ):
        return outer | SKIPPED
    if tag == "header" or "header" in names.split():
        return outer | (IN_HEADER if outer & (IN_MAIN | IN_ARTICLE) else SKIPPED)
    if tag == "article" or attributes.get("itemprop") == "articlebody":
        return outer & ~PROSE | IN_ARTICLE
    if tag != "body" and any(
        CONTENT_WORDS.issuperset(re.split("[-_]+", name)) for name in names.split()
    ):
        outer |= IN_CONTENT
    if tag in HEADING_TAGS:
        return outer & ~IN_HEADER | PROSE | HEADING
    return outer | (PROSE if tag in PROSE_TAGS else LINK if tag == "a" else 0)


def is_definite_main_text(flags: int) -> bool:
    """Return whether the markup explicitly identifies a line as main text."""
    return bool(flags & PROSE and flags & (IN_ARTICLE | IN_MAIN | IN_CONTENT))


class _PageState:
    """Parser state for one page: the stack of open elements and the lines extracted so far."""

    def __init__(self):
        self.lines: list[tuple[str, int]] = []
        self._open: list[tuple[str, int]] = [("", 0)]
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._unlinked: list[str] = []

    def add_text(self, text: str) -> None:
        if text and not self._open[-1][1] & (SKIPPED | IN_HEADER):
            self._pieces.append(
                unescape(OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            if not self._open[-1][1] & LINK:
                self._unlinked.append(self._pieces[-1])

    def end_line(self) -> None:
        """Flush the current line. Drop link-only lines as navigation, unless they are headings or article prose."""
        if self._pieces:
            line = " ".join("".join(self._pieces).split())
            flags = self._open[-1][1]
            only_links = len(self._unlinked) < len(self._pieces) and not any(
                map(str.isalnum, "".join(self._unlinked))
            )
            if line and (
                not only_links or flags & HEADING or is_definite_main_text(flags)
            ):
                self.lines.append((line, flags))
            self._pieces, self._unlinked = [], []

    def open(self, tag: str, attributes: str) -> None:
        innermost = self._open[-1][0]
        if (innermost == "p" and tag not in INLINE_TAGS) or (
            innermost == tag and tag in CLOSED_BY_SIBLING
        ):
            self.close(innermost)
        hint_attributes = (
            attributes if HINT_ATTRIBUTE_PATTERN.search(attributes) else ""
        )
        self._open.append(
            (tag, _get_content_flags(self._open[-1][1], tag, hint_attributes))
        )
        self._depths[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost matching element and its unclosed descendants. Ignore unmatched closing tags."""
        closed_tag = None
        while self._depths[tag] and closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._depths[closed_tag] -= 1


def _select_main_content(lines: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """Select the article, or else the main element. Use class or id hints only if they cover most of the text."""
    for section_flag in (IN_ARTICLE, IN_MAIN):
        if section_lines := [line for line in lines if line[1] & section_flag]:
            return section_lines
    content_indices = [i for i, (_, flags) in enumerate(lines) if flags & IN_CONTENT]
    if 2 * sum(len(lines[i][0]) for i in content_indices) <= sum(
        len(line) for line, _ in lines
    ):
        return lines
    return [line for line in lines[: content_indices[0]] if line[1] & HEADING] + [
        lines[i] for i in content_indices
    ]


def extract_text_lines(html: str) -> list[tuple[str, int]]:
    """Return non-empty text blocks and their flags in page order, with entities decoded and whitespace collapsed.

    If the markup identifies an article, only the lines inside it are returned.
    """
    page, position = _PageState(), 0
    while match := MARKUP_PATTERN.search(html, position):
        page.add_text(html[position : match.start()])
        position, (closing, tag, attributes) = match.end(), match.groups()
        if not tag:
            continue
        if (tag := tag.lower()) not in INLINE_TAGS:
            page.end_line()
        if closing:
            page.close(tag)
        elif tag in RAW_TEXT_TAGS:
            position = RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        elif tag not in VOID_TAGS and not attributes.endswith("/"):
            page.open(tag, attributes)
    page.add_text(html[position:])
    page.end_line()
    return _select_main_content(page.lines)
