"""Parse an HTML page into a tree of block elements with text in the leaf nodes."""

import re
from collections import Counter
from html.parser import HTMLParser

# Elements whose content is never rendered as text, void elements (no end tag), and inline
# elements (no line break).
NON_CONTENT_TAGS = set(
    """audio button iframe noscript object script select style svg template textarea title
    video""".split()
)
VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
# Open elements that each start tag implicitly closes. Any block element also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a tag, class, id or role that indicate boilerplate or main content.
BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion disqus foot footer form gdpr header legal login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo promoted recommended related replies
    reply respond responses search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar trending widget""".split()
)
ARTICLE_WORDS = set("article body content entry main post prose story text".split())
UNNAMED, NAMED_ARTICLE, NAMED_FURNITURE, NAMED_BOTH = range(4)
TEXT_NODE = "#text"

_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as `has-sidebar` describe neighboring content, not the element itself.
_MODIFIERS = re.compile(r"\b(?:has|with|without|no)[-_]\S+")
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Page(HTMLParser):
    """A parsed page. Node 0 is the root, and `parents` links every other node to an earlier one.

    Plain inline elements do not create nodes, so a leaf holds a full run of text. Its `texts` entry
    lists the decoded fragments, starting with a space if the leaf follows a block boundary.
    """

    def __init__(self, html: str):
        super().__init__()
        self.parents = [0]
        self.depths = [0]
        self.tags = ["html"]
        self.names = [UNNAMED]
        self.texts: dict[int, list[str]] = {}
        self.linked: Counter[int] = Counter()
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._leaf: int | None = None
        self._gap = ""
        # HTMLParser may reject `<![` and overlong numeric character references, which browsers
        # treat as the start of a comment and a replacement character, respectively.
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("&#0", html.replace("<![", "<! [")))
        # Flush the remaining input as text, unless the page was truncated inside a tag.
        if not self.rawdata.startswith("<"):
            self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body") or tag in VOID:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        attributes = {name: value or "" for name, value in attrs}
        is_block = tag not in INLINE_TAGS and tag not in NON_CONTENT_TAGS
        if is_block:
            while (node := self._open[-1][1]) and self.tags[node] in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(self.tags[node])
        elif tag == "a":
            self.handle_endtag("a")
        node = self._open[-1][1]
        name_flags = _get_name_flags(tag, attributes)
        if (
            tag in NON_CONTENT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        ):
            node = None
        elif node is not None and (is_block or name_flags == NAMED_FURNITURE):
            role = attributes.get("role")
            node = self._add(
                role if role in ("main", "article") and tag == "div" else tag,
                name_flags,
            )
            self._leaf, self._gap = None, " " if is_block else self._gap
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in ("p", "br") and not self._open_tags[tag]:
            self.handle_data(" ")
        while self._open_tags[tag]:
            closed_tag, node = self._open.pop()
            self._open_tags[closed_tag] -= 1
            if node not in (None, self._open[-1][1]):
                self._leaf, self._gap = None, (
                    self._gap if closed_tag in INLINE_TAGS else " "
                )
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is None:
            return
        if self._leaf is None and not data.strip():
            self._gap = " "
            return
        if self._leaf is None:
            self._leaf = self._add(TEXT_NODE, UNNAMED)
            self.texts[self._leaf], self._gap = [self._gap], ""
        self.texts[self._leaf].append(data)
        if self._open_tags["a"]:
            self.linked[self._leaf] += len(data.strip())

    def _add(self, tag: str, name_flags: int) -> int:
        parent = self._open[-1][1]
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.tags.append(tag)
        self.names.append(name_flags)
        return len(self.tags) - 1


def _get_name_flags(tag: str, attributes: dict[str, str]) -> int:
    words = {tag}
    for key in attributes.keys() & {"class", "id", "role", "itemprop"}:
        words.update(
            map(str.lower, _NAME_WORDS.findall(_MODIFIERS.sub("", attributes[key])))
        )
    is_article = bool(words & ARTICLE_WORDS)
    is_boilerplate = bool(words & BOILERPLATE_WORDS)
    return NAMED_ARTICLE * is_article + NAMED_FURNITURE * is_boilerplate
