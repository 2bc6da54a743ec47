"""Parse HTML into text blocks and their enclosing elements, dropping or flagging boilerplate."""

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption address summary".split()
)
GROUP_TAGS = frozenset(
    "ul ol dl blockquote figure hgroup table thead tbody tfoot tr".split()
)
CONTAINER_TAGS = frozenset(
    "html body main article section div center td th details fieldset form header footer nav"
    " aside menu dialog".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | GROUP_TAGS | CONTAINER_TAGS
NON_CONTENT_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video select textarea"
    " button label nav aside footer menu dialog".split()
)
# Maps a start tag to the open tags it implicitly closes and the tags that bound the search.
IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}

# Keywords in a class, id or role attribute that indicate boilerplate or article content.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb"
    " breadcrumbs comment comments commentlist complementary consent contentinfo cookie cookies"
    " dialog discussion foot footer gdpr header login masthead menu menubar modal nav navbar"
    " navigation newsletter notice pager pagination popup promo recommended related replies reply"
    " respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar"
    " topbar widget".split()
)
ARTICLE_KEYWORDS = frozenset("article blog content entry main post story".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-sidebar or tag-social do not identify the element's role.
_MODIFIER_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
_COMMENT_SECTION_PATTERN = re.compile(
    r"(?i)(?:\w+ )?(?:comments?|replies|responses|kommentare|commentaires|comentarios)[ :(\d)]*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element(NamedTuple):
    """A node in the element tree, indexed in document order so parents precede children."""

    tag: str
    parent: int
    classes: str = ""
    is_furniture: bool = False
    is_article: bool = False


class Block(NamedTuple):
    """The text between two block boundaries, with the index of its enclosing element."""

    element: int
    text: str
    link_chars: int


def _tokenize_attributes(attributes: dict[str, str]) -> set[str]:
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split()
    non_modifiers = (name for name in names if not _MODIFIER_PATTERN.search(name))
    return {
        token.lower()
        for name in non_modifiers
        for token in _NAME_TOKEN_PATTERN.findall(name)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return has_hidden_attr or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


class _TreeBuilder(HTMLParser):
    """Non-recursive parser that handles any nesting depth and missing or unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("root", -1)]
        self.blocks: list[Block] = []
        self._open: list[str] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._holders = [0]
        self._muted_at: int | None = None
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and self._muted_at is None:
                self.end_block()
            return
        if tag in BLOCK_TAGS:
            self._end_implied({"p"}, NON_CONTENT_TAGS)
        if tag in IMPLIED_END_TAGS:
            self._end_implied(*IMPLIED_END_TAGS[tag])
        if self._muted_at is None:
            self._enter(tag, dict(attrs))
        self._depths[tag].append(len(self._open))
        self._open.append(tag)

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        tokens = (
            _tokenize_attributes(attributes)
            if attributes and tag not in ("html", "body")
            else set()
        )
        in_article = (
            self._depths["article"] or self.elements[self._holders[-1]].is_article
        )
        if tag == "header":
            tokens.add(tag)
        if in_article or tokens & ARTICLE_KEYWORDS:
            tokens.discard("header")
        is_boilerplate = tag == "form" or bool(tokens & BOILERPLATE_KEYWORDS)
        if (
            tag in NON_CONTENT_TAGS
            or _is_hidden(attributes)
            or is_boilerplate
            and tag not in BLOCK_TAGS
        ):
            if tag in BLOCK_TAGS:
                self.end_block()
            self._muted_at = len(self._open)
        elif tag in BLOCK_TAGS:
            self.end_block()
            is_article = not is_boilerplate and (
                tag in ("article", "main") or bool(tokens & ARTICLE_KEYWORDS)
            )
            classes = attributes.get("class") or ""
            self.elements.append(
                Element(tag, self._holders[-1], classes, is_boilerplate, is_article)
            )
            self._holders.append(len(self.elements) - 1)

    def _innermost(self, tags: set[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or -1 if none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=-1
        )

    def _end_implied(self, tags_to_close: set[str], boundary_tags: set[str]) -> None:
        depth = self._innermost(tags_to_close)
        if depth >= 0 and depth > self._innermost(boundary_tags):
            self.handle_endtag(self._open[depth])

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop()
            self._depths[closed_tag].pop()
            if self._muted_at is None and closed_tag in BLOCK_TAGS:
                self.end_block()
                self._holders.pop()
            elif self._muted_at == len(self._open):
                self._muted_at = None

    def handle_data(self, data: str) -> None:
        if self._muted_at is None:
            self._pieces.append(data)
            if self._depths["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; the standard parser raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush any buffered text as a new block."""
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._notice_discussion(text)
                self.blocks.append(Block(self._holders[-1], text, self._link_chars))
            self._pieces, self._link_chars = [], 0

    def _notice_discussion(self, text: str) -> None:
        """Flag any container that starts with a heading such as "3 comments" as boilerplate."""
        element = self.elements[self._holders[-1]]
        starts_container = self.blocks and self.blocks[-1].element < element.parent
        if (
            element.tag in HEADING_TAGS
            and starts_container
            and _COMMENT_SECTION_PATTERN.fullmatch(text)
        ):
            self.elements[element.parent] = self.elements[element.parent]._replace(
                is_furniture=True
            )


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return block elements (under a synthetic root) and visible text blocks in document order."""
    builder = _TreeBuilder()
    # Replace oversized character references: they are invalid and can exceed int()'s digit limit.
    builder.feed(re.sub(r"&#[0-9]{100,}", "&#xFFFD", html))
    builder.close()
    builder.end_block()
    return builder.elements, builder.blocks
