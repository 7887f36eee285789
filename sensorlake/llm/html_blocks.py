"""Parse an HTML page into text blocks, each with its link density and markup context."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML tags, grouped by their role in text extraction.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
CONTAINER_TAGS = frozenset("article div main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
WRAPPER_TAGS = frozenset("article div form section".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Class or id tokens that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)
# Class or id tokens that often indicate the main content.
CONTENT_NAMES = frozenset("article content entry post story".split())
# Classes with these prefixes describe the layout or topic (e.g. "has-sidebar") and are ignored.
MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Context(NamedTuple):
    """Markup context that a text node inherits from its ancestor elements."""

    unseen: bool = False
    furniture: bool = False
    in_main: bool = False
    in_article: bool = False
    named_content: bool = False
    # Index of the nearest enclosing container element, or 0 for the document root.
    container: int = 0
    # Index of the nearest boilerplate element if it could be a layout wrapper, otherwise 0.
    wrapper: int = 0
    heading: bool = False
    headline: bool = False
    link: bool = False


@dataclass(frozen=True)
class Block:
    """Text between two block boundaries, with whitespace collapsed and HTML entities decoded."""

    text: str
    link_density: float
    context: Context


def extract_text_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, tolerating missing, stray and misnested tags."""
    splitter = _BlockSplitter()
    splitter.feed(html)
    splitter.close()
    splitter.end_block()
    return splitter.blocks


class _BlockSplitter(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [("", Context())]
        self._open_counts = Counter()
        self._numbers = count(1)
        self._pieces: list[tuple[str, Context]] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self._break_line()
        elif tag in BLOCK_TAGS:
            self.end_block()
            if not self._open[-1][1].unseen or self._open[-1][0] == "p":
                self._close("p")
            while self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1][0])
        elif tag == "a":
            self._close("a")
        if tag not in VOID_TAGS:
            attributes = {name: value or "" for name, value in attrs}
            context = _child_context(
                self._open[-1][1], tag, attributes, next(self._numbers)
            )
            self._open.append((tag, context))
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        context = self._open[-1][1]
        if not context.unseen:
            self._pieces.append((data, context))
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...]>` as browsers do, since the base class may raise an error on it."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        fragments, self._pieces, self._after_break = self._pieces, [], False
        text = " ".join("".join(data for data, _ in fragments).split())
        if text:
            link_chars = sum(
                len(" ".join(data.split()))
                for data, context in fragments
                if context.link
            )
            context = next(context for data, context in fragments if data.strip())
            self.blocks.append(Block(text, link_chars / len(text), context))

    def _break_line(self) -> None:
        """Treat a single `<br>` as whitespace and two consecutive ones as a block boundary."""
        if self._after_break:
            self.end_block()
        self.handle_data(" ")
        self._after_break = True

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` element and all of its open descendants."""
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1


def _child_context(
    parent: Context, tag: str, attributes: dict[str, str], element_index: int
) -> Context:
    role = attributes.get("role")
    boilerplate_hints = {tag} & BOILERPLATE_TAGS | {role} & BOILERPLATE_ROLES
    is_hidden = tag in INVISIBLE_TAGS
    name_tokens = set()
    if attributes and tag not in ("html", "body", "main"):
        name_tokens = _class_and_id_tokens(attributes)
        boilerplate_hints |= name_tokens & BOILERPLATE_NAMES
        is_hidden |= "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
    if parent.in_article:
        # A header inside an article contains its title, so it is not boilerplate.
        boilerplate_hints.discard("header")
    wrapper = parent.wrapper
    if boilerplate_hints and (wrapper or not parent.furniture):
        wrapper = (
            element_index
            if tag in WRAPPER_TAGS and role not in BOILERPLATE_ROLES
            else 0
        )
    return Context(
        unseen=parent.unseen
        or is_hidden
        or bool(boilerplate_hints and tag not in BLOCK_TAGS),
        # Ancestors of the main element, even forms, are only layout, so reset the boilerplate flag.
        furniture=(parent.furniture and "main" not in (tag, role))
        or bool(boilerplate_hints),
        in_main=parent.in_main or "main" in (tag, role),
        in_article=parent.in_article or "article" in (tag, role),
        named_content=parent.named_content or bool(name_tokens & CONTENT_NAMES),
        container=element_index if tag in CONTAINER_TAGS else parent.container,
        wrapper=wrapper,
        heading=parent.heading or tag in HEADING_TAGS,
        headline=parent.headline or tag == "h1",
        link=parent.link or (tag == "a" and "href" in attributes),
    )


def _class_and_id_tokens(attributes: dict[str, str]) -> set[str]:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    semantic_names = (name for name in names if not name.startswith(MODIFIER_PREFIXES))
    return {
        token.lower()
        for name in semantic_names
        for token in NAME_TOKEN_PATTERN.findall(name)
    }
