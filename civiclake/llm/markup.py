"""Parse an HTML page into text blocks inside nested containers, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from operator import sub
from typing import NamedTuple

# Elements whose content is neither parsed as markup nor rendered as text.
RAW_TEXT = "script|style|title|textarea|noscript|iframe|noembed|noframes"

ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
MARKUP = re.compile(
    rf"""<(?:(?P<raw>{RAW_TEXT})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
        |(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})>?
        |!--(?:-?>|.*?(?:--!?>|\Z))
        |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Containers can hold an article, other block elements only start a new text block, and void elements have no content.
CONTAINERS = frozenset("article body center div main section table td".split())
BLOCKS = CONTAINERS | frozenset(
    "address aside blockquote caption dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hgroup hr li menu nav ol p pre summary tbody tfoot th thead tr ul".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# The root container represents these elements, so their tags are ignored wherever they appear.
PAGE_ELEMENTS = frozenset("html head body".split())

# The open elements that each start tag implicitly closes, in addition to an open paragraph.
TERMS, CELLS = {"dd", "dt"}, {"td", "th"}
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": TERMS,
    "dt": TERMS,
    "td": CELLS,
    "th": CELLS,
    "tr": {*CELLS, "tr"},
}

# Elements, roles, and class or id keywords that identify boilerplate.
BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright discussion disqus foot footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply respond share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)

# Boilerplate elements that contain an article only if they wrap the whole page or were left unclosed.
CLOSED_BY_ARTICLE = frozenset(["form", "header"])

# A class such as "has-sidebar" or "tag-social" describes the page's layout or topic, not the element.
DESCRIPTIVE_WORDS = frozenset(
    "category enabled free has no open tag with without".split()
)

# A sidebar keyword combined with a layout keyword, as in "content-sidebar-wrap", may name a wrapper around the article.
LAYOUT_WORDS = frozenset("content layout page site template".split())
SIDEBAR_WORDS = frozenset(["side", "sidebar"])

# Keywords in a class, id, role or microdata property that identify an article.
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())

# Outside an ``article`` element, a list or container is a menu if it has at least this many links and little other text.
MENU_ELEMENTS = frozenset("div ol table td ul".split())
MIN_MENU_LINKS = 3
MAX_MENU_TEXT_RATIO = 0.25


@dataclass(frozen=True, slots=True)
class ElementTraits:
    """Properties of an element derived from its tag and attributes.

    ``steps`` holds its tag and classes as two path segments: one exact, and one generalised by
    stripping numbers, which often differ between pages that share a template.
    """

    steps: tuple[str, str]
    is_boilerplate: bool = False
    is_article_like: bool = False
    may_wrap_page: bool = False


@dataclass(slots=True, eq=False)
class Container:
    """An element spanning the page's blocks ``first .. end - 1``. ``parent`` is the enclosing container."""

    tag: str
    kind: ElementTraits
    parent: "Container | None"
    first: int
    is_in_article: bool = False
    end: int = 0
    own_chars: int = 0


@dataclass(slots=True)
class ParsedPage:
    """A page's non-boilerplate text blocks, with whitespace preserved, and its containers in pre-order."""

    blocks: list[str] = field(default_factory=list)
    containers: list[Container] = field(default_factory=list)

    def text(self, container: Container) -> str:
        """Return the container's text with whitespace collapsed."""
        return " ".join(" ".join(self.blocks[container.first : container.end]).split())


def parse_page(html: str) -> ParsedPage:
    """Parse a page into text blocks and containers in a single pass.

    A container's ``own_chars`` excludes text in nested containers. Link text counts only inside an ``article`` element.
    If no text is counted, the page is parsed again to look for an article inside a page-wide form or layout wrapper.
    """
    page = _PageParser().read(html)
    has_text = any(container.own_chars for container in page.containers)
    return page if has_text else _PageParser(enters_wrappers=True).read(html)


@lru_cache(maxsize=4096)
def classify(tag: str, attributes: str) -> ElementTraits:
    """Classify an element by its tag and attributes."""
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in reversed(ATTRIBUTE.findall(attributes))
    }
    class_attr = attr_values.get("class", "")
    class_words = _extract_label_words(class_attr)
    role = attr_values.get("role", "").lower()
    words = {
        word
        for label in (*class_words, *_extract_label_words(attr_values.get("id", "")))
        for word in label
    }
    style = attr_values.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attr_values
        or "display:none" in style
        or "visibility:hidden" in style
    )
    has_boilerplate_label = (
        not words.isdisjoint(BOILERPLATE_WORDS) and tag != "main" and role != "main"
    )
    is_layout = words & BOILERPLATE_WORDS <= SIDEBAR_WORDS and not words.isdisjoint(
        LAYOUT_WORDS
    )
    is_wrapper_candidate = (
        (tag in CONTAINERS and is_layout) if has_boilerplate_label else tag == "form"
    )
    hints = words.union([role], *_extract_label_words(attr_values.get("itemprop", "")))
    return ElementTraits(
        steps=tuple(
            ".".join([tag, *sorted(set(names))])
            for names in (class_attr.split(), map("-".join, class_words))
        ),
        is_boilerplate=tag in BOILERPLATE_ELEMENTS
        or role in BOILERPLATE_ROLES
        or is_hidden
        or has_boilerplate_label,
        is_article_like=tag in ARTICLE_WORDS or not hints.isdisjoint(ARTICLE_WORDS),
        may_wrap_page=is_wrapper_candidate
        and role not in BOILERPLATE_ROLES
        and not is_hidden,
    )


def _extract_label_words(labels: str) -> list[list[str]]:
    """Split each label, such as ``mainMenu-2``, into lower-cased words, skipping labels with ``DESCRIPTIVE_WORDS``."""
    label_words = (
        [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", label)]
        for label in labels.split()
    )
    return [
        words for words in label_words if words and DESCRIPTIVE_WORDS.isdisjoint(words)
    ]


class _Element(NamedTuple):
    """An open element, with the index of its first block and a snapshot of the link and text counters at its start."""

    tag: str
    first: int
    tally: tuple[int, int, int]


class _PageParser:
    """A single-pass parser that tracks the stack of open elements and the text of the current block.

    With ``enters_wrappers``, only text inside article-like containers is kept.
    """

    def __init__(self, enters_wrappers: bool = False):
        self.enters_wrappers = enters_wrappers
        self.container = Container("body", ElementTraits(("body", "body")), None, 0)
        self.page = ParsedPage(containers=[self.container])
        self.open: list[_Element] = []
        self.open_blocks = [""]
        self.n_open: Counter[str] = Counter()
        # Nesting depth within the outermost open boilerplate element.
        self.n_boilerplate = 0
        self.n_links = self.linked_chars = self.plain_chars = 0
        self.pieces: list[str] = []

    def read(self, html: str) -> ParsedPage:
        position = 0
        for match in MARKUP.finditer(html):
            if match.start() > position:
                self.add_text(html[position : match.start()])
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if tag and (tag := tag.lower()) not in PAGE_ELEMENTS:
                if self.pieces and (tag in BLOCKS or tag == "br"):
                    self.end_block()
                if closing:
                    self.close(tag)
                elif tag not in VOID and not (
                    tag == "svg" and attributes.endswith("/")
                ):
                    self.start(tag, attributes)
        self.add_text(html[position:])
        self.end_block()
        while self.open:
            self.pop()
        self.container.end = len(self.page.blocks)
        return self.page

    def outer_boilerplate(self) -> str | None:
        return self.open[-self.n_boilerplate].tag if self.n_boilerplate else None

    def is_in_headline(self) -> bool:
        return (
            self.n_open["h1"] > 0
            and self.container.tag == "article"
            and self.outer_boilerplate() == "header"
        )

    def is_seeking_article(self) -> bool:
        return self.enters_wrappers and not self.container.is_in_article

    def add_text(self, text: str) -> None:
        if (
            self.n_boilerplate and not self.is_in_headline()
        ) or self.is_seeking_article():
            return
        self.pieces.append(unescape(text))
        n_chars = len(text.strip())
        if self.n_open["a"] and not self.n_open["article"]:
            self.linked_chars += n_chars
        else:
            self.plain_chars += n_chars
            self.container.own_chars += n_chars

    def end_block(self) -> None:
        self.page.blocks.append("".join(self.pieces))
        self.pieces.clear()

    def start(self, tag: str, attributes: str) -> None:
        while tag in BLOCKS and (
            self.open_blocks[-1] == "p"
            or self.open_blocks[-1] in IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            self.close(self.open_blocks[-1])
        if tag == "main" or (
            tag == "article" and self.outer_boilerplate() in CLOSED_BY_ARTICLE
        ):
            while self.n_boilerplate:
                self.pop()
        # In a code block, a class such as "comment" is only used for syntax highlighting.
        ignore_attributes = (
            self.n_boilerplate or self.n_open["pre"] or self.n_open["code"]
        )
        traits = classify(tag, "" if ignore_attributes else attributes)
        is_boilerplate = traits.is_boilerplate and not (
            traits.may_wrap_page and self.is_seeking_article()
        )
        # Treat a nested article as a reader comment.
        if (
            self.n_boilerplate
            or is_boilerplate
            or (tag == "article" and self.n_open[tag])
        ):
            self.n_boilerplate += 1
        elif tag in CONTAINERS:
            is_in_article = self.container.is_in_article or (
                traits.is_article_like and not traits.is_boilerplate
            )
            self.container = Container(
                tag, traits, self.container, len(self.page.blocks), is_in_article
            )
            self.page.containers.append(self.container)
        elif tag == "a":
            self.n_links += 1
        self.open.append(
            _Element(
                tag,
                len(self.page.blocks),
                (self.n_links, self.linked_chars, self.plain_chars),
            )
        )
        self.n_open[tag] += 1
        if tag in BLOCKS:
            self.open_blocks.append(tag)

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its descendants. An inline tag never closes a block."""
        is_inline = tag not in BLOCKS and tag not in BOILERPLATE_ELEMENTS
        while self.n_open[tag] and not (is_inline and self.open[-1].tag in BLOCKS):
            if self.pop() == tag:
                return

    def pop(self) -> str:
        element = self.open.pop()
        self.n_open[element.tag] -= 1
        if element.tag in BLOCKS:
            self.open_blocks.pop()
        if self.n_boilerplate:
            self.n_boilerplate -= 1
            return element.tag
        if element.tag in CONTAINERS:
            self.container.end, self.container = (
                len(self.page.blocks),
                self.container.parent,
            )
        if element.tag in MENU_ELEMENTS:
            self.drop_if_menu(element)
        return element.tag

    def drop_if_menu(self, element: _Element) -> None:
        n_links, linked_chars, plain_chars = map(
            sub, (self.n_links, self.linked_chars, self.plain_chars), element.tally
        )
        if (
            n_links >= MIN_MENU_LINKS
            and plain_chars < MAX_MENU_TEXT_RATIO * linked_chars
        ):
            self.page.blocks[element.first :] = [""] * (
                len(self.page.blocks) - element.first
            )
            self.n_links, self.linked_chars, self.plain_chars = element.tally
