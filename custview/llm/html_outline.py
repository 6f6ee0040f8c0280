"""Parse an HTML page into text blocks and their containers, and score the containers as article candidates.

Only block-level tags are tracked, and an inline ad never extends past its block, so the unclosed inline tags found in
real pages are harmless. The tag scanner is a single regular expression, which is several times faster than the
standard library's parser and never fails on malformed markup.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from custview.session import register_pickle_by_value

# Tags for page layout, text structure, and boilerplate around an article.
BOX_TAGS = frozenset("body main article section div center td".split())
CONTAINER_TAGS = BOX_TAGS | frozenset(
    "table ul ol dl blockquote figure details".split()
)
CONTROL_TAGS = frozenset("button select label svg object".split())
BOILERPLATE_TAGS = CONTROL_TAGS | frozenset(
    "nav header footer aside form menu dialog template".split()
)
# Tags that separate runs of text. Break tags are void elements and have no end tag.
BREAK_TAGS = frozenset("br hr".split())
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre tr th caption figcaption address summary".split()
)
# Inline tags that may contain an ad or hidden text within a block.
INLINE_TAGS = frozenset("a ins small span".split())
# Keywords in a class, id or role that identify ads, boilerplate and article content.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """adv alert alertdialog banner breadcrumb breadcrumbs comment commentlist comments complementary consent
    contentinfo cookie cookies dialog discussion footer gdpr header masthead menu menubar modal nav navbar navigation
    newsletter notice pager pagination popup recommended related replies reply respond search share sharing sidebar
    signup social subscribe toolbar topbar widget
    """.split()
)
ARTICLE_WORDS = frozenset("article content entry main post story text".split())
# Modifier classes such as "has-sidebar" or "tag-social" describe the page, not the element's own role.
MODIFIER_WORDS = frozenset("has with no without tag category".split())

# Text has full weight in its own layout box and decays by this factor for each ancestor box.
ANCESTOR_SCORE_DECAY = 0.6
# A container is a menu if it has multiple links and at most this fraction of its text is outside them.
MENU_PLAIN_TEXT_RATIO = 0.2
# Other containers on the best container's path join the article if their total score reaches this fraction of its score.
PART_SHARE = 0.25
# A container with a headline and this much text is a candidate even inside boilerplate, such as a page-wide form.
CONFIDENT_ARTICLE_CHARS = 200
# Deeper containers are merged into their ancestor at this depth, which bounds the path length.
MAX_PATH_DEPTH = 64

_MARKUP = re.compile(
    r"""<(?:
        (/?)(?!(?:script|style|title|textarea|noscript|iframe)\b)([a-z][^\s/>]*+)
            ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
        | (script|style|title|textarea|noscript|iframe)\b[^>]*+(?:(?<=/)>|.*?(?:</\4\b[^>]*+>?|\Z))
        | !--.*?(?:-->|\Z)
        | [!?/][^>]*+(?:>|\Z)
        | \Z
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Skip name segments with embedded digits: they are auto-generated, so any words in them are coincidental.
_NAME_PART = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]+(?=[0-9]{0,3}(?![A-Za-z0-9]))")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Matches page or item ids, as in "post-17", but not the digit in a name like "c2".
_SERIAL_NUMBER = re.compile(r"(?<=[-_])[0-9]+|[0-9]{4,}")
_MARKING_ATTRIBUTE = re.compile(r"\b(?:class|id|role|style|hidden)\b", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Any other trailing slash is part of an unquoted attribute value.
_SELF_CLOSING = ('"/', "'/", " /")
_TRACKED_TAGS = CONTAINER_TAGS | BOILERPLATE_TAGS | TEXT_TAGS
# Open elements that each start tag implicitly closes. Unlisted tags close only a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "tr": ("p", "td", "th", "tr"),
    **dict.fromkeys(["dt", "dd"], ("p", "dt", "dd")),
    **dict.fromkeys(["td", "th"], ("p", "td", "th")),
    **dict.fromkeys(CONTROL_TAGS, ()),
}

register_pickle_by_value(__name__)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element.

    Attributes:
        path: Tags and classes from the root down, with numbers normalised so pages of the same template share it.
        place: 1-based position among the page's elements with the same path.
        words: Tokens from its tag, class, id and role.
        chrome_depth: Number of enclosing boilerplate elements (menus, ads, comment sections, etc.), including itself.
        first: Index of its first block in the page's block list.
        last: Exclusive end index of its blocks.
        own_chars: Number of non-link characters outside nested layout boxes.
        inner_score: Number of non-link characters in nested layout boxes, discounted by depth.
        plain_chars: Total number of non-link characters.
    """

    tag: str
    path: str = ""
    place: int = 1
    words: frozenset[str] = frozenset()
    chrome_depth: int = 0
    first: int = 0
    last: int | None = None
    own_chars: int = 0
    inner_score: float = 0.0
    plain_chars: int = 0
    link_chars: int = 0
    links: int = 0
    has_headline: bool = False

    @property
    def exact_path(self) -> str:
        """The path with a position index, unique among elements with the same tags and classes."""
        return f"{self.path}[{self.place}]"

    @property
    def boost(self) -> float:
        """The score multiplier for tags and classes that indicate an article."""
        return (
            2.0
            if self.tag in ("article", "main")
            else 1.5 if self.words & ARTICLE_WORDS else 1.0
        )

    @property
    def is_menu(self) -> bool:
        """Whether the element consists mostly of links."""
        return self.links > 1 and self.plain_chars <= MENU_PLAIN_TEXT_RATIO * (
            self.plain_chars + self.link_chars
        )

    @property
    def score(self) -> float:
        """The element's score as an article candidate, or 0 if it is ineligible."""
        score = self.boost * (
            self.own_chars * (2 if self.has_headline else 1) + self.inner_score
        )
        if self.chrome_depth:
            return (
                score / 4
                if self.has_headline and self.plain_chars >= CONFIDENT_ARTICLE_CHARS
                else 0.0
            )
        return score


class Block(NamedTuple):
    """A run of text whose character references have not been decoded yet."""

    text: str
    chrome_depth: int
    is_headline: bool


@dataclass
class Outline:
    """A page's text blocks in document order, its candidate article containers, and its menus."""

    blocks: list[Block]
    containers: list[Element]
    menus: list[Element]

    def paths(self) -> set[str]:
        """Return the path and exact path of every candidate container."""
        return {
            path
            for container in self.containers
            for path in (container.path, container.exact_path)
        }

    def best_path(self) -> str | None:
        """Return the path matching the top-scoring container (the first on a tie) and any other parts of its article."""
        if not self.containers:
            return None
        best = max(self.containers, key=lambda container: container.score)
        same_path_score = sum(
            other.score
            for other in self.containers
            if other.path == best.path and other is not best
        )
        may_have_parts = best.tag == "section" or not best.path.endswith(f"/{best.tag}")
        return (
            best.path
            if not same_path_score
            or (may_have_parts and same_path_score >= PART_SHARE * best.score)
            else best.exact_path
        )

    def text_at(self, path: str | None) -> str:
        """Return the headline and text of the containers at ``path``, excluding nested boilerplate and menus."""
        selected = [
            container
            for container in self.containers
            if path in (container.path, container.exact_path)
        ]
        if not selected:
            return ""
        nested_menus = [
            menu for menu in self.menus if menu.path.startswith(f"{selected[0].path}/")
        ]
        menu_indices = {
            index for menu in nested_menus for index in range(menu.first, menu.last)
        }
        blocks = [
            self.blocks[index]
            for container in selected
            for index in range(container.first, container.last)
            if self.blocks[index].chrome_depth == container.chrome_depth
            and index not in menu_indices
        ]
        preceding_blocks = self.blocks[: selected[0].first][-1:]
        if not any(block.is_headline for block in blocks):
            blocks[:0] = [
                block
                for block in preceding_blocks
                if block.is_headline and not block.chrome_depth
            ]
        return " ".join(
            word for block in blocks for word in html.unescape(block.text).split()
        )


def read_outline(page: str) -> Outline:
    """Parse a full page into an outline. An unterminated tag, comment or script runs to the end of the page."""
    parser, offset = _OutlineParser(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > offset:
            parser.add_text(page[offset : match.start()])
        offset = match.end()
        if match[2]:
            parser.add_tag(match[2].lower(), match[3], is_end=bool(match[1]))
    parser.add_text(page[offset:])
    return parser.finish()


class _OutlineParser:
    def __init__(self) -> None:
        self._open = [Element("")]
        self._open_tags: Counter[str] = Counter()
        self._places: Counter[str] = Counter()
        self._containers = list(self._open)
        self._blocks: list[Block] = []
        self._parts: list[str] = []
        self._in_link = False
        # The inline tag being skipped, and the nesting depth of that tag starting at the skipped element.
        self._skipped_tag, self._skipped_depth = "", 0

    def add_text(self, text: str) -> None:
        if self._skipped_depth:
            return
        self._parts.append(text)
        element = self._open[-1]
        n_chars = len(text.strip())
        if self._in_link:
            element.link_chars += n_chars
        else:
            element.own_chars += n_chars
            element.plain_chars += n_chars

    def add_tag(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag in INLINE_TAGS:
            self._follow_inline(tag, attributes, is_end)
        if tag == "a":
            self._in_link = "href" in attributes.lower() and not self._skipped_depth
            self._open[-1].links += self._in_link
        elif tag in BREAK_TAGS:
            self._parts.append(" ")
        elif tag in _TRACKED_TAGS:
            self._end_block()
            if is_end:
                self._close(tag)
            elif tag != "svg" or not attributes.endswith("/"):
                self._start(tag, attributes)

    def finish(self) -> Outline:
        self._end_block()
        while len(self._open) > 1:
            self._pop()
        self._open[0].last = len(self._blocks)
        menus = [container for container in self._containers if container.is_menu]
        return Outline(
            self._blocks,
            [
                container
                for container in self._containers
                if container.score and not container.is_menu
            ],
            menus,
        )

    def _end_block(self) -> None:
        if (text := "".join(self._parts)).strip():
            self._blocks.append(
                Block(text, self._open[-1].chrome_depth, self._open[-1].tag == "h1")
            )
        self._parts.clear()
        self._skipped_depth = 0

    def _follow_inline(self, tag: str, attributes: str, is_end: bool) -> None:
        if self._skipped_depth:
            self._skipped_depth += (tag == self._skipped_tag) * (-1 if is_end else 1)
        elif (
            not is_end
            and _MARKING_ATTRIBUTE.search(attributes)
            and not attributes.endswith(_SELF_CLOSING)
        ):
            _, words, is_hidden = _parse_element_attributes(tag, attributes)
            if is_hidden or words & ADVERT_WORDS:
                self._skipped_tag, self._skipped_depth = tag, 1

    def _start(self, tag: str, attributes: str) -> None:
        # End tags are optional for paragraphs, list items, cells and rows.
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._pop()
        parent = self._open[-1]
        within_max_depth = len(self._open) <= MAX_PATH_DEPTH
        classes, words, is_hidden = (
            _parse_element_attributes(tag, attributes)
            if attributes
            else ("", frozenset(), False)
        )
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or is_hidden
            or (tag not in ("body", "main") and bool(words & BOILERPLATE_WORDS))
        )
        chrome_depth = parent.chrome_depth + is_boilerplate
        if tag == "h1":
            # A headline inside the article's own header is not boilerplate.
            owner = (
                self._open[-2]
                if "header" in parent.words and self._open[-2].boost > 1
                else parent
            )
            owner.has_headline, chrome_depth = True, owner.chrome_depth + is_hidden
        path = f"{parent.path}/{tag}{classes}" if within_max_depth else parent.path
        self._places[path] += 1
        self._open.append(
            Element(
                tag,
                path,
                self._places[path],
                words | {tag},
                chrome_depth,
                len(self._blocks),
            )
        )
        self._open_tags[tag] += 1
        if within_max_depth and tag in CONTAINER_TAGS:
            self._containers.append(self._open[-1])

    def _close(self, tag: str) -> None:
        """Close the matching element and its open descendants. An unmatched end tag closes nothing."""
        self._in_link = False
        while self._open_tags[tag] and self._pop().tag != tag:
            pass

    def _pop(self) -> Element:
        element, parent = self._open.pop(), self._open[-1]
        self._open_tags[element.tag] -= 1
        element.last = len(self._blocks)
        if element.chrome_depth == parent.chrome_depth:
            parent.plain_chars += element.plain_chars
            # Menus are removed separately; propagating their links could misclassify a short parent article as a menu.
            if not (element.tag in CONTAINER_TAGS and element.is_menu):
                parent.link_chars += element.link_chars
                parent.links += element.links
            if element.tag in BOX_TAGS and len(self._open) <= MAX_PATH_DEPTH:
                parent.inner_score += ANCESTOR_SCORE_DECAY * (
                    element.own_chars + element.inner_score
                )
            else:
                parent.own_chars += element.own_chars
                parent.inner_score += element.inner_score
        return element


def _parse_element_attributes(
    tag: str, attributes: str
) -> tuple[str, frozenset[str], bool]:
    """Return the normalised classes (or id as a fallback), the class, id and role tokens, and the hidden flag."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = [
        name
        for name in values.get("class", "").split()
        if MODIFIER_WORDS.isdisjoint(_tokenize_names(name))
    ]
    # Ignore ids on headings and paragraphs: they are anchors derived from the text.
    ids = [] if tag in TEXT_TAGS else values.get("id", "").split()
    return (
        "".join(
            sorted({"." + _SERIAL_NUMBER.sub("#", name) for name in classes or ids})
        ),
        _tokenize_names(" ".join([*classes, *ids, values.get("role", "")])),
        "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", ""))),
    )


def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(
        word.lower()
        for part in _NAME_PART.findall(names)
        for word in _NAME_WORD.findall(part)
    )
