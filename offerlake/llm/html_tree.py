"""Lenient HTML parser that builds a tree of block elements with text nodes at the leaves."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements are either layout containers or prose. All other elements are inline.
CONTAINER_TAGS = frozenset(
    """article aside center details dialog div fieldset footer form header hgroup main menu nav
    section table tbody td tfoot thead tr""".split()
)
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure legend li ol p pre summary th ul".split()
)
# Elements whose content is never rendered as text, and void elements, which have no content.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_SKIPPED_TAGS = _RAW_TEXT_TAGS | {"svg", "template"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer form header label menu nav object select
    video""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer gdpr header masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related replies search
    share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Prefixes of modifier classes, such as "has-comments", which do not identify the element itself.
_MODIFIERS = frozenset("category has no tag with without".split())
# Grid classes such as "col-md-8". Their numbers distinguish columns; other numbers are just post ids.
_GRID_CLASS_PATTERN = re.compile(r"(?:col|column|grid|span)[a-z_-]*+\d++")
# Maps a start tag to the open elements it implicitly closes and the ancestors that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
# Elements nested deeper than this become siblings, as in browsers. Their text is kept.
_MAX_DEPTH = 100
# Above this many distinct sibling keys, assume the keys are per-element rather than from a template.
_MAX_SIBLING_KEYS = 64

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|hidden|style", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_SKIPPED_TAG_PATTERNS = {
    tag: re.compile(
        rf"<({'/' if tag in _RAW_TEXT_TAGS else '/?'}){tag}(?![^\s/>])([^>]*+)>?",
        re.IGNORECASE,
    )
    for tag in _SKIPPED_TAGS
}
# Eight digits already exceed the maximum code point, and Python's int() rejects thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*+")


@dataclass
class Node:
    """A block element, or a text node if ``tag`` is ``TEXT_TAG``.

    Two nodes must have the same ``key`` to match the same part of a template.
    """

    tag: str
    key: str
    furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0


def parse_html(page: str) -> Node:
    """Parse a page into a tree, decoding character references and collapsing whitespace.

    Outside paragraphs and other prose elements, two consecutive line breaks end a text node.
    """
    builder = _TreeBuilder()
    position = 0
    while markup := _MARKUP_PATTERN.search(page, position):
        if markup.start() > position:
            builder.add_text(page[position : markup.start()])
        position = markup.end()
        closing, name, attributes = markup.groups()
        if name is None:
            continue
        tag = name.lower()
        if closing:
            builder.end(tag)
        elif tag not in _SKIPPED_TAGS:
            builder.start(tag, attributes)
        elif not _is_self_closing(attributes):
            position = _find_skipped_element_end(page, position, tag)
    builder.add_text(page[position:])
    return builder.finish()


def _is_self_closing(attributes: str) -> bool:
    """Return whether a start tag ends in a slash that is not part of an unquoted value."""
    return attributes[-2:].lstrip() in ("/", '"/', "'/")


def _find_skipped_element_end(page: str, position: int, tag: str) -> int:
    """Return the end offset of the element whose content starts at ``position``."""
    depth = 1
    for markup in _SKIPPED_TAG_PATTERNS[tag].finditer(page, position):
        closing, attributes = markup.groups()
        depth += -1 if closing else not _is_self_closing(attributes)
        if not depth:
            return markup.end()
    return len(page)


def _decode_entities(raw: str) -> str:
    return html.unescape(
        _DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", raw) if "&#" in raw else raw
    )


@dataclass
class _InlineBoilerplate:
    """An open inline boilerplate element, such as a button or ad link, inside ``depth`` open blocks.

    Its text is skipped until a block starts; ``first_block`` is that block's child index in the
    innermost open block. Nested blocks are marked as boilerplate only when the end tag is reached,
    so a missing end tag does not discard article text.
    """

    tag: str
    depth: int
    open_tags: int = 1
    first_block: int | None = None


class _TreeBuilder:
    """Builds a tree from tags and text in document order, closing any unclosed elements."""

    def __init__(self) -> None:
        self._open = [Node("page", "page")]
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False
        self._inline: list[_InlineBoilerplate] = []
        self._muted = False

    def add_text(self, raw: str) -> None:
        if not self._muted:
            self._pieces.append(text := _decode_entities(raw))
            self._after_break &= not text.strip()
            if self._in_link:
                self._link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in CONTAINER_TAGS or tag in PROSE_TAGS:
            self._start_block(tag, attributes)
        elif tag == "hr" or tag == "br" and self._after_break and not self._muted:
            self._end_text()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = self._open[-1].tag not in PROSE_TAGS
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not _is_self_closing(attributes)
        ):
            self._in_link |= tag == "a"
            if (
                not self._muted
                and len(self._inline) < _MAX_DEPTH
                and _classify_element(tag, attributes)[1]
            ):
                self._inline.append(_InlineBoilerplate(tag, len(self._open)))
                self._muted = True
            elif self._inline and self._inline[-1].tag == tag:
                self._inline[-1].open_tags += 1

    def end(self, tag: str) -> None:
        if tag in CONTAINER_TAGS or tag in PROSE_TAGS:
            self._end_text()
            self._in_link = False
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag})
        else:
            self._in_link &= tag != "a"
            if self._inline and self._inline[-1].tag == tag:
                self._inline[-1].open_tags -= 1
                if not self._inline[-1].open_tags:
                    self._end_inline_furniture(self._inline.pop())

    def finish(self) -> Node:
        self._end_text()
        root = self._open[0]
        self._close_from(0)
        return root

    def _start_block(self, tag: str, attributes: str) -> None:
        self._end_text()
        current_tag = self._open[-1].tag
        if (
            current_tag == "p"
            or current_tag in HEADING_TAGS
            or len(self._open) > _MAX_DEPTH
        ):
            self._close_from(len(self._open) - 1)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        node = Node(tag, *_classify_element(tag, attributes))
        self._open[-1].children.append(node)
        self._open.append(node)

    def _end_inline_furniture(self, element: _InlineBoilerplate) -> None:
        self._muted = False
        if element.first_block is not None:
            self._end_text()
            self._close_from(element.depth)
            siblings = self._open[-1].children
            nested = slice(element.first_block, None)
            siblings[nested] = [Node("div", "div-inline", True, siblings[nested])]

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                node = Node(
                    TEXT_TAG,
                    TEXT_TAG,
                    text=text,
                    link_chars=min(self._link_chars, len(text)),
                )
                self._open[-1].children.append(node)
            self._pieces, self._link_chars = [], 0
        if self._muted:
            self._inline[-1].first_block = len(self._open[-1].children)
            self._muted = False

    def _close(self, tags: set[str], scope_tags: set[str] = frozenset()) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in scope_tags:
                break
            if self._open[depth].tag in tags:
                self._close_from(depth)
                break

    def _close_from(self, depth: int) -> None:
        """Close elements at ``depth`` or deeper, keying unnamed containers by their first child."""
        while len(self._open) > depth:
            node = self._open.pop()
            if node.key in CONTAINER_TAGS and node.children:
                node.key = f"{node.tag}:{node.children[0].tag}"
            if len({child.key for child in node.children}) > _MAX_SIBLING_KEYS:
                _reset_rare_keys(node.children)
        while self._inline and self._inline[-1].depth > depth:
            self._inline.pop()


def _reset_rare_keys(siblings: list[Node]) -> None:
    top_key_counts = dict(
        Counter(node.key for node in siblings).most_common(_MAX_SIBLING_KEYS)
    )
    for node in siblings:
        if top_key_counts.get(node.key, 1) == 1:
            node.key = node.tag


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's key and whether its markup marks it as hidden or boilerplate.

    Heading ids are ignored: they are anchors derived from the heading text, not from the layout.
    """
    is_boilerplate_tag = (
        tag in _BOILERPLATE_TAGS
        or "-" in tag
        and bool(_BOILERPLATE_WORDS & {*tag.split("-")})
    )
    if not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return tag, is_boilerplate_tag
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    name_attributes = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    )
    names = " ".join(values.get(name, "") for name in name_attributes).split()
    name_tokens = [
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    ]
    name_tokens = [
        tokens for tokens in name_tokens if tokens and tokens[0] not in _MODIFIERS
    ]
    is_boilerplate = (
        is_boilerplate_tag
        or "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")) is not None
        or any(not _BOILERPLATE_WORDS.isdisjoint(tokens) for tokens in name_tokens)
    )
    if names and _GRID_CLASS_PATTERN.fullmatch(names[0]):
        return f"{tag}-{names[0]}", is_boilerplate
    return "-".join([tag, *(name_tokens[0] if name_tokens else ())]), is_boilerplate
