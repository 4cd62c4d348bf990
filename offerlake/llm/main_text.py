"""Extract a page's article from the text slots matched by its site's wrapper."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

from offerlake.llm.html_tree import CONTAINER_TAGS, HEADING_TAGS, TEXT_TAG, Node
from offerlake.llm.wrappers import Wrapper

_LANDMARK_TAGS = frozenset({"article", "main"})
# Elements that hold one comment or teaser each when they are repeated.
_RECORD_TAGS = frozenset({"article", "div", "li"})
# Weight multipliers for containers that include a landmark or the title.
_LANDMARK_WEIGHT = 10
_TITLE_WEIGHT = 3
# Template text must appear in the same slot on at least this many pages and at least half the site.
_MIN_TEMPLATE_PAGES = 4
_MENU_LINK_DENSITY = 0.7
# Matches a comment section heading in English, German, French or Spanish, with an optional count.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*+(?:readers?'? )?"
    r"(?:comments?|replies|responses|kommentare?|commentaires?|comentarios?)[\W\d]*+",
    re.IGNORECASE,
)


@dataclass(eq=False)
class _Part:
    """A page node scored using site-wide statistics for its position in the wrapper.

    ``weight`` is the expected amount of body text, and ``tags`` holds the landmark and title tags
    in its subtree. Both exclude descendants marked as boilerplate (``furniture``).
    """

    node: Node
    parts: list["_Part"]
    weight: float
    tags: set[str]
    furniture: bool


def extract_article_text(page: Node, wrapper: Wrapper | None) -> str:
    """Return the article's text blocks in document order, separated by blank lines.

    Nodes missing from the wrapper are scored from their own content alone. The same fallback
    applies to a page that consists entirely of template text.
    """
    root = _score_page(page, wrapper) if wrapper else None
    if root is None or not root.weight:
        root = _score_page(page, Wrapper.of(page))
    return "\n\n".join(_iter_text_blocks(_find_article(root)))


def _score_page(page: Node, wrapper: Wrapper) -> _Part:
    min_template_pages = max(_MIN_TEMPLATE_PAGES, wrapper.pages / 2)
    return _score_node(page, wrapper, min_template_pages, _text_length(page) / 2)


def _score_node(
    node: Node, wrapper: Wrapper, min_template_pages: float, half_page_length: float
) -> _Part:
    wrappers_by_key = {term.key: term for term in wrapper.terms}
    parts = []
    for child in node.children:
        child_wrapper = wrappers_by_key.get(child.key) or Wrapper.of(child)
        if child.tag == TEXT_TAG:
            parts.append(
                _score_slot(child, child_wrapper, node.tag, min_template_pages)
            )
        else:
            parts.append(
                _score_node(child, child_wrapper, min_template_pages, half_page_length)
            )
    for part in _find_comment_section(parts):
        part.furniture = True

    content = [part for part in parts if not part.furniture]
    weight = _content_weight(content)
    tags = ({node.tag} & _LANDMARK_TAGS).union(*(part.tags for part in content))
    if node.tag == "h1" and weight:
        # A title helps locate the article, but must not outweigh a short article body.
        weight, tags = 1.0, tags | {"h1"}
    # A form, or a layout element named after its sidebar, may wrap the whole article. Comments
    # often use <article> too, so that tag only counts as evidence when this node is a form.
    evidence_tags = tags if node.tag == "form" else tags - {"article"}
    wraps_article = (
        node.furniture and evidence_tags and _text_length(node) > half_page_length
    )
    return _Part(node, parts, weight, tags, node.furniture and not wraps_article)


def _score_slot(
    text_node: Node, slot: Wrapper, parent_tag: str, min_template_pages: float
) -> _Part:
    is_template = slot.is_constant and slot.pages >= min_template_pages
    is_menu = (
        slot.link_chars > _MENU_LINK_DENSITY * slot.chars
        and parent_tag != "p"
        and parent_tag not in HEADING_TAGS
    )
    weight = 0.0 if is_template else (slot.chars - slot.link_chars) / slot.matches
    return _Part(
        text_node, [], weight, set(), is_menu or is_template and parent_tag != "h1"
    )


def _find_comment_section(parts: list[_Part]) -> list[_Part]:
    """Return the comment section heading and all following siblings.

    A non-template heading followed by a paragraph is treated as article content about comments.
    """
    for index, (heading, next_part) in enumerate(pairwise(parts)):
        if heading.node.tag in HEADING_TAGS and heading.node.tag != "h1":
            text = " ".join(child.text for child in heading.node.children)
            is_article_heading = heading.weight and next_part.node.tag == "p"
            if _COMMENTS_HEADING_PATTERN.fullmatch(text) and not is_article_heading:
                return parts[index:]
    return []


def _content_weight(parts: list[_Part]) -> float:
    """Sum sibling weights, counting only the maximum for repeated records such as comments."""
    weight, record_weights = 0.0, Counter()
    for part in parts:
        if part.node.tag in _RECORD_TAGS and len(part.parts) > 1:
            record_weights[part.node.key] = max(
                record_weights[part.node.key], part.weight
            )
        else:
            weight += part.weight
    return weight + record_weights.total()


def _find_article(root: _Part) -> list[_Part]:
    """Find the article body. If it has no title, prepend the nearest preceding title and lead."""
    region = [part for part in root.parts if not part.furniture]
    preceding = []
    while body := _find_body_containers(region):
        preceding += _find_by_tags(region[: region.index(body[0])], {"h1", "p"})
        if body[0].node.tag in _LANDMARK_TAGS:
            preceding = list(_find_by_tags(preceding, {"h1"}))
        region = [part for container in body for part in container.parts]
        if body[0].node.tag == "article":
            break
    titles = list(_find_by_tags(preceding, {"h1"}))
    if not titles or any(_find_by_tags(region, {"h1"})):
        return region
    return preceding[preceding.index(titles[-1]) :] + region


def _find_body_containers(region: list[_Part]) -> list[_Part]:
    """Return the container group holding most of the text, or [] if the text is at this level."""
    content = [part for part in region if not part.furniture]
    containers, weights = defaultdict(list), Counter()
    for part in content:
        group_key = "section" if part.node.tag == "section" else part.node.key
        landmark_boost = _LANDMARK_WEIGHT if part.tags & _LANDMARK_TAGS else 1
        title_boost = _TITLE_WEIGHT if "h1" in part.tags else 1
        if part.node.tag != "h1":
            weights[group_key] += part.weight * landmark_boost * title_boost
        if part.node.tag in CONTAINER_TAGS:
            containers[group_key].append(part)
    best_key = max(containers, key=weights.get, default=None)
    if (
        best_key is None
        or not weights[best_key]
        or 2 * weights[best_key] < weights.total()
    ):
        return []
    body = containers[best_key]
    has_sibling_paragraph = any(
        part.node.tag == "p" and part.weight for part in content
    )
    if has_sibling_paragraph and not any(part.tags & _LANDMARK_TAGS for part in body):
        return []
    titled_articles = [
        part
        for part in body
        if part.node.tag == "article" and any(_find_by_tags([part], {"h1"}))
    ]
    return titled_articles or body


def _find_by_tags(parts: Iterable[_Part], tags: set[str]) -> Iterator[_Part]:
    """Yield elements with a tag in ``tags`` and nonzero weight. In headers, match only titles."""
    for part in parts:
        if part.furniture:
            if "header" in part.node.key:
                yield from _find_by_tags(part.parts, tags & {"h1"})
        elif part.node.tag not in tags:
            yield from _find_by_tags(part.parts, tags)
        elif part.weight:
            yield part


def _iter_text_blocks(parts: Iterable[_Part]) -> Iterator[str]:
    """Yield the text blocks of ``parts``, skipping boilerplate except for titles in headers."""
    for part in parts:
        if part.furniture:
            yield from _iter_text_blocks(_find_by_tags([part], {"h1"}))
        elif part.node.text:
            yield part.node.text
        else:
            yield from _iter_text_blocks(part.parts)


def _text_length(node: Node) -> int:
    return len(node.text) + sum(map(_text_length, node.children))
