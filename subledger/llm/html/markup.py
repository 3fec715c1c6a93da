"""Boilerplate detection heuristics based on a single page's markup.

A style tree detects content repeated across a site. It cannot distinguish an article from comments or rotating ads,
which vary just as much, and has no signal for single-page hosts. These heuristics cover those cases.
"""

import re
from collections import Counter

from subledger.llm.html.dom import Block, Element, Page, to_plain_text

_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form head label menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Class or id tokens that indicate non-article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Generic tokens that only describe a container's type or position.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container content entry form icons inline item "
    "left link links list middle page post posts reader right section signup slot stories thread top unit user wrap "
    "wrapper".split()
)
_COMMENT_WORDS = frozenset("comment comments replies reply".split())
_LANDMARK_TAGS = ("main", "article", "h1")
_NAME_WORD_RE = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_article_blocks(page: Page) -> list[Block]:
    """Return the text blocks that remain after markup-based boilerplate removal.

    Boilerplate elements are dropped with their descendants. If any remaining text is inside `article`, or failing that
    `main`, everything outside that tag is dropped except the headline. Otherwise, link-only blocks are dropped.
    """
    protected = _find_protected_elements(page)
    boilerplate: set[Element] = set()
    subtrees: dict[str, set[Element]] = {tag: set() for tag in (*_LANDMARK_TAGS, "a")}
    for element in page.elements:
        for tag, members in subtrees.items():
            if element.tag == tag or element.parent in members:
                members.add(element)
        in_content = element in subtrees["article"] or element in subtrees["main"]
        if element.parent in boilerplate or (
            element not in protected and _is_boilerplate(element, in_content)
        ):
            boilerplate.add(element)

    blocks = [
        Block(
            block.element,
            [piece for piece in block.pieces if piece[0] not in boilerplate],
        )
        for block in page.blocks
    ]
    blocks = [
        block for block in blocks if any(text.strip() for _, text in block.pieces)
    ]
    headlines = [block for block in blocks if block.element in subtrees["h1"]]
    for landmark in (subtrees["article"], subtrees["main"]):
        if any(block.element in landmark for block in blocks):
            retained = (
                landmark
                if any(block.element in landmark for block in headlines)
                else landmark | subtrees["h1"]
            )
            return [block for block in blocks if block.element in retained]
    return [
        block
        for block in blocks
        if block.element in subtrees["h1"] or not _is_menu(block, subtrees["a"])
    ]


def _is_menu(block: Block, link_elements: set[Element]) -> bool:
    text_elements = {
        element
        for element, text in block.pieces
        if any(map(str.isalnum, to_plain_text([text])))
    }
    return bool(text_elements) and text_elements <= link_elements


def _find_protected_elements(page: Page) -> set[Element]:
    """Return the elements exempt from the boilerplate check: the primary article and page-level wrappers.

    The primary article is the one with a headline, or else the longest, excluding user comments. A wrapper contains
    all landmarks and more than half of the text.
    """
    n_landmarks = Counter()
    n_headlines = Counter()
    sizes = Counter()
    for block in page.blocks:
        for element, text in block.pieces:
            sizes[element] += len(text)
    for element in reversed(page.elements):
        n_landmarks[element] += element.tag in _LANDMARK_TAGS
        n_headlines[element] += element.tag == "h1"
        for subtree_totals in (n_landmarks, n_headlines, sizes):
            subtree_totals[element.parent] += subtree_totals[element]
    wrappers = {
        el
        for el in page.elements
        if 0 < n_landmarks[None] == n_landmarks[el] and 2 * sizes[el] > sizes[None]
    }
    articles = [
        el
        for el in page.elements
        if el.tag == "article" and not _has_matching_name(el, _COMMENT_WORDS)
    ]
    return wrappers | {
        max(articles, key=lambda el: (n_headlines[el] > 0, sizes[el]), default=None)
    }


def _tokenize_class_and_id(element: Element) -> list[set[str]]:
    """Split each class name and the id into a set of lowercase tokens."""
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split()
    return [{token.lower() for token in _NAME_WORD_RE.findall(name)} for name in names]


def _has_matching_name(element: Element, keywords: frozenset[str]) -> bool:
    """Return whether a class name or the id contains a keyword and otherwise only layout words.

    For example, `related-posts` matches the keyword `related`, but `related-work` does not.
    """
    return any(
        tokens & keywords and tokens - keywords <= _LAYOUT_WORDS
        for tokens in _tokenize_class_and_id(element)
    )


def _is_boilerplate(element: Element, in_content: bool) -> bool:
    """Return whether the element's tag or attributes mark it as boilerplate.

    Outside the content, any matching class or id token is enough. Inside it, matching is stricter because names often
    describe topics.
    """
    if element.tag in _BOILERPLATE_TAGS or (element.tag == "header" and not in_content):
        return True
    if not (attributes := element.attributes):
        return False
    if in_content:
        name_matches = _has_matching_name(element, _BOILERPLATE_WORDS)
    else:
        tokens = set().union(*_tokenize_class_and_id(element))
        name_matches = tokens & _BOILERPLATE_WORDS or (
            "header" in tokens and not tokens & {"article", "entry", "post"}
        )
    return bool(
        name_matches
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    )
