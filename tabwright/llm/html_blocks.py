"""Split a web page into the leaf blocks of its DOM and extract features from each block's ancestors and text."""

import html
import re
from bisect import bisect
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

# Tag names, grouped by their role in the HTML standard.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "script style title textarea iframe noscript noembed noframes".split()
)
HIDDEN_TAGS = frozenset(
    "template svg select datalist object canvas audio video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "body main article section div td center aside nav header footer form fieldset dialog".split()
)
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd th caption figcaption address summary legend button label".split()
)
WRAPPER_TAGS = frozenset(
    "html ul ol dl menu table thead tbody tfoot tr blockquote figure details hgroup".split()
)
BLOCK_TAGS = CONTAINER_TAGS | PARAGRAPH_TAGS | WRAPPER_TAGS
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords in tag names, classes, ids and roles, grouped by typical meaning. The model learns each group's weight.
CONTENT_HINT = "content"
HINT_WORDS = {
    CONTENT_HINT: "article main content post entry story prose",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar toc skip",
    "header": "header masthead topbar hdr logo",
    "footer": "footer foot ftr contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side complementary widget rail related recommended popular trending teaser",
    "notice": "notice cookie cookies consent gdpr alert banner modal popup overlay dialog disclaimer paywall",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promoted",
    "form": "form button label search login signup subscribe newsletter",
    "comment": "comment comments commentlist cmt reply replies respond responses discussion disqus",
    "byline": "byline meta author tags share sharing social",
    "hidden": "hidden",
}

# Hint words that also appear in article section headings, and words that only describe page layout.
AMBIGUOUS_HINT_WORDS = frozenset(
    "side legal search discussion responses social popular related author consent form".split()
)
LAYOUT_WORDS = frozenset(
    "site page box area bar list wrap wrapper container section top bottom left right".split()
)

# The content root is the smallest container with this fraction of the non-link text, weighted by nearest hint.
CONTENT_ROOT_FRACTION = 0.7
CONTENT_ROOT_WEIGHTS = {CONTENT_HINT: 300, "": 100}

_HINT_BY_WORD = {
    word: hint for hint, words in HINT_WORDS.items() for word in words.split()
}
# Matches a tag (capturing its closing slash, name and attributes), a comment or a declaration.
_MARKUP_RE = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_END_TAG_RE_BY_NAME = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in RAW_TEXT_TAGS
}
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_DISPLAY_NONE_RE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class Element:
    """A DOM element that spans the blocks ``[first_block, end_block)``, with context inherited from its ancestors.

    ``tags`` holds the ancestor tags, ``hints`` maps each hint to the nearest element that has it, and ``hint`` is the
    nearest hint overall.

    An id such as "side-effects" may name a subject rather than a page region. It produces no hint; instead, its
    element becomes the ``topic`` of everything inside it.
    """

    def __init__(
        self, tag: str, attributes: str, parent: "Element | None", n_blocks: int
    ):
        self.tag, self.parent = tag, parent
        self.first_block = self.end_block = n_blocks
        self.leaf = self if tag in BLOCK_TAGS else parent.leaf
        self.box = self if tag in CONTAINER_TAGS else parent.box
        self.tags, self.hints, self.hint = (
            (parent.tags, parent.hints, parent.hint)
            if parent
            else (frozenset(), {}, "")
        )
        if tag not in self.tags and (
            tag in BLOCK_TAGS or tag == "a" or tag in HIDDEN_TAGS
        ):
            self.tags |= {tag}
        own_hints, may_be_topic = _extract_hints(
            tag,
            attributes,
            self.leaf.tag in HEADING_TAGS,
            tag == "section" or self.hint == CONTENT_HINT,
        )
        self.topic = self if may_be_topic else parent and parent.topic
        if own_hints:
            self.hints = self.hints | dict.fromkeys(own_hints, self)
            self.hint = min(own_hints - {CONTENT_HINT} or own_hints)

    def container(self) -> "Element":
        """Return the nearest container with at least two blocks, falling back to the root element."""
        container = self.box
        while container.parent and container.end_block - container.first_block < 2:
            container = container.parent.box
        return container


@dataclass(slots=True)
class TextBlock:
    text: str
    # The element that contains the longest text fragment.
    element: Element
    link_share: float


def extract_text_blocks(page: str) -> list[TextBlock]:
    """Split a page's visible text at block boundaries and line breaks, decoding character references and collapsing
    whitespace. Missing, unmatched and truncated tags are tolerated."""
    blocks, fragments, open_tag_counts = [], [], Counter()
    current = Element("body", "", None, 0)

    def flush_block() -> None:
        if text := " ".join("".join([fragment for fragment, _ in fragments]).split()):
            sizes = [len(fragment.strip()) for fragment, _ in fragments]
            link_chars = sum(
                [
                    size
                    for size, (_, element) in zip(sizes, fragments)
                    if "a" in element.tags
                ]
            )
            blocks.append(
                TextBlock(
                    text, fragments[sizes.index(max(sizes))][1], link_chars / sum(sizes)
                )
            )
        fragments.clear()

    def close_element(tag: str) -> None:
        nonlocal current
        while True:
            closed, current = current, current.parent
            if fragments and closed.tag in BLOCK_TAGS:
                flush_block()
            closed.end_block = len(blocks)
            open_tag_counts[closed.tag] -= 1
            if closed.tag == tag:
                return

    position = 0
    while position < len(page):
        markup = _MARKUP_RE.search(page, position)
        text = page[position : markup.start() if markup else None]
        if text and current.tags.isdisjoint(HIDDEN_TAGS):
            fragments.append((_unescape_html(text), current))
        if not markup:
            break
        (is_end_tag, tag, attributes), position = markup.groups(""), markup.end()
        tag = tag.lower()
        if fragments and (tag in BLOCK_TAGS or tag in ("br", "hr")):
            flush_block()
        if is_end_tag:
            if open_tag_counts[tag]:
                close_element(tag)
        elif tag in RAW_TEXT_TAGS:
            position = _END_TAG_RE_BY_NAME[tag].search(page, position).end()
        elif _opens_element(tag, attributes):
            while tag in BLOCK_TAGS and current.leaf.tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, "").split(),
            ):
                close_element(current.leaf.tag)
            current = Element(tag, attributes, current, len(blocks))
            open_tag_counts[tag] += 1
    flush_block()
    while current:
        current.end_block, current = len(blocks), current.parent
    return blocks


def extract_block_features(
    blocks: list[TextBlock],
) -> tuple[list[list[str]], list[bool]]:
    """Return each block's features, and whether it has the same container and hints as the previous block."""
    if not blocks:
        return [], []
    content_root = _find_content_root(blocks)
    features = []
    # A hint on a wrapper of the content root, such as "with-sidebar", is a weaker signal than one that separates blocks.
    wrappers = [
        ancestor
        for ancestor in content_root.hints.values()
        if content_root.hint == CONTENT_HINT
        or 2 * (ancestor.end_block - ancestor.first_block) > len(blocks)
    ]
    has_content = any(block.element.hint == CONTENT_HINT for block in blocks)
    for index, block in enumerate(blocks):
        element, tag = block.element, block.element.leaf.tag
        position = (
            "before"
            if index < content_root.first_block
            else "inside" if index < content_root.end_block else "after"
        )
        is_own_by_hint = {
            hint: ancestor not in wrappers
            for hint, ancestor in element.hints.items()
            if hint != CONTENT_HINT
        }
        length_bucket = min((block.text.count(" ") + 1).bit_length(), 7)
        link_bucket = round(4 * block.link_share)
        features.append(
            [
                *[f"ancestor={ancestor}" for ancestor in element.tags],
                *[
                    f"hint={hint} own={is_own}"
                    for hint, is_own in is_own_by_hint.items()
                ],
                *_extract_topic_features(element, blocks),
                f"nearest_hint={element.hint} own={is_own_by_hint.get(element.hint)}",
                f"leaf={tag}",
                f"place={position} hinted={any(is_own_by_hint.values())}",
                f"place={position} title={tag == 'h1'} content={CONTENT_HINT in element.hints} of {has_content}",
                f"words={length_bucket}",
                f"alone={len(blocks) == 1}",
                f"links={link_bucket}",
                f"sentence={block.text[-1] in '.!?。'}",
                f"copyright={'©' in block.text}",
            ]
        )
    contexts = [
        (
            block.element.container(),
            block.element.hints,
            _find_untitled_topic(block, blocks),
        )
        for block in blocks
    ]
    return features, [
        current == previous for current, previous in zip(contexts, [None, *contexts])
    ]


def is_plain_content(block: TextBlock, blocks: list[TextBlock]) -> bool:
    """Return whether the block's only hint is content and its enclosing topic, if any, has a heading."""
    return block.element.hints.keys() == {CONTENT_HINT} and not _find_untitled_topic(
        block, blocks
    )


def _has_heading(topic: Element, blocks: list[TextBlock]) -> bool:
    return (
        topic.leaf.tag in HEADING_TAGS
        or blocks[topic.first_block].element.leaf.tag in HEADING_TAGS
    )


def _find_untitled_topic(block: TextBlock, blocks: list[TextBlock]) -> Element | None:
    topic = block.element.topic
    return topic if topic and not _has_heading(topic, blocks) else None


def _extract_topic_features(element: Element, blocks: list[TextBlock]) -> list[str]:
    if not element.topic:
        return []
    prefix = f"topic titled={_has_heading(element.topic, blocks)}"
    return [
        prefix,
        f"{prefix} on={element.topic.tag}",
        f"{prefix} nested={element.box is not element.topic.box}",
    ]


def _find_content_root(blocks: list[TextBlock]) -> Element:
    def compute_weight(block: TextBlock) -> float:
        hint = "comment" if "comment" in block.element.hints else block.element.hint
        return (
            len(block.text) * (1 - block.link_share) * CONTENT_ROOT_WEIGHTS.get(hint, 1)
        )

    prefix_sums = list(accumulate(map(compute_weight, blocks), initial=0))
    # Any element with more than half of the total weight must contain the weighted median block.
    root = blocks[
        min(bisect(prefix_sums, prefix_sums[-1] / 2), len(blocks)) - 1
    ].element
    while root.parent and (
        root.tag not in CONTAINER_TAGS
        or prefix_sums[root.end_block] - prefix_sums[root.first_block]
        < CONTENT_ROOT_FRACTION * prefix_sums[-1]
    ):
        root = root.parent
    return root


def _opens_element(tag: str, attributes: str) -> bool:
    is_self_closing = tag in VOID or (tag in HIDDEN_TAGS and attributes.endswith("/"))
    return not is_self_closing and tag not in ("", "html", "head", "body")


def _extract_hints(
    tag: str, attributes: str, in_heading: bool, in_article: bool
) -> tuple[set[str], bool]:
    """Return an element's own hints, and whether an id with hint words was treated as a possible topic instead."""
    words, may_be_topic = [tag], False
    for name, value in _ATTRIBUTE_RE.findall(attributes) if attributes else ():
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            tokens = {token.lower() for token in _NAME_PART_RE.findall(value)}
            boilerplate_tokens = {
                token
                for token in tokens
                if _HINT_BY_WORD.get(token, CONTENT_HINT) != CONTENT_HINT
            }
            looks_like_prose = (
                boilerplate_tokens <= AMBIGUOUS_HINT_WORDS
                or not tokens - LAYOUT_WORDS <= _HINT_BY_WORD.keys()
            )
            if (
                name == "id"
                and boilerplate_tokens
                and (in_heading or (in_article and looks_like_prose))
            ):
                may_be_topic = True
            else:
                words += tokens
        elif name == "hidden" or (name == "style" and _DISPLAY_NONE_RE.search(value)):
            words.append("hidden")
    return {
        _HINT_BY_WORD[word] for word in words if word in _HINT_BY_WORD
    }, may_be_topic


def _unescape_html(text: str) -> str:
    # Truncate numeric references: Python rejects integers with thousands of digits, and no code point needs even ten.
    return (
        html.unescape(re.sub(r"&#0*(\d{1,10})\d*", r"&#\1", text))
        if "&" in text
        else text
    )
