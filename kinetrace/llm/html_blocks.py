"""Parse HTML into a flat list of text blocks and compute shallow features for boilerplate detection.

Based on Kohlschütter, Fankhauser and Nejdl (2010), "Boilerplate Detection using Shallow Text Features". The
parser makes a single linear-time pass and, like a browser, tolerates unclosed or unmatched tags.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "in_furniture",
    "in_landmark",
    "outside_landmark",
)

# HTML elements grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|noframes|iframe"
_NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li option p td th".split())
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)

# Keywords in a class, id or role that indicate boilerplate, followed by the names that indicate article content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?<![\w-])(?:(?:article|entry|post|story)[-_]?(?:body|content|text)|article)(?![\w-])"
)
_MODIFIER_PATTERN = re.compile(r"(?<![\w-])(?:has|no|with|tag|category)[-_]\S*")
_MAIN, _ARTICLE = 1, 2

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
      | <({_RAW_TEXT_TAG_PATTERN})(?=[\s/>])(?:[^<>]*+(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+[1-9][0-9]{7,}+;?|(?<=&#)0{8,}(?=[0-9])")


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }


def _is_hidden(parsed_attrs: dict[str, str]) -> bool:
    return "hidden" in parsed_attrs or "display:none" in parsed_attrs.get(
        "style", ""
    ).replace(" ", "")


class Context(NamedTuple):
    """Markup state that text inherits from its enclosing element and that element's ancestors."""

    tag: str = ""
    unseen: bool = False
    heading_level: int = 0
    furniture_depth: int = 0
    """Number of enclosing elements marked as boilerplate."""
    landmark: int = 0
    """Most specific enclosing content landmark (``_MAIN`` or ``_ARTICLE``), or 0 if there is none."""

    def entered(self, tag: str, attributes: str) -> "Context":
        is_hidden = tag in _NON_TEXT_TAGS
        is_boilerplate = tag in _BOILERPLATE_TAGS
        landmark = _ARTICLE if tag == "article" else _MAIN if tag == "main" else 0
        if attributes and tag not in ("html", "body"):
            parsed_attrs = _parse_attributes(attributes)
            names = _MODIFIER_PATTERN.sub(
                "",
                " ".join(
                    parsed_attrs.get(name, "")
                    for name in ("class", "id", "role", "itemprop")
                ),
            )
            is_hidden = is_hidden or _is_hidden(parsed_attrs)
            is_boilerplate = is_boilerplate or not _BOILERPLATE_KEYWORDS.isdisjoint(
                re.findall("[a-z]+", names)
            )
            landmark = (
                _ARTICLE
                if _ARTICLE_NAME_PATTERN.search(names)
                else max(landmark, parsed_attrs.get("role") == "main")
            )
        return Context(
            tag,
            self.unseen or is_hidden,
            _HEADING_LEVELS.get(tag, self.heading_level),
            self.furniture_depth + is_boilerplate,
            max(self.landmark, landmark),
        )


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    context: Context


def _decode_entities(text: str) -> str:
    return html.unescape(
        _OVERLONG_CHARREF_PATTERN.sub(
            lambda match: "�" * match[0].startswith("&"), text
        )
    )


class _BlockParser:
    def __init__(self):
        self.blocks = []
        self.open = [Context()]
        self.n_open = Counter()
        self.parts = []
        self.linked_words = 0
        self.in_link = False
        # Stack of the open hidden inline element and nested elements with the same tag. Reset at the end of each block.
        self.hiding = []

    def read_text(self, text: str) -> None:
        if not (self.hiding or self.open[-1].unseen):
            self.parts.append(_decode_entities(text) if "&" in text else text)
            if self.in_link:
                self.linked_words += len(self.parts[-1].split())

    def read_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag in _INLINE_TAGS:
            self._read_inline(tag, is_end_tag, attributes)
        elif tag == "br":
            self.parts.append(" ")
        else:
            self.end_block()
            if is_end_tag:
                self._close(tag)
            elif tag not in _VOID_TAGS and not attributes.endswith("/"):
                if (
                    tag in _OPTIONAL_END_TAGS
                    and self.open[-1].tag == tag
                    or self.open[-1].tag == "p"
                    and tag not in _NON_TEXT_TAGS
                ):
                    self._close(self.open[-1].tag)
                self.open.append(self.open[-1].entered(tag, attributes))
                self.n_open[tag] += 1

    def end_block(self) -> None:
        if self.parts and (words := "".join(self.parts).split()):
            link_density = min(1.0, self.linked_words / len(words))
            self.blocks.append(
                Block(" ".join(words), len(words), link_density, self.open[-1])
            )
        self.parts, self.linked_words, self.hiding = [], 0, []

    def _read_inline(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self.in_link = not is_end_tag and "href" in attributes.lower()
        if is_end_tag:
            if tag in self.hiding[-1:]:
                self.hiding.pop()
        elif tag not in _VOID_TAGS and not attributes.endswith("/"):
            if (
                tag in self.hiding[-1:]
                or not self.hiding
                and _is_hidden(_parse_attributes(attributes))
            ):
                self.hiding.append(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost ``tag`` element and its unclosed descendants. Unmatched end tags are ignored."""
        while self.n_open[tag]:
            closed_tag = self.open.pop().tag
            self.n_open[closed_tag] -= 1
            if closed_tag == tag:
                self.in_link = False
                break


def extract_text_blocks(page_html: str | None) -> list[Block]:
    """Extract the visible text between block-level tags, decoding entities and collapsing whitespace."""
    parser = _BlockParser()
    tokens = _MARKUP_PATTERN.split(page_html or "")
    for text, end_slash, tag, attributes in zip(
        tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if text:
            parser.read_text(text)
        if tag:
            parser.read_tag(tag.lower(), bool(end_slash), attributes)
    parser.read_text(tokens[-1])
    parser.end_block()
    return parser.blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Compute ``FEATURES`` for each block of a page, padding both ends of the page with an empty block."""
    text_features = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    rows = [
        (*current, *previous, *following, *markup)
        for previous, current, following, markup in zip(
            text_features,
            text_features[1:],
            text_features[2:],
            _markup_features(blocks),
        )
    ]
    return np.array(rows, float).reshape(-1, len(FEATURES))


def _markup_features(blocks: list[Block]) -> Iterator[tuple[bool, bool, bool, bool]]:
    contexts = [block.context for block in blocks]
    # Boilerplate markup around the titled article (or, without a title, the whole page) is only a layout wrapper.
    title_contexts = [
        context
        for context in contexts
        if context.landmark and context.heading_level == 1
    ]
    body_contexts = (
        [context for context in contexts if context.landmark]
        if title_contexts
        else contexts
    )
    wrapper_depth = min(
        (context.furniture_depth for context in body_contexts), default=0
    )
    prose_contexts = (block.context for block in blocks if block.link_density < 1)
    best_landmark = max(
        (
            context.landmark
            for context in prose_contexts
            if context.furniture_depth <= wrapper_depth
        ),
        default=0,
    )
    for context in contexts:
        in_boilerplate = context.furniture_depth > wrapper_depth
        yield context.heading_level > 0, in_boilerplate, context.landmark >= best_landmark > 0, context.landmark < best_landmark
