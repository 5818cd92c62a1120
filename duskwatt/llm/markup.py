"""A lenient HTML parser that runs in linear time on any input."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html import unescape

TEXT, OPEN, CLOSE = "text", "open", "close"

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Standard HTML elements by category: raw text elements (content is skipped), void elements (no content), elements
# that render no body text, and block-level elements (start a new text block).
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe noembed noframes".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead"
    " tr ul".split()
)

# Inline elements that pages also use as block containers, and the direct parents under which that applies.
_INLINE_CONTAINER_TAGS = frozenset("span ins small".split())
_CONTAINER_TAGS = frozenset("html main article section div".split())

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


def decoded(text: str) -> str:
    """Decode HTML character references, first shortening numbers too long for `int` to equivalent ones."""
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)


def tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield `(TEXT, text, "")`, `(OPEN, tag, attributes)` and `(CLOSE, tag, "")`; skip comments, scripts and styles."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield TEXT, html[pos : match.start()], ""
        pos = match.end()
        if match[2]:
            tag = match[2].lower()
            yield (CLOSE, tag, "") if match[1] else (OPEN, tag, match[3])
            if tag in _RAW_END and not match[1] and not match[3].endswith("/"):
                pos = _RAW_END[tag].search(html, pos).start()
    if pos < len(html):
        yield TEXT, html[pos:], ""


def attributes(raw_attrs: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name. Values stay escaped; duplicates keep the first value."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attrs))
    }


@dataclass(eq=False)
class Element:
    """A block-level element, with counts of the text blocks and non-link characters (`prose`) in its subtree."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    blocks: int = 0
    prose: int = 0


@dataclass(frozen=True)
class Block:
    """The visible text between two block boundaries, and how many of its characters are in links."""

    element: Element
    text: str
    linked: int


def _is_hidden(raw_attrs: str) -> bool:
    if "hidden" not in raw_attrs and "none" not in raw_attrs:
        return False
    attrs = attributes(raw_attrs)
    style = attrs.get("style", "").replace(" ", "")
    hidden_by_style = "display:none" in style or "visibility:hidden" in style
    return hidden_by_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"


class Outline:
    """A page's block-level `elements`, parents first, and its non-empty text `blocks` in document order.

    An inline element between blocks is treated as a block if `stands_apart(tag, attributes)` returns true.
    """

    def __init__(
        self,
        html: str,
        stands_apart: Callable[[str, dict[str, str]], bool] = lambda tag, attrs: False,
    ):
        self.root = Element("html", {}, None)
        self._stands_apart = stands_apart
        self.elements, self.blocks = [self.root], []
        # One entry per open tag: (tag, nearest block-level element including itself, in_link, hidden).
        self._stack = [("html", self.root, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._parts, self._linked = [], 0
        for kind, value, raw_attrs in tokenize_html(html):
            if kind == TEXT:
                self._add(decoded(value))
            elif kind == OPEN:
                self._open(value, raw_attrs)
            else:
                self._close(value)
        self._end_block()
        for element in reversed(self.elements[1:]):
            element.parent.blocks += element.blocks
            element.parent.prose += element.prose

    def _add(self, text: str) -> None:
        _, _, in_link, hidden = self._stack[-1]
        if not hidden:
            self._parts.append(text)
            self._linked += len(text.strip()) if in_link else 0

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._stack[-1][1]
            link_chars = min(self._linked, len(text))
            element.blocks += 1
            element.prose += len(text) - link_chars
            self.blocks.append(Block(element, text, link_chars))
        self._parts, self._linked = [], 0

    def _depth(self, *tags: str) -> int:
        """Return the stack index of the innermost of these tags, or 0 if none is open."""
        return max(self._depths[tag][-1] for tag in tags)

    def _pop_to(self, depth: int) -> None:
        while 0 < depth < len(self._stack):
            self._depths[self._stack.pop()[0]].pop()

    def _is_inline_box(self, tag: str, raw_attrs: str) -> bool:
        if (
            tag not in _INLINE_CONTAINER_TAGS
            or self._stack[-1][0] not in _CONTAINER_TAGS
            or raw_attrs.endswith("/")
        ):
            return False
        return not (self._parts and self._parts[-1].strip()) and self._stands_apart(
            tag, attributes(raw_attrs)
        )

    def _open(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in _BLOCK_TAGS or self._is_inline_box(tag, raw_attrs)
        if is_block:
            self._close("p")
            if tag in _IMPLIED_END_TAGS:
                close_depth, scope_depth = (
                    self._depth(*tags) for tags in _IMPLIED_END_TAGS[tag]
                )
                self._pop_to(close_depth if close_depth > scope_depth else 0)
        if tag == "br":
            self._add(" ")
        if tag in _VOID_TAGS or (tag in _IGNORED_TAGS and raw_attrs.endswith("/")):
            return
        _, element, in_link, hidden = self._stack[-1]
        if is_block:
            element = Element(tag, attributes(raw_attrs) if raw_attrs else {}, element)
            self.elements.append(element)
        self._depths[tag].append(len(self._stack))
        in_link = in_link or (tag == "a" and "href" in raw_attrs.lower())
        self._stack.append(
            (
                tag,
                element,
                in_link,
                hidden or tag in _IGNORED_TAGS or _is_hidden(raw_attrs),
            )
        )

    def _close(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        is_block = tag in _BLOCK_TAGS or (
            depth > 0 and self._stack[depth][1] is not self._stack[depth - 1][1]
        )
        if is_block:
            self._end_block()
        if is_block or self._stack[depth][1] is self._stack[-1][1]:
            self._pop_to(depth)
