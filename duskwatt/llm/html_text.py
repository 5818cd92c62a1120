"""Main-text extraction from web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

Text blocks with the same root-to-leaf path of block-level tags have the same role in a page, so paths are scored rather
than blocks, and a one-word paragraph is classified along with its neighbours.

1. Aggregate: compute each path's non-link text length and punctuation count, in total and per parent element.
2. Combine: take their geometric mean, weighting the ratios double. Articles are concentrated; comments are scattered.
3. Smooth: propagate scores over the path tree, fully among headings, lists and tables, damped by layout containers.
4. Threshold: keep paths that score close to the best, unless they are mostly links.

Scores are weighted by markup hints: the headline's location, and article or boilerplate markers. If the headline is
inside an article or main element, everything outside is down-weighted as boilerplate.
Pages are processed independently, so no shuffle is needed.
"""

import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskwatt.llm.batches import map_slices
from duskwatt.llm.columns import null_to_empty
from duskwatt.llm.markup import Element, Outline

THRESHOLD = 0.45

# Tags, and words in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu"
    " breadcrumb breadcrumbs pagination header masthead topbar footer foot contentinfo copyright sidebar side aside"
    " complementary widget related share social newsletter subscribe signup login search cookie cookies consent notice"
    " alert popup modal dialog comment comments reply replies discussion".split()
)
# Boilerplate markers within compound names, such as "commentlist".
_BOILERPLATE_STEMS = re.compile(
    "comment(?!ary)|sidebar|footer|advert|cookie|newsletter|breadcrumb|disqus|nav$|^ad(?:box|slot|unit|sense|sby)"
)
# Words that mark a header as part of the article, and modifier classes that do not identify an element's role.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|tag|has|with|no)[-_]\S+")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = (
    frozenset("div section article main center".split()) | _BOILERPLATE_TAGS
)
_EMBEDDED_CONTENT_TAGS = frozenset("pre table blockquote figure".split())
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？؟،।]")
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")

_FURNITURE_WEIGHT = 0.01
_ARTICLE_WEIGHT = 4.0
_HEADLINE_WEIGHT = 4.0
_THROUGH_BOX = 0.25
_STORY_CHARACTERS, _STORY_SHARE = 100, 0.1
_MIN_SCORE = 1.0


@dataclass(eq=False)
class _Path:
    """A tag path, with aggregate statistics for its text blocks."""

    parent: "_Path | None" = None
    tag: str = "html"
    is_box: bool = False
    in_article: bool = False
    in_headed: bool = False
    furniture: int = 0
    nearness: float = 1.0
    elements: int = 0
    length: int = 0
    linked: int = 0
    punctuation: int = 0
    holders: set = field(default_factory=set)
    score: float = 0.0

    def fused(self) -> float:
        prose_length = self.length - self.linked
        num_parents = max(len(self.holders), 1)
        totals = prose_length * (1 + self.punctuation)
        ratios = prose_length / num_parents * (1 + self.punctuation / num_parents)
        weight = (
            self.nearness
            * _FURNITURE_WEIGHT**self.furniture
            * (_ARTICLE_WEIGHT if self.in_article else 1)
        )
        return (totals * ratios**2) ** (1 / 6) * weight

    def is_prose(self) -> bool:
        """Return whether the path is mostly non-link text, an `h1`, or a paragraph or heading within an article."""
        is_article_text = self.in_article and (
            self.tag == "p" or self.tag in _HEADING_TAGS
        )
        return 2 * self.linked <= self.length or self.tag == "h1" or is_article_text

    def passed_up(self) -> float:
        """Return the score propagated to the parent. Repeated containers act as its sections, so are not damped."""
        return self.score * (_THROUGH_BOX if self.is_box and self.elements == 1 else 1)


def _find_headline_and_article(page: Outline) -> tuple[Element | None, Element | None]:
    """Return the `h1` closest to a substantial share of the page's prose, and the element that contains both."""
    headlines = [
        element for element in page.elements if element.tag == "h1" and element.blocks
    ]
    if not headlines:
        return None, None
    min_prose_length = max(headline.prose for headline in headlines) + max(
        _STORY_CHARACTERS, _STORY_SHARE * page.root.prose
    )
    nearest_article = {page.root: (0, page.root)}
    for element in page.elements[1:]:
        distance, article = nearest_article[element.parent]
        nearest_article[element] = (
            (0, element)
            if element.prose >= min_prose_length
            else (distance + 1, article)
        )
    headline = min(reversed(headlines), key=lambda el: nearest_article[el][0])
    return headline, nearest_article[headline][1]


def _find_h1_containers(page: Outline) -> set[Element]:
    """Return the innermost article or main element enclosing each `h1`."""
    nearest_landmark = {page.root: None}
    for element in page.elements[1:]:
        is_landmark = {element.tag, element.attributes.get("role")} & {
            "article",
            "main",
        }
        nearest_landmark[element] = (
            element if is_landmark else nearest_landmark[element.parent]
        )
    return {
        nearest_landmark[element]
        for element in page.elements
        if element.tag == "h1" and element.blocks
    } - {None}


def _find_wrapper_divs(page: Outline) -> set[Element]:
    """Return the non-layout `div`s: those that only wrap embedded content or one paragraph in a series."""
    wrapped = [
        el
        for el in page.elements[1:]
        if el.parent.tag == "div" and el.blocks == el.parent.blocks > 0
    ]
    paragraph_wrappers = [el.parent for el in wrapped if el.tag == "p"]
    wrapper_counts = Counter(wrapper.parent for wrapper in paragraph_wrappers)
    prose_lengths = Counter()
    for wrapper in paragraph_wrappers:
        prose_lengths[wrapper.parent] += wrapper.prose
    repeated_wrappers = {
        el
        for el in paragraph_wrappers
        if wrapper_counts[el.parent] > 1
        and 2 * prose_lengths[el.parent] > el.parent.prose
    }
    return repeated_wrappers | {
        el.parent for el in wrapped if el.tag in _EMBEDDED_CONTENT_TAGS
    }


def _extract_name_words(tag: str, attrs: dict[str, str]) -> frozenset[str]:
    """Return the words in an element's class, role and id. Heading ids are ignored, as they just repeat the text."""
    attr_names = ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
    attr_text = " ".join(attrs.get(name, "") for name in attr_names)
    return frozenset(
        map(str.lower, _NAME_WORDS.findall(_MODIFIER_CLASS_PATTERN.sub("", attr_text)))
    )


def _find_boilerplate_markers(words: frozenset[str]) -> set[str]:
    markers = {
        word
        for word in words
        if word in _BOILERPLATE_WORDS or _BOILERPLATE_STEMS.search(word)
    }
    return markers - {"header"} if words & _ARTICLE_WORDS else markers


def _is_boilerplate(element: Element, words: frozenset[str], parent: _Path) -> bool:
    markers = _find_boilerplate_markers(words | ({element.tag} & _BOILERPLATE_TAGS))
    # A header inside an article contains its headline, while a nested article is treated as a comment.
    if parent.in_article or parent.in_headed:
        markers.discard("header")
    return bool(markers) or (parent.in_article and element.tag == "article")


def _aggregate_paths(page: Outline, article: Element | None) -> dict[Element, _Path]:
    """Map each element to its tag path and aggregate text statistics per path.

    Path segments are keyed by tag and, for containers, by name words. Each unnamed layout container gets its own.
    """
    article_ancestors, ancestor = set(), article
    while ancestor:
        article_ancestors.add(ancestor)
        ancestor = ancestor.parent
    path_by_element = {page.root: _Path()}
    effective_element = {None: None, page.root: page.root}
    path_by_key = {}
    wrappers = _find_wrapper_divs(page)
    h1_containers = _find_h1_containers(page)
    for element in page.elements[1:]:
        parent = path_by_element[element.parent]
        tag = element.tag
        words = (
            _extract_name_words(tag, element.attributes)
            if element.attributes
            else frozenset()
        )
        # On an element that contains the article, a name such as "sidebar-left" indicates layout, not boilerplate.
        relevant_words = (
            words & {"header"}
            if element in article_ancestors and len(words) > 1
            else words
        )
        is_boilerplate = _is_boilerplate(element, relevant_words, parent)
        if element in wrappers and not is_boilerplate:
            path_by_element[element], effective_element[element] = (
                parent,
                effective_element[element.parent],
            )
            continue
        is_layout = tag in ("div", "td") and element.blocks > 1
        is_container = is_layout or tag in _CONTAINER_TAGS
        key = (
            parent,
            tag,
            is_boilerplate,
            element in h1_containers,
            element if is_layout and not words else is_container and words,
        )
        if key not in path_by_key:
            is_damped = is_container and not parent.in_article
            in_article = parent.in_article or tag == "article"
            proximity_weight = (
                _HEADLINE_WEIGHT
                if element is article
                else parent.nearness ** (0.5 if is_damped else 1)
            )
            in_h1_container = parent.in_headed or element in h1_containers
            path_by_key[key] = _Path(
                parent,
                tag,
                is_damped,
                in_article,
                in_h1_container,
                parent.furniture + is_boilerplate,
                proximity_weight,
            )
        path_by_element[element], effective_element[element] = path_by_key[key], element
        path_by_key[key].elements += 1
    for block in page.blocks:
        path = path_by_element[block.element]
        path.length += len(block.text)
        path.linked += block.linked
        path.punctuation += len(_PUNCTUATION.findall(block.text))
        path.holders.add(effective_element[block.element.parent])
    return path_by_element


def _score_paths(paths: list[_Path]) -> None:
    """Score each path as the sum of all `fused` scores, damped by the containers between. Parents must come first."""
    for path in reversed(paths):
        path.score += path.fused()
        if path.parent:
            path.parent.score += path.passed_up()
    for path in paths[1:]:
        path.score += (path.parent.score - path.passed_up()) * (
            _THROUGH_BOX if path.is_box else 1
        )


def html_to_main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text of one page, with one content block per line."""
    page = Outline(
        html,
        stands_apart=lambda tag, attrs: bool(
            _find_boilerplate_markers(_extract_name_words(tag, attrs))
        ),
    )
    headline, article = _find_headline_and_article(page)
    path_by_element = _aggregate_paths(page, article)
    paths = list(dict.fromkeys(path_by_element.values()))
    if (
        headline
        and path_by_element[headline].in_headed
        and not path_by_element[headline].furniture
    ):
        for path in paths:
            path.furniture += not path.in_headed
    _score_paths(paths)
    best_path = max(paths, key=lambda path: path.score * path.fused() ** 0.5)
    content_paths = {
        path
        for path in paths
        if path.score >= max(threshold * best_path.score, _MIN_SCORE)
        and path.furniture <= best_path.furniture
        and path.is_prose()
    }
    # Add the headline explicitly: it is too short to score well and is often in a separate container from the body.
    is_content_headline = headline and (
        best_path.nearness > 1 or headline.parent is page.root
    )
    if (
        content_paths
        and is_content_headline
        and path_by_element[headline].furniture <= best_path.furniture
    ):
        content_paths.add(path_by_element[headline])
    return "\n".join(
        block.text
        for block in page.blocks
        if path_by_element[block.element] in content_paths
    )


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return each row's `page_id`, `url` and main `text`, parsing its full `html` however long, nested or malformed.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines. Pages with null html or only boilerplate produce an empty string.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        return {
            "text": [
                html_to_main_text(html, threshold) for html in batch["html"].to_pylist()
            ]
        }

    input_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        null_to_empty("html").alias("html"),
    )
    return map_slices(
        input_df, "html", extract_batch, "page_id long, url string, text string"
    )
