"""Strip HTML markup and split a page's text into lines, one per block.

Pages are minified, so line breaks in the source carry no information. Instead, blank lines are inserted at layout
region boundaries, as they would be in hand-written markup. Elements marked as boilerplate produce no lines.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

# HTML tags grouped by their role in the layout.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# A higher rank is a stronger signal that the element contains the main content.
CONTENT_RANKS = {"main": 1, "article": 2}
ARTICLE_TAGS = frozenset(CONTENT_RANKS)
REGION_TAGS = frozenset("center div section td".split())
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
STRUCTURED_TAGS = PROSE_TAGS | frozenset("dl figure li table".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BLOCK_TAGS = (
    ARTICLE_TAGS
    | REGION_TAGS
    | PROSE_TAGS
    | frozenset(
        "address aside body br caption dd details dl dt fieldset figcaption figure footer form header hr li nav ol "
        "summary table th tr ul".split()
    )
)
# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer foot footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing side sidebar social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# A name such as "has-sidebar" or "category-social" describes the page rather than the element itself.
MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())
# A form is boilerplate unless it contains so much of the text that it must be wrapping the whole page.
WRAPPER_FORM_CHARS = 500
WRAPPER_FORM_FACTOR = 10
# Wrappers are nested and therefore similar in size, whereas a masthead has less than this fraction of their text.
WRAPPER_RATIO = 0.1

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))"""
    r"""|(?P<closing>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Line(NamedTuple):
    text: str
    # Highest ``CONTENT_RANKS`` value among the enclosing elements, 0 if there is none, or -1 inside a form.
    rank: int
    # True if the text is directly inside a region rather than a paragraph, heading or list.
    is_loose: bool


BLANK_LINE = Line("", -1, False)


class _Element(NamedTuple):
    name: str
    hidden: bool
    rank: int
    in_prose: bool
    in_link: bool
    first_line: int
    # Counts of the elements and non-link characters preceding this element, including hidden ones.
    number: int
    first_character: int


def extract_page_lines(page: str, region_gap: int) -> list[Line]:
    """Return a page's lines, with ``region_gap`` blank lines around each article or multi-block region."""
    layout = _build_layout(page, wrappers=set())
    if wrappers := layout.misnamed_wrappers():
        layout = _build_layout(page, wrappers)
    form_chars = sum(len(line.text) for line in layout.lines if line.rank < 0)
    non_form_chars = sum(len(line.text) for line in layout.lines) - form_chars
    is_form_wrapped = form_chars > max(
        WRAPPER_FORM_CHARS, WRAPPER_FORM_FACTOR * non_form_chars
    )
    # The page title starts a region and is grouped with the content that follows it.
    borders = (
        layout.borders
        if layout.title is None
        else layout.borders - {layout.title + 1} | {layout.title}
    )
    lines = []
    for index, line in enumerate(layout.lines):
        if line.rank >= 0 or is_form_wrapped:
            lines += [BLANK_LINE] * (region_gap if index in borders else 0) + [
                line._replace(rank=max(line.rank, 0))
            ]
    return lines


def _build_layout(page: str, wrappers: set[int]) -> "_Layout":
    layout, position = _Layout(wrappers), 0
    while tag := _MARKUP.search(page, position):
        layout.add_text(page[position : tag.start()])
        position = tag.end()
        name = (tag["name"] or "").lower()
        if tag["closing"]:
            layout.close(name)
        elif name in RAW_TEXT_TAGS and not tag["attributes"].endswith("/"):
            position = _RAW_TEXT_END[name].search(page, position).start()
        elif name and name not in RAW_TEXT_TAGS:
            layout.open(name, tag["attributes"])
    layout.add_text(page[position:])
    layout.end_line()
    return layout


class _Layout:
    """Tracks open elements leniently, like a browser: unmatched end tags are ignored and missing ones are implied."""

    def __init__(self, wrappers: set[int]):
        # Sequence numbers of the elements exempt from boilerplate keyword matching.
        self.wrappers = wrappers
        # Character count of each hidden element that contains a landmark (<h1> or <main>), keyed by sequence number.
        self.hidden_sizes: dict[int, int] = {}
        self.elements = self.characters = self.last_landmark = 0
        self.lines: list[Line] = []
        # Indices of the lines that follow a region boundary.
        self.borders: set[int] = set()
        self.title: int | None = None
        self.stack = [_Element("", False, 0, False, False, 0, 0, 0)]
        self.open_names: Counter[str] = Counter()
        self.fragments: list[str] = []
        self.link_characters = 0

    def add_text(self, source: str) -> None:
        parent = self.stack[-1]
        self.characters += 0 if parent.in_link else len(source.strip())
        if source and not parent.hidden:
            text = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", source)
            )
            self.fragments.append(text)
            self.link_characters += (
                len("".join(text.split()))
                if parent.in_link and not parent.in_prose
                else 0
            )

    def end_line(self) -> None:
        if not self.fragments:
            return
        text = " ".join("".join(self.fragments).split())
        # Outside paragraphs and headings, lines with high link density are dropped as navigation.
        if 3 * self.link_characters < 2 * (len(text) - text.count(" ")):
            is_loose = not any(self.open_names[name] for name in STRUCTURED_TAGS)
            self.lines.append(Line(text, self.stack[-1].rank, is_loose))
            if self.open_names["h1"] and self.title is None:
                self.title = len(self.lines) - 1
        self.fragments, self.link_characters = [], 0

    def open(self, name: str, attributes: str) -> None:
        if name == "br":
            self.end_line()
        elif name in BLOCK_TAGS:
            self.close("p")
        if (
            name == "a"
            or name in ("dd", "dt", "li", "td", "th")
            and self.stack[-1].name == name
        ):
            self.close(name)
        if name in VOID_TAGS or name == "svg" and attributes.endswith("/"):
            return
        parent = self.stack[-1]
        self.open_names[name] += 1
        self.elements += 1
        if name in ("h1", "main"):
            self.last_landmark = self.elements
        self.stack.append(
            _Element(
                name,
                parent.hidden
                or _is_boilerplate(
                    name, attributes, parent.rank > 0, self.elements in self.wrappers
                ),
                -1 if name == "form" else max(parent.rank, CONTENT_RANKS.get(name, -1)),
                parent.in_prose or name in PROSE_TAGS,
                parent.in_link or name == "a" and "href" in attributes.lower(),
                len(self.lines),
                self.elements,
                self.characters,
            )
        )
        if name in ARTICLE_TAGS and not self.stack[-1].hidden:
            self.borders.add(len(self.lines))

    def close(self, name: str) -> None:
        if name in BLOCK_TAGS:
            self.end_line()
        while self.open_names[name]:
            # Closing an inline element does not close a block that was opened inside it.
            if (
                name not in BLOCK_TAGS
                and name not in BOILERPLATE_TAGS
                and self.stack[-1].name in BLOCK_TAGS
            ):
                return
            element = self.stack.pop()
            self.open_names[element.name] -= 1
            self._measure(element)
            size = len(self.lines) - element.first_line
            if (
                size > 0
                and element.name in ARTICLE_TAGS
                or size > 1
                and element.name in REGION_TAGS
                and element.rank <= 0
            ):
                self.borders |= {element.first_line, len(self.lines)}
            if element.name == name:
                return

    def misnamed_wrappers(self) -> set[int]:
        """Find wrappers misclassified as boilerplate because of a name such as "sidebar-layout" or "comments-open".

        Applies only if no title or article was extracted. A wrapper must contain a landmark and more text than the
        extracted lines do.
        """
        if self.title is not None or any(
            line.rank == CONTENT_RANKS["article"] for line in self.lines
        ):
            return set()
        for unclosed in self.stack:
            self._measure(unclosed)
        extracted_chars = sum(len(line.text) for line in self.lines)
        threshold = max(
            extracted_chars, WRAPPER_RATIO * max(self.hidden_sizes.values(), default=0)
        )
        return {
            number for number, size in self.hidden_sizes.items() if size > threshold
        }

    def _measure(self, element: _Element) -> None:
        if element.hidden and element.number <= self.last_landmark:
            self.hidden_sizes[element.number] = (
                self.characters - element.first_character
            )


def _is_boilerplate(
    name: str, attributes: str, in_article: bool, is_wrapper: bool
) -> bool:
    """Return whether an element is boilerplate. A header inside an article is kept because it holds the title."""
    if name in BOILERPLATE_TAGS or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main"):
        return False
    for key, value in _ATTRIBUTE.findall(attributes):
        key = key.lower()
        if key == "hidden" or key == "style" and _INVISIBLE.search(value):
            return True
        for label in (
            value.split() if key in ("class", "id", "role") and not is_wrapper else ()
        ):
            words = {part.lower() for part in _NAME_PART.findall(label)}
            if not words & MODIFIER_KEYWORDS and (
                words & BOILERPLATE_KEYWORDS or "header" in words and not in_article
            ):
                return True
    return False
