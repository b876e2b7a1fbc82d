"""Extract text from HTML as one line per text block, with an empty line at each layout break."""

import html
import re
from collections import Counter
from collections.abc import Container
from typing import NamedTuple

# Tags grouped by layout role. All other tags are inline and do not break the line.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_TEXT_BLOCK_TAGS = set(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre summary "
    "tbody tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = set(
    "article aside body center details dialog div fieldset footer form header main menu nav section table td".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
# Maps an open element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": (_TEXT_BLOCK_TAGS | _CONTAINER_TAGS) - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "a": {"a"},
}
# These are closed at any nesting depth, so boilerplate that is unclosed or wraps the page cannot hide an article.
_ANCESTOR_CLOSED_BY = {
    "p": _IMPLICITLY_CLOSED_BY["p"],
    "nav": {"article", "main"},
    "header": {"main"},
    "form": {"article", "main", "h1"},
}

# Words in a class, id or role that indicate boilerplate, followed by those that only describe the page or its topic.
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer "
    "gdpr header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
_LAYOUT_WORDS = {"category", "enabled", "has", "no", "tag", "with", "without"}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
# An element named with one of these words, such as "content-sidebar-wrap", may also wrap the article.
_WRAPPER_WORDS = {"container", "content", "layout", "wrap", "wrapper"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Minimum length for a block to count as body text rather than a byline or short summary.
_PARAGRAPH_CHARS = 200

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | !\[CDATA\[.*?(?:\]\]>|\Z)
           | (/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
# Python rejects integers with thousands of digits, and no valid code point has more than seven.
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """A block's ``text``, link character count (``linked``), 1-based ``article`` number and container ``depth``."""

    text: str
    linked: int = 0
    article: int = 0
    depth: int = 0
    is_heading: bool = False


class _Element(NamedTuple):
    """Parser state for an open element, including state inherited from its ancestors."""

    name: str = ""
    is_furniture: bool = False
    is_link: bool = False
    is_heading: bool = False
    article: int = 0
    depth: int = 0
    first_line: int = 0
    number: int = 0
    may_wrap: bool = False


def strip_markup(page: str) -> list[Line]:
    """Extract a page's text lines, skipping scripts, styles, comments and boilerplate elements.

    Malformed HTML is handled as in a browser where that is cheap: an end tag also closes any unclosed
    descendants, an unmatched end tag is ignored, and a lone ``<`` is treated as text.

    If no headline remains, boilerplate elements that have wrapper-like names and enclose a headline are
    kept, provided that they contain more body text than the rest of the page.
    """
    reader = _LineReader()
    lines = _parse_html(page, reader)
    if not reader.possible_wrappers or any(line.is_heading for line in lines):
        return lines
    fallback_lines = _parse_html(page, _LineReader(reader.possible_wrappers))
    return (
        fallback_lines
        if _count_body_chars(fallback_lines) > 2 * _count_body_chars(lines)
        else lines
    )


def count_non_link_chars(lines: list[Line]) -> int:
    """Count the characters in ``lines`` that are not link text."""
    return sum(max(len(line.text) - line.linked, 0) for line in lines)


def _count_body_chars(lines: list[Line]) -> int:
    return count_non_link_chars([line for line in lines if not line.is_heading])


def _parse_html(page: str, reader: "_LineReader") -> list[Line]:
    position = 0
    while markup := _MARKUP.search(page, position):
        reader.add_text(page[position : markup.start()])
        position = markup.end()
        closing_slash, tag, raw_attrs = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            reader.close(tag)
        elif tag in _RAW_TEXT_END:
            position = (
                position
                if raw_attrs.endswith("/")
                else _RAW_TEXT_END[tag].search(page, position).end()
            )
        else:
            reader.open(tag, raw_attrs)
    reader.add_text(page[position:])
    return reader.finish()


class _LineReader:
    """Collect text lines. Elements are numbered as they open; ``wrapper_ids`` skip the boilerplate name check."""

    def __init__(self, wrapper_ids: Container[int] = ()) -> None:
        self.possible_wrappers: set[int] = set()
        self._wrappers = wrapper_ids
        self._n_elements = self._last_headline = self._last_reply = 0
        self._headed_article = self._told_article = 0
        self._ends_in_title = False
        self._lines: list[Line] = []
        self._breaks: dict[int, int] = {}
        self._open = [_Element()]
        self._n_open: Counter[str] = Counter()
        self._n_articles = 0
        self._parts: list[str] = []
        self._linked = 0

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].is_furniture:
            text = (
                html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            self._linked += len(text.strip()) if self._open[-1].is_link else 0

    def open(self, tag: str, raw_attrs: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].name, ()):
            self.close(self._open[-1].name)
        for ancestor, closed_by in _ANCESTOR_CLOSED_BY.items():
            if tag in closed_by and self._n_open[ancestor]:
                self.close(ancestor)
        self._end_line_at(tag)
        if tag in _VOID_TAGS or (
            tag not in _CONTAINER_TAGS and tag != "a" and raw_attrs.endswith("/")
        ):
            return
        parent = self._open[-1]
        attrs = {
            key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        is_article = tag in ("article", "main") or attrs.get("role") in (
            "article",
            "main",
        )
        opens_article = is_article and not self._n_open["article"]
        self._n_articles += opens_article
        self._n_open[tag] += 1
        self._n_elements += 1
        if tag == "h1":
            self._last_headline = self._n_elements
        # Treat a nested article as a user comment if the enclosing article already has a headline and body text.
        if (
            is_reply := tag == "article"
            and not opens_article
            and self._told_article == parent.article
        ):
            self._last_reply = self._n_elements
        is_exempt = (
            self._n_elements in self._wrappers
            or self._n_open["pre"]
            or self._n_open["code"]
        )
        name_words = (
            set()
            if is_exempt
            else _find_boilerplate_name_words(tag, attrs, in_article=parent.article > 0)
        )
        is_boilerplate = (
            is_reply
            or bool(name_words)
            or _is_boilerplate(tag, attrs, in_article=parent.article > 0)
        )
        self._open.append(
            _Element(
                tag,
                is_furniture=is_boilerplate or (parent.is_furniture and tag != "main"),
                is_link=(tag == "a" and "href" in attrs) or parent.is_link,
                is_heading=tag == "h1" or parent.is_heading,
                article=self._n_articles if opens_article else parent.article,
                depth=parent.depth + (tag in _CONTAINER_TAGS),
                first_line=len(self._lines),
                number=self._n_elements,
                may_wrap=bool(name_words)
                and (is_article or bool(name_words & _WRAPPER_WORDS)),
            )
        )

    def close(self, tag: str) -> None:
        self._end_line_at(tag)
        remaining = self._n_open[tag] - 1
        while self._n_open[tag] > remaining >= 0:
            element = self._open.pop()
            self._n_open[element.name] -= 1
            if element.may_wrap and self._last_headline > element.number:
                self.possible_wrappers.add(element.number)
            # Drop the heading of a comment section when it is the only line left.
            if (
                self._last_reply > element.number
                and len(self._lines) == element.first_line + 1
                and self._ends_in_title
            ):
                self._lines.pop()
                self._ends_in_title = False
            if (
                element.name in _CONTAINER_TAGS
                and len(self._lines) > element.first_line
            ):
                self._frame(element)

    def finish(self) -> list[Line]:
        self._end_line_at("body")
        while len(self._open) > 1:
            self.close(self._open[-1].name)
        lines = []
        for line_idx, line in enumerate(self._lines):
            lines += (
                [Line("", depth=self._breaks[line_idx]), line]
                if line_idx in self._breaks
                else [line]
            )
        return lines

    def _frame(self, container: _Element) -> None:
        """Add layout breaks around a multi-block container, or treat a single-block container as a paragraph."""
        if len(self._lines) - container.first_line > 1:
            for boundary in (container.first_line, len(self._lines)):
                self._breaks[boundary] = min(
                    self._breaks.get(boundary, container.depth), container.depth - 1
                )
        else:
            self._lines[-1] = self._lines[-1]._replace(depth=container.depth - 1)

    def _end_line_at(self, tag: str) -> None:
        if tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS:
            element = self._open[-1]
            if text := " ".join("".join(self._parts).split()):
                self._lines.append(
                    Line(
                        text,
                        self._linked,
                        element.article,
                        element.depth,
                        element.is_heading,
                    )
                )
                self._ends_in_title = element.name in _HEADING_TAGS
                if element.is_heading:
                    self._headed_article = element.article
                elif (
                    element.article == self._headed_article
                    and len(text) >= _PARAGRAPH_CHARS
                ):
                    self._told_article = element.article
            self._parts, self._linked = [], 0


def _is_boilerplate(tag: str, attrs: dict[str, str], in_article: bool) -> bool:
    """Check whether an element is hidden or has a boilerplate tag. An article's header is kept for its headline."""
    if tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article):
        return True
    if not attrs or tag in ("html", "body", "main"):
        return False
    return "hidden" in attrs or bool(_INVISIBLE_STYLE.search(attrs.get("style", "")))


def _find_boilerplate_name_words(
    tag: str, attrs: dict[str, str], in_article: bool
) -> set[str]:
    """Return the words of the first class, id or role that marks the element as boilerplate, or an empty set."""
    if not attrs or tag in ("html", "body", "main"):
        return set()
    for label in " ".join(
        attrs.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = {
            word.lower() for word in _NAME_WORD.findall(f"{label} {label.lower()}")
        }
        if in_article or words & _ARTICLE_WORDS:
            words.discard("header")
        # A heading's id is derived from its text, so it may contain boilerplate words by coincidence.
        is_anchor = (
            tag in _HEADING_TAGS
            and label == attrs.get("id")
            and not words <= _BOILERPLATE_WORDS | {"title"}
        )
        if words & _BOILERPLATE_WORDS and not words & _LAYOUT_WORDS and not is_anchor:
            return words
    return set()
