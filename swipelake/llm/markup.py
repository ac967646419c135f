"""Tokenize HTML into tags and text blocks in a single pass, tolerating malformed markup."""

import math
import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

WORD, LINKED_WORD, STRAY_WORD, FURNITURE = "#word", "#linked", "#stray", "#furniture"

# Elements that end a text block, split into text elements and page layout elements.
TEXT_BLOCKS = frozenset(
    "p br h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd figure figcaption".split()
)
LAYOUT_BLOCKS = frozenset(
    """html head body main article section div center hr header footer nav aside menu form fieldset
    dialog address details summary table caption thead tbody tfoot tr td th""".split()
)
_BLOCKS = TEXT_BLOCKS | LAYOUT_BLOCKS
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
_AUTO_CLOSING_ELEMENTS = frozenset("li dt dd td th tr option".split())
_LANDMARKS = ("article", "main")
# Treat a nested article as a user comment once the outer article has this many words of its own.
_COMMENTED_WORDS = 100

# Boilerplate around an article: these elements, and any whose class, id or role contains one of
# these words.
_BOILERPLATE_ELEMENTS = frozenset(
    "nav header footer aside menu form button select label dialog svg audio video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sidebar social sponsor sponsored subscribe topbar widget""".split()
)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s>])
            .*?(?:</(?P=raw)\s*>|\Z)
      | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)
            (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# A class such as `has-sidebar` describes the page layout, not the element itself.
_LAYOUT_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
# Truncate numeric character references to eight digits. That is already outside the Unicode range,
# and Python raises an error when parsing integers with thousands of digits.
_CODE_POINT = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    """A tag, or a block of `text` with `count` words that all share the same `feature`.

    A tag is `enclosed` if the page structure places it between text blocks of the same article.
    """

    feature: str
    count: int = 1
    text: str = ""
    enclosed: bool = False


@dataclass(slots=True)
class _LayoutElement:
    """A layout element and its token range. Siblings with the same tag and class share a `kind`."""

    kind: tuple
    depth: int
    start: int
    stop: float = math.inf

    def among(self, positions: list[int]) -> range:
        return range(
            bisect_left(positions, self.start), bisect_left(positions, self.stop)
        )


class _Layout:
    """Tracks a page's layout elements to infer article boundaries without semantic markup."""

    def __init__(self):
        self._open = [_LayoutElement((), depth=-1, start=-1)]
        self._boxes: list[_LayoutElement] = []
        self._kinds: dict[int, tuple] = {}
        self._titles: list[int] = []

    def enter(self, tag: str, attributes: str, depth: int, pos: int) -> None:
        kind = (
            self._open[-1].start,
            tag,
            dict(_ATTRIBUTE.findall(attributes)).get("class"),
        )
        self._open.append(_LayoutElement(kind, depth, pos))
        self._boxes.append(self._open[-1])

    def leave(self, depth: int, pos: int) -> None:
        while self._open[-1].depth >= depth:
            self._open.pop().stop = pos

    def add_block(self, pos: int, is_title: bool) -> None:
        self._kinds[pos] = self._open[-1].kind
        if is_title:
            self._titles.append(pos)

    def around_title(self, word_counts: dict[int, int]) -> list[int]:
        """Return block positions in the innermost element with a title and enough of the words.

        Later siblings of the same kind are included. Return an empty list if no element qualifies.
        """
        positions = list(word_counts)
        prefix_sums = list(accumulate(word_counts.values(), initial=0))
        for element in sorted(self._boxes, key=lambda element: -element.depth):
            span = element.among(positions)
            # A title with one paragraph may be just the article's intro, so require more words.
            threshold = prefix_sums[-1] / (4 if len(span) > 2 else 2)
            has_title = len(span) > 1 and element.among(self._titles)
            if (
                has_title
                and prefix_sums[span.stop] - prefix_sums[span.start] > threshold
            ):
                siblings = [
                    pos
                    for pos in positions[span.stop :]
                    if self._kinds[pos] == element.kind
                ]
                return positions[span.start : span.stop] + siblings
        return []

    def title_and_body(self, word_counts: dict[int, int]) -> list[int]:
        """Return block positions for the element kind with the most words and its preceding title."""
        words_by_kind = Counter()
        for pos, count in word_counts.items():
            words_by_kind[self._kinds[pos]] += count
        body_kind = max(words_by_kind, key=words_by_kind.get)
        body = [pos for pos in word_counts if self._kinds[pos] == body_kind]
        return [pos for pos in self._titles if pos in word_counts and pos < body[0]][
            -1:
        ] + body


class Page:
    """A parsed page: its `tokens` and the positions of the blocks `marked` up as its article.

    Scripts, styles and comments are dropped. Each boilerplate element collapses to a single token.
    """

    def __init__(self, html: str):
        self.tokens: list[Token] = []
        self._open: list[str] = []
        self._depths: Counter[str] = Counter()
        self._furniture_depth: int | None = None
        self._runs: list[str] = []
        self._linked = 0
        self._landmarks: dict[str, list[list[int]]] = {tag: [] for tag in _LANDMARKS}
        self._article_words = 0
        self._layout = _Layout()
        offset = 0
        for markup in _MARKUP.finditer(html):
            self._read_text(html[offset : markup.start()])
            offset = markup.end()
            if markup["closing"]:
                self._leave(markup["name"].lower())
            elif markup["name"]:
                self._enter(markup["name"].lower(), markup["attributes"].lower())
        self._read_text(html[offset:])
        self._end_block()
        self.marked = self._marked()

    def _read_text(self, text: str) -> None:
        if text and self._furniture_depth is None:
            self._runs.append(unescape(_CODE_POINT.sub(r"&#\1", text)))
            self._linked += len(self._runs[-1].strip()) if self._depths["a"] else 0

    def _end_block(self) -> None:
        if words := "".join(self._runs).split():
            text = " ".join(words)
            feature = LINKED_WORD if 3 * self._linked > 2 * len(text) else WORD
            # Estimate the word count from text length for languages written without spaces.
            self.tokens.append(Token(feature, max(len(words), len(text) // 10), text))
            if self._depths["article"] == 1:
                self._article_words += self.tokens[-1].count
            self._layout.add_block(
                len(self.tokens) - 1, is_title=self._depths["h1"] > 0
            )
            for tag in _LANDMARKS:
                if self._depths[tag]:
                    self._landmarks[tag][-1].append(len(self.tokens) - 1)
        self._runs, self._linked = [], 0

    def _enter(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
            if tag != "br":
                self._leave("p")
        if tag in _AUTO_CLOSING_ELEMENTS and self._open[-1:] == [tag]:
            self._leave(tag)
        if tag == "main":
            self._furniture_depth = None
        has_content = tag not in _VOID_ELEMENTS and not attributes.endswith(
            ('"/', "'/", " /")
        )
        if self._furniture_depth is None:
            is_boilerplate = has_content and self._is_furniture(tag, attributes)
            self.tokens.append(Token(FURNITURE if is_boilerplate else tag))
            self._furniture_depth = len(self._open) if is_boilerplate else None
        if has_content:
            if tag in _LANDMARKS and not self._depths[tag]:
                self._landmarks[tag].append([])
                self._article_words = 0
            if tag in LAYOUT_BLOCKS:
                self._layout.enter(tag, attributes, len(self._open), len(self.tokens))
            self._open.append(tag)
            self._depths[tag] += 1

    def _leave(self, tag: str) -> None:
        """Close the innermost open `tag` element and any unclosed elements inside it."""
        if tag in _BLOCKS:
            self._end_block()
        if not self._depths[tag]:
            return
        if self._furniture_depth is None:
            self.tokens.append(Token(tag))
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop()
            self._depths[closed_tag] -= 1
        self._layout.leave(len(self._open), len(self.tokens))
        if (
            self._furniture_depth is not None
            and len(self._open) <= self._furniture_depth
        ):
            self._furniture_depth = None

    def _is_furniture(self, tag: str, attributes: str) -> bool:
        if tag in ("html", "body", "main"):
            return False
        if (
            tag == "article"
            and self._depths[tag]
            and self._article_words >= _COMMENTED_WORDS
        ):
            return True
        indicators = {tag} & _BOILERPLATE_ELEMENTS
        for key, value in _ATTRIBUTE.findall(attributes):
            if (
                key == "hidden"
                or key == "style"
                and "display:none" in value.replace(" ", "")
            ):
                return True
            if key in ("class", "id", "role"):
                words = re.findall("[a-z]+", _LAYOUT_CLASS.sub("", value))
                indicators |= _BOILERPLATE_WORDS.intersection(words)
        # A header inside an article contains its title, so it is not boilerplate.
        return bool(indicators - {"header"} if self._depths["article"] else indicators)

    def _marked(self) -> list[int]:
        """Return block positions in the largest `<article>`, falling back to `<main>`.

        The element must contain over a quarter of the non-link words. Non-link blocks outside it
        are relabelled `STRAY_WORD`, and tags between those inside it are flagged as enclosed. If
        neither qualifies, the element around the title is used for labelling instead.
        """
        word_counts = {
            i: token.count
            for i, token in enumerate(self.tokens)
            if token.feature == WORD
        }

        def count_words(positions) -> int:
            return sum(word_counts.get(pos, 0) for pos in positions)

        candidates = (
            max(self._landmarks[tag], key=count_words, default=[]) for tag in _LANDMARKS
        )
        marked = next(
            (
                span
                for span in candidates
                if 4 * count_words(span) > count_words(word_counts)
            ),
            [],
        )
        blocks = marked or self._layout.around_title(word_counts)
        if article_counts := {
            pos: word_counts[pos] for pos in blocks if pos in word_counts
        }:
            for pos in word_counts.keys() - article_counts.keys():
                self.tokens[pos] = self.tokens[pos]._replace(feature=STRAY_WORD)
            self._enclose(
                list(article_counts)
                if marked
                else self._layout.title_and_body(article_counts)
            )
        return marked

    def _enclose(self, blocks: list[int]) -> None:
        for pos in range(blocks[0], blocks[-1]):
            if not self.tokens[pos].text:
                self.tokens[pos] = Token(self.tokens[pos].feature, enclosed=True)
