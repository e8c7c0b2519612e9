"""Parse possibly malformed HTML into text blocks annotated with their position in the DOM."""

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by their role in text extraction.
_HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
_BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
_HIDDEN_TAGS = _name_set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_INLINE_TAGS = _name_set(
    "a abbr b cite code em font i label mark q s small span strong sub sup time u"
)
_IMPLICITLY_CLOSED_TAGS = _name_set("a dd dt li td th tr")
_BLOCK_TAGS = (
    _HEADINGS
    | _BOILERPLATE_TAGS
    | _name_set(
        "address article blockquote body caption center dd details div dl dt fieldset figcaption figure"
        " hr html li main ol p pre section summary table td th tr ul"
    )
)
# Class, id and role keywords that indicate boilerplate around the article.
_COMMENT_NAMES = _name_set("comment commentlist comments disqus replies reply respond")
_BOILERPLATE_NAMES = _COMMENT_NAMES | _name_set(
    "ad adbox ads adslot advert adverts advertisement advertising aside banner breadcrumb"
    " breadcrumbs complementary consent contentinfo cookie cookiebar cookies copyright dialog foot"
    " footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup promo recommended related share sharing side sidebar signup social sponsor sponsored"
    " subscribe toolbar topbar"
)
# Keywords that indicate the article itself, or a wrapper that may contain it.
_ARTICLE_NAMES = _name_set("article content entry main post story")
_WRAPPER_NAMES = _ARTICLE_NAMES | _name_set("container form layout page wrap wrapper")
_STATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|is|no|tag|with)[-_]\S*|\S*[-_](?:closed|enabled|free|open)(?!\S))"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python's int() rejects thousands of digits, and eight digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# How strongly the markup signals main content, from weakest to strongest.
UNMARKED, NAMED, IN_MAIN, IN_ARTICLE = range(4)


@dataclass(frozen=True, slots=True)
class Block:
    """The text between two block boundaries, with whitespace collapsed."""

    text: str
    link_density: float
    tag: str
    furniture: bool
    region: int
    article: int  # index of the enclosing `article` element; 0 if none
    depth: int  # depth of the block's element in the DOM tree
    fork: int  # depth of the lowest common ancestor with the previous block
    lead: bool  # whether the block is in an article's own header
    suspect: int  # index of the enclosing element whose name only hints at boilerplate; 0 if none
    claims_text: (
        bool  # whether the suspect element is a `section` or has a content-like name
    )

    @property
    def heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.tag in _HEADINGS


class _Element(NamedTuple):
    tag: str = ""
    unseen: bool = False
    furniture: bool = False
    lead: bool = False
    link: bool = False
    depth: int = 1
    block_tag: str = ""
    block_depth: int = 1
    region: int = UNMARKED
    article: int = 0
    marked: bool = (
        False  # its own tag or names indicate boilerplate other than comments
    )
    doubtful: bool = False  # its tag or names could also indicate an article wrapper
    suspect: int = 0
    claims_text: bool = False


class _NameHints(NamedTuple):
    """Signals derived from an element's class, id and role."""

    furniture: frozenset[str] = (
        frozenset()
    )  # keywords that clearly indicate boilerplate
    hints: bool = False  # has a boilerplate keyword, which may just describe its topic
    content: bool = False  # named as content, but not necessarily the article's
    declares: bool = False  # named as the article
    frames: bool = False  # may be a wrapper around the article


class _Progress(NamedTuple):
    n_elements: int
    n_chars: int  # excludes link text
    n_openings: int  # `article` and `h1` elements


def parse_blocks(html: str) -> list[Block]:
    """Return the visible text blocks of `html` in document order.

    As in a browser, a marked section is treated as a comment, and an unterminated tag or comment
    hides the remaining input. Closing the parser would instead reparse that input from every `<`,
    in quadratic time.

    Some pages are entirely inside a form, a `content-sidebar-wrap` or an unclosed menu. Such an
    element is treated as a wrapper rather than boilerplate if it contains a headline or an article
    and most of the text, and no article is declared elsewhere.
    """
    sanitized = _OVERLONG_REFERENCE.sub(r"&#\1", html.replace("<![", "<!"))
    parser = _BlockParser()
    blocks = parser.read(sanitized)
    if any(block.region >= IN_MAIN and not block.furniture for block in blocks):
        return blocks
    wrappers = {
        index
        for index, n_chars in parser.holders.items()
        if 2 * n_chars > parser.n_chars
    }
    return _BlockParser(wrappers).read(sanitized) if wrappers else blocks


class _BlockParser(HTMLParser):
    """HTML parser that collects text blocks, indexing elements in the order they open.

    Elements whose index is in `wrappers` are never boilerplate based on their own tag or names.
    """

    def __init__(self, wrappers: Container[int] = ()):
        super().__init__()
        self.frames = wrappers
        self.blocks: list[Block] = []
        self.holders: dict[int, int] = (
            {}
        )  # character count of each candidate wrapper, by index
        self.marks: list[_Progress] = (
            []
        )  # counters at the start of each open, marked element
        self.open, self.n_open = [_Element()], Counter()
        self.pieces = []
        self.n_link_chars = 0
        self.after_break = False
        self.origin, self.shallowest = None, 0
        self.n_elements = self.n_chars = self.n_openings = 0

    def read(self, html: str) -> list[Block]:
        self.feed(f"{html} ")  # the space terminates a trailing character reference
        self.end_block()
        while self.marks:
            self._pop(cut_short=True)
        return self.blocks

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            if self.after_break:
                self.end_block()
            self.pieces.append(" ")
            self.after_break = True
            return
        if tag in _BLOCK_TAGS and not self.open[-1].unseen:
            self.end_block()
            self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self.open[-1].tag == tag:
            self._close(tag)
        if tag not in _VOID_TAGS:
            self._push(tag, dict(attrs))

    def handle_endtag(self, tag):
        self._close(tag)
        if tag in _BLOCK_TAGS and not self.open[-1].unseen:
            self.end_block()

    def handle_data(self, data):
        element = self.open[-1]
        if element.unseen:
            return
        self.pieces.append(data)
        if visible := data.strip():
            self.origin = self.origin or (element, self.shallowest)
            self.n_link_chars += len(visible) * element.link
            self.n_chars += len(visible) * (not element.link)
            self.after_break, self.shallowest = False, len(self.open)

    def end_block(self):
        if self.origin:
            element, ancestor_depth = self.origin
            text = " ".join("".join(self.pieces).split())
            link_density = min(self.n_link_chars / len(text), 1.0)
            position = (
                element.region,
                element.article,
                element.block_depth,
                ancestor_depth,
            )
            signals = element.lead, element.suspect, element.claims_text
            block_type = element.block_tag, element.furniture
            self.blocks.append(
                Block(text, link_density, *block_type, *position, *signals)
            )
        self.pieces, self.n_link_chars, self.after_break, self.origin = (
            [],
            0,
            False,
            None,
        )

    def _close(self, tag: str) -> None:
        """Close the innermost `tag` and any unclosed elements inside it."""
        while self.n_open.get(tag):
            is_descendant = self.open[-1].tag != tag
            self._pop(cut_short=is_descendant)
            if not is_descendant:
                self.shallowest = min(self.shallowest, len(self.open))
                break

    def _push(self, tag: str, attrs: dict[str, str | None]) -> None:
        self.n_elements += 1
        element = _create_child_element(
            self.open[-1], tag, attrs, self.n_elements, self.n_elements in self.frames
        )
        self.open.append(element)
        self.n_open[tag] += 1
        if element.marked:
            self.marks.append(_Progress(self.n_elements, self.n_chars, self.n_openings))
        self.n_openings += tag in ("article", "h1")

    def _pop(self, cut_short: bool) -> None:
        element = self.open.pop()
        self.n_open[element.tag] -= 1
        if element.marked:
            start = self.marks.pop()
            if (element.doubtful or cut_short) and self.n_openings > start.n_openings:
                self.holders[start.n_elements] = self.n_chars - start.n_chars


@lru_cache(maxsize=4096)
def _parse_name_hints(classes: str, anchor: str) -> _NameHints:
    """Derive hints from an element's names. `anchor` is an id that may only be a link target.

    A name is classified by its last word, as in `left-sidebar`, ignoring wrapper keywords. An
    earlier keyword is ambiguous, as in `side-effects`, unless a second keyword confirms it.
    Similarly, `widget-content` is the content of something other than the article.
    """
    boilerplate_names = set()
    has_hint = False
    is_content = False
    is_article = False
    may_wrap = False
    for name in _STATE_CLASS_PATTERN.sub("", f"{classes} {anchor}").split():
        words = list(map(str.lower, _NAME_WORD.findall(name)))
        non_wrapper_words = [word for word in words if word not in _WRAPPER_NAMES]
        matches = _BOILERPLATE_NAMES.intersection(words)
        is_confirmed = len(matches) > 1 or not matches.isdisjoint(
            non_wrapper_words[-1:]
        )
        if matches & _COMMENT_NAMES or (is_confirmed and name != anchor):
            boilerplate_names |= matches
        is_other_content = non_wrapper_words[:1] == words[:1] and words[-1:] == [
            "content"
        ]
        has_hint |= bool(matches)
        is_content |= is_other_content
        is_article |= not (
            matches or is_other_content or _ARTICLE_NAMES.isdisjoint(words)
        )
        may_wrap |= len(non_wrapper_words) < len(words)
    return _NameHints(
        frozenset(boilerplate_names), has_hint, is_content, is_article, may_wrap
    )


def _create_child_element(
    parent: _Element,
    tag: str,
    attrs: dict[str, str | None],
    index: int,
    is_wrapper: bool,
) -> _Element:
    """The names of inline elements are not read, so that none takes a word out of a sentence."""
    is_hidden = tag in _HIDDEN_TAGS
    name_hints = _NameHints()
    if attrs and tag not in ("html", "body", "main"):
        is_hidden |= "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style") or "")
        )
        classes, role, element_id = (
            attrs.get(key) or "" for key in ("class", "role", "id")
        )
        if parent.region != UNMARKED and (tag == "section" or tag in _HEADINGS):
            name_hints = _parse_name_hints(f"{classes} {role}", element_id)
        elif tag not in _INLINE_TAGS:
            name_hints = _parse_name_hints(f"{classes} {role} {element_id}", "")

    boilerplate_names = {tag} & _BOILERPLATE_TAGS | name_hints.furniture
    region = max(parent.region, NAMED) if name_hints.declares else parent.region
    if is_wrapper:
        boilerplate_names = set()
    is_article_header = boilerplate_names == {"header"} and parent.region != UNMARKED
    is_boilerplate = parent.furniture or (
        bool(boilerplate_names) and not is_article_header
    )
    if tag == "main" or attrs.get("role") == "main":
        region = max(region, IN_MAIN)
        is_boilerplate = False
    elif tag == "article" or attrs.get("itemprop") == "articleBody":
        region = IN_ARTICLE
    suspect_fields = parent.suspect, parent.claims_text
    if region > parent.region:
        suspect_fields = 0, False
    elif (name_hints.hints or name_hints.content) and not is_wrapper:
        suspect_fields = index, tag == "section" or name_hints.content
    return _Element(
        tag,
        parent.unseen or is_hidden,
        is_boilerplate,
        parent.lead or is_article_header,
        parent.link or (tag == "a" and "href" in attrs),
        parent.depth + 1,
        tag if tag in _BLOCK_TAGS else parent.block_tag,
        parent.depth + 1 if tag in _BLOCK_TAGS else parent.block_depth,
        region,
        index if tag == "article" else parent.article,
        bool(boilerplate_names) and boilerplate_names.isdisjoint(_COMMENT_NAMES),
        tag in _WRAPPER_NAMES or name_hints.frames,
        *suspect_fields,
    )
