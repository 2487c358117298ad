"""Extract one line of text per HTML block and classify it as content or boilerplate from the markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = set(
    "address article body center details div dl fieldset figure hr main ol section summary table tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tokens in class names, ids and roles that indicate boilerplate.
_BOILERPLATE_NAMES = set(
    """ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply search share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|is|no|with|tag|category)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_MENU_LINK_DENSITY = 0.7

_HIDDEN, _ASIDE, _HEADER, _MAIN, _ARTICLE, _IN_PROSE, _LINK = (
    1 << bit for bit in range(7)
)


class Line(NamedTuple):
    """A block's text. `is_content` is True for marked-up article prose, False for boilerplate and None if unknown."""

    text: str
    is_content: bool | None


def extract_page_lines(html: str | None) -> list[Line]:
    """Return visible, non-empty blocks in page order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(
        _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html or "").lstrip(
            "\N{BYTE ORDER MARK}"
        )
    )
    parser.close()
    parser.end_block()
    candidates = [flags for _, flags in parser.blocks if not flags & (_ASIDE | _HEADER)]
    content_flag = next(
        (
            flag
            for flag in (_ARTICLE, _MAIN)
            if any(flags & flag for flags in candidates)
        ),
        0,
    )

    def is_content(flags: int) -> bool | None:
        if flags & (_ASIDE | _HEADER) or flags & content_flag != content_flag:
            return False
        if content_flag and flags & _IN_PROSE:
            return True
        return False if flags & _LINK else None

    return [Line(text, is_content(flags)) for text, flags in parser.blocks]


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[tuple[str, int]] = []
        # Stack of open elements as (tag, active flags, innermost block tag).
        self._open = [("", 0, "")]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                block_tag := self._open[-1][2]
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block_tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            _, flags, block_tag = self._open[-1]
            self._open.append(
                (
                    tag,
                    _compute_tag_flags(tag, attrs, flags),
                    tag if tag in _BLOCK_TAGS else block_tag,
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            if self._open[-1][0] in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        flags = self._open[-1][1]
        if not flags & _HIDDEN:
            self._pieces.append(data)
            self._linked += len(data.strip()) if flags & _LINK else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class would fail on an unknown keyword."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if not self._pieces:
            return
        if words := "".join(self._pieces).split():
            is_menu = self._linked and self._linked > _MENU_LINK_DENSITY * sum(
                map(len, words)
            )
            self.blocks.append(
                (
                    " ".join(words),
                    self._open[-1][1] & ~_LINK | (_LINK if is_menu else 0),
                )
            )
        self._pieces, self._linked = [], 0


def _compute_tag_flags(
    tag: str, attrs: list[tuple[str, str | None]], flags: int
) -> int:
    attr_map = {name: value or "" for name, value in attrs}
    names = " ".join(
        attr_map[name] for name in ("class", "id", "role") if name in attr_map
    )
    name_tokens = (
        _NAME_TOKEN_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", names))
        if names
        else ()
    )
    boilerplate_names = _BOILERPLATE_NAMES.intersection(map(str.lower, name_tokens))
    if tag in _BOILERPLATE_TAGS:
        boilerplate_names.add(tag)

    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attr_map
        or ("style" in attr_map and _HIDDEN_STYLE_PATTERN.search(attr_map["style"]))
    ):
        return flags | _HIDDEN
    if tag == "main" or attr_map.get("role") == "main":
        return flags & ~(_ASIDE | _HEADER) | _MAIN
    if boilerplate_names and tag not in ("html", "body"):
        is_inline = tag not in _BLOCK_TAGS
        flags |= (
            _HIDDEN
            if is_inline
            else _HEADER if boilerplate_names == {"header"} else _ASIDE
        )
    if tag == "article" or attr_map.get("itemprop") == "articleBody":
        flags |= _ARTICLE
    if tag in _HEADING_TAGS and flags & _ARTICLE:
        # A heading in an article's header is its title, not boilerplate.
        flags &= ~_HEADER
    return (
        flags
        | (_IN_PROSE if tag in _PROSE_TAGS else 0)
        | (_LINK if tag == "a" and "href" in attr_map else 0)
    )
