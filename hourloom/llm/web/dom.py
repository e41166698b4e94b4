"""Lenient HTML parsing into a tree of block elements with text runs as leaves."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Keywords matched in tag names and in class, id, role and itemprop attributes, by category.
CUES = {
    "article": "article main story entry post prose",
    "content": "content text body copy",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager"
    " toolbar skip links",
    "header": "header head hdr masthead topbar top logo brand",
    "footer": "footer foot ftr bottom copyright legal imprint colophon contentinfo",
    "aside": "aside sidebar side rail widget related recommended popular trending teaser"
    " complementary",
    "advert": "ad ads adv advert adverts advertisement advertising adslot adbox adsbygoogle sponsor"
    " sponsored promo promotion banner",
    "notice": "notice cookie cookies consent gdpr popup modal dialog alert overlay paywall"
    " disclaimer",
    "form": "form fieldset label newsletter subscribe subscription signup login search",
    "comments": "comment comments cmt reply replies respond responses discussion disqus thread"
    " feedback",
    "share": "share sharing social follow tags",
}
CONTENT_CUES = 0b11

# Inline elements, void elements (no end tag), and elements that render no body text.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q"
    " ruby s samp small span strike strong sub sup time tt u var wbr input link meta picture"
    " source".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object option select svg template video".split()
)
# The open elements that each start tag implicitly closes. Any block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TOKEN = re.compile(
    r"""
      ([^<]++|<(?![a-z/!?]))
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]).*?(?:</\2\b[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[^>]*+>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_CUE_BITS = {
    word: 1 << bit for bit, words in enumerate(CUES.values()) for word in words.split()
}


class Node(NamedTuple):
    """A block element, or a text run if `tag` is empty. `cues` is a bitmask of CUES categories."""

    parent: int
    tag: str
    cues: int
    text: str = ""
    link_share: float = 0.0
    n_controls: int = 0


class _OpenElement(NamedTuple):
    """An open element, with the index of its text's containing block and the inherited state."""

    tag: str
    block: int
    inline_cues: int
    in_link: bool
    is_hidden: bool


def _unescape_html(text: str) -> str:
    """Decode character references, truncating decimal ones to avoid Python's int digit limit."""
    if "&#" in text:
        text = re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text)
    return unescape(text)


def _read_attributes(attributes: str) -> tuple[int, bool]:
    cues, is_hidden = 0, False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in _WORD.findall(value):
                cues |= _CUE_BITS.get(word.lower(), 0)
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            is_hidden = True
    return cues, is_hidden


class _DomBuilder:
    """Appends the nodes of one page to a list, parents before children."""

    def __init__(self, nodes: list[Node]):
        self._nodes = nodes
        self._stack = [_OpenElement("", len(nodes), 0, False, False)]
        # Stack indices of the open elements for each tag, and of all open non-inline elements.
        self._places = defaultdict(list)
        self._scopes = [0]
        self._run = []
        nodes.append(Node(-1, "html", 0))

    def text(self, text: str) -> None:
        if not self._stack[-1].is_hidden and (self._run or not text.isspace()):
            self._run.append((_unescape_html(text), self._stack[-1]))

    def end_run(self) -> None:
        if not self._run:
            return
        raw_text = "".join([text for text, _ in self._run])
        cues = -1
        link_len = 0
        for text, element in self._run:
            cues &= element.inline_cues if text.strip() else -1
            link_len += len(text) * element.in_link
        if normalised := " ".join(raw_text.split()):
            self._nodes.append(
                Node(element.block, "", cues, normalised, link_len / len(raw_text))
            )
        self._run.clear()

    def start(self, tag: str, attributes: str) -> None:
        cues, is_hidden = _read_attributes(attributes) if attributes else (0, False)
        cues |= _CUE_BITS.get(tag, 0)
        is_inline = tag in _INLINE_TAGS or tag in _NON_TEXT_TAGS
        while not is_inline:
            open_tag = self._stack[self._scopes[-1]].tag
            if not (
                open_tag == "p"
                and tag != "br"
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                break
            self.end(open_tag)
        _, block, inline_cues, in_link, is_parent_hidden = self._stack[-1]
        is_hidden = is_hidden or is_parent_hidden or tag in _NON_TEXT_TAGS
        if tag in ("input", "button", "select"):
            block_node = self._nodes[block]
            self._nodes[block] = block_node._replace(
                n_controls=block_node.n_controls + 1
            )
        if not is_inline and not is_hidden:
            self.end_run()
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and (tag == "svg" or self._places["svg"])
        ):
            return
        if is_inline or is_hidden:
            inline_cues |= cues
        else:
            self._nodes.append(Node(block, tag, cues | inline_cues))
            block, inline_cues = len(self._nodes) - 1, 0
        if not is_inline or tag in _NON_TEXT_TAGS:
            self._scopes.append(len(self._stack))
        self._places[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(tag, block, inline_cues, in_link or tag == "a", is_hidden)
        )

    def end(self, tag: str) -> None:
        if not self._places[tag]:
            # Browsers treat an unmatched </p> or </br> as an empty element.
            if tag in ("p", "br"):
                self.end_run()
            return
        stack_index = self._places[tag][-1]
        if self._stack[stack_index - 1].block != self._stack[-1].block:
            if tag in _INLINE_TAGS and tag != "a":
                return
            self.end_run()
        while self._scopes[-1] >= stack_index:
            self._scopes.pop()
        while len(self._stack) > stack_index:
            self._places[self._stack.pop().tag].pop()


def parse_pages(pages: list[str]) -> list[Node]:
    """Parse pages into one node list in document order. Each page starts with a root (parent -1).

    Anything a browser does not render as body text is dropped: markup, comments, scripts, styles,
    controls and hidden elements. Line breaks end a text run, and whitespace in a run is collapsed.
    """
    nodes = []
    for page in pages:
        builder = _DomBuilder(nodes)
        for token in _TOKEN.finditer(page.removeprefix("\ufeff")):
            text, _, is_end, tag, attributes = token.groups()
            if text:
                builder.text(text)
            elif not tag or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            elif is_end:
                builder.end(tag)
            else:
                builder.start(tag, attributes)
        builder.end_run()
    return nodes
