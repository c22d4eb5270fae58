"""Parse a web page into text blocks, each with its tag path. Malformed HTML is tolerated."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

# HTML element categories: layout containers, text structure, elements without content, and non-text elements.
CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup main menu nav section".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TABLE_PART_TAGS = frozenset("caption tbody td tfoot th thead tr".split())
BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | _TABLE_PART_TAGS
BLOCK_TAGS |= frozenset(
    "blockquote dd dl dt figcaption figure legend li ol p pre summary table ul".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# How strongly the markup flags an element as boilerplate: not at all, by a partial name match, or explicitly.
UNMARKED, SUSPECT, FURNITURE = range(3)
# Tags and words that indicate boilerplate, and neutral words that only describe layout.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sidebar signup social sponsor sponsored
    subscribe toolbar topbar""".split()
)
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box button buttons container form global icons inline inner item items left
    link links list main page panel post posts primary right secondary site slot stories thread top unit widget wrap
    wrapper""".split()
)

_TOKEN = re.compile(
    r"""(?P<text>[^<]+|<(?![a-z/!?]))
    |<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    |<[^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Names such as "has-sidebar" or "tag-social" describe an element's context or topic, not the element itself.
_STATE_NAME = re.compile(r"(?:has|is|no|with|show|hide|tag|category)[-_]")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class TagPath:
    """A path of elements from the root, keyed by tag and class, with aggregate statistics for the text at its end.

    Paths consist of block elements, plus inline elements explicitly marked as boilerplate.
    """

    tag: str
    parent: "TagPath | None"
    mark: int = UNMARKED
    children: dict = field(default_factory=dict, repr=False)
    elements: int = 0
    blocks: int = 0
    length: int = 0
    punctuation: int = 0
    linked: int = 0


class Run(NamedTuple):
    """A run of text between two tags."""

    path: TagPath
    text: str
    linked: bool


class _OpenElement(NamedTuple):
    tag: str
    block: str
    path: TagPath
    linked: bool
    muted: bool


def text_of(runs: Iterable[Run]) -> str:
    """Concatenate runs into one line, trimming and collapsing whitespace."""
    return " ".join("".join([run.text for run in runs]).split())


def parse_page(page: str) -> tuple[list[TagPath], list[list[Run]]]:
    """Return all tag paths of a page, parents first, and the text runs of each block in document order."""
    paths, blocks = [TagPath("", None)], [[]]
    stack = [_OpenElement("", "", paths[0], False, False)]
    open_tags = Counter()

    def end_block() -> None:
        if blocks[-1]:
            blocks.append([])

    def close_element(tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if stack[-1].tag in BLOCK_TAGS:
                end_block()
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1

    def open_element(tag: str, attributes: str) -> None:
        role, name, mark, is_hidden = _classify_element(tag, attributes)
        if tag in BLOCK_TAGS:
            end_block()
            while stack[-1].block == "p" or stack[-1].block in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                close_element(stack[-1].block)
        _, block_tag, path, in_link, skip_text = stack[-1]
        # Inside code, class names such as "comment" come from syntax highlighting and do not indicate boilerplate.
        if tag in BLOCK_TAGS or (
            mark == FURNITURE and not open_tags["pre"] and not open_tags["code"]
        ):
            if (role, name, mark) not in path.children:
                paths.append(
                    path.children.setdefault(
                        (role, name, mark), TagPath(role, path, mark)
                    )
                )
            path = path.children[role, name, mark]
            path.elements += 1
        in_link = in_link or (tag == "a" and "href" in attributes.lower())
        skip_text = skip_text or is_hidden or tag in _NON_TEXT_TAGS
        stack.append(
            _OpenElement(
                tag, tag if tag in BLOCK_TAGS else block_tag, path, in_link, skip_text
            )
        )
        open_tags[tag] += 1

    for text, _, closing_slash, tag, attributes in map(
        re.Match.groups, _TOKEN.finditer(page)
    ):
        tag = tag and tag.lower()
        if text and not stack[-1].muted:
            decoded = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
            blocks[-1].append(Run(stack[-1].path, decoded, stack[-1].linked))
        elif tag in ("br", "hr"):
            end_block()
        elif closing_slash and open_tags[tag]:
            close_element(tag)
        elif (
            tag
            and not closing_slash
            and tag not in _IGNORED_TAGS
            and not (tag in _NON_TEXT_TAGS and attributes.endswith("/"))
        ):
            open_element(tag, attributes)
    return paths, blocks


def _classify_element(tag: str, attributes: str) -> tuple[str, str, int, bool]:
    """Return an element's effective tag, its name in a tag path, its boilerplate mark, and whether it is hidden."""
    mark = FURNITURE if tag in BOILERPLATE_TAGS or tag == "form" else UNMARKED
    if not attributes:
        return tag, "", mark, False
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if tag in CONTAINER_TAGS and not mark:
        declared_role = attrs.get("itemprop") or attrs.get("role")
        tag = {"articleBody": "article", "article": "article", "main": "main"}.get(
            declared_role, tag
        )
    # The id of a heading or inline anchor is usually a slug of its text, so it does not indicate the element's purpose.
    keys = (
        ("class", "role", "id")
        if tag in BLOCK_TAGS and tag not in HEADING_TAGS
        else ("class", "role")
    )
    marks = [
        _classify_boilerplate(tag, name)
        for key in keys
        for name in attrs.get(key, "").split()
    ]
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    name = attrs.get("class") or (
        attrs.get("id", "") if tag in CONTAINER_TAGS or tag == "td" else ""
    )
    return tag, name, max([mark, *marks]), is_hidden


def _classify_boilerplate(tag: str, name: str) -> int:
    """Classify a class, role or id name by its boilerplate words, ignoring layout words.

    A full match such as "ad-box" is `FURNITURE`; a partial match such as "share-price" is only `SUSPECT`.
    """
    words = {
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
    } - _LAYOUT_WORDS
    if tag in HEADING_TAGS or tag in _TABLE_PART_TAGS:
        words -= {"header", "footer"}
    if _STATE_NAME.match(name) or words.isdisjoint(_BOILERPLATE_WORDS):
        return UNMARKED
    return FURNITURE if words <= _BOILERPLATE_WORDS else SUSPECT
