"""Extract lines of text from an HTML page and classify each as boilerplate, prose or undecided from its markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

# Line roles: site boilerplate, not determinable from the markup, or article prose.
FURNITURE, UNDECIDED, PROSE = range(3)

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|iframe|noscript|noframes)(?=[\s>])(?![^<>]*/>).*?(?:</(?P=raw)[^>]*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)
      | (?P<text>[^<]+|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")

# HTML tag categories.
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_ITEM_TAGS = set("li dt dd td th tr".split())
_PROSE_TAGS = (
    _HEADING_TAGS | _ITEM_TAGS | set("p pre blockquote figcaption caption".split())
)
_CONTAINER_TAGS = set(
    "div section center header footer nav aside form dialog menu fieldset article main body".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _CONTAINER_TAGS
    | set("ul ol dl table thead tbody figure details summary address hr br".split())
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = set(
    "nav header footer aside form dialog menu button select label template svg canvas object video audio".split()
)

# Words in a class, id or role that indicate boilerplate. The name patterns below match whole names and indicate content.
_BOILERPLATE_WORDS = set(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr
    header login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup
    promo recommended related replies reply search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)

# The subset that indicates ads and user comments, followed by generic words that only describe layout.
_AD_AND_COMMENT_WORDS = set(
    "ad ads adsense advert adverts advertisement comment comments disqus replies sponsored".split()
)
_LAYOUT_WORDS = set(
    """area article articles bar block body bottom box btn button buttons card col column container content form
    icons inline inner item items left link links list main media page panel post posts reader right section site
    slot stories thread tools top unit user wrap wrapper""".split()
)
_ARTICLE_NAME = re.compile(
    r"(?:article|post|entry|story)(?:[-_]*(?:body|content|text))?", re.IGNORECASE
)
_MAIN_NAME = re.compile(r"main|(?:main[-_]*|page[-_]*)?content", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")


class Line(NamedTuple):
    """The text of one block, with character references decoded and whitespace collapsed."""

    text: str
    role: int


@dataclass
class _BoilerplateRegion:
    """An element that looks like boilerplate but may turn out to be a wrapper around the whole page."""

    parent: _BoilerplateRegion | None
    may_wrap: bool
    size: int = 0
    holds_title: bool = False
    holds_article: bool = False
    is_furniture: bool = True


class _ElementContext(NamedTuple):
    """The context that text inherits from its enclosing elements."""

    tag: str = ""
    block: str = ""
    region: _BoilerplateRegion | None = None
    in_content: bool = False
    in_article: bool = False
    trusted: bool = False
    in_link: bool = False
    in_code: bool = False
    in_doubt: bool = False


def extract_lines(page: str) -> list[Line]:
    """Return the visible lines of a page in order. Malformed or truncated markup is parsed on a best-effort basis."""
    parser = _PageParser()
    for _, end, tag, attributes, text in _TOKEN.findall(page):
        if text:
            parser.add_text(
                html.unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text
            )
        elif end:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    page_size = sum(len(text) for block in parser.blocks for text, _ in block)
    _mark_page_wrappers(parser.regions, page_size, parser.article_found)
    return _assign_roles(parser.blocks, parser.boxes)


class _PageParser:
    """Tracks open elements, collecting each block's text fragments and each layout container's range of blocks."""

    def __init__(self):
        self.blocks: list[list[tuple[str, _ElementContext]]] = [[]]
        self.regions: list[_BoilerplateRegion] = []
        self.boxes: list[range] = []
        self.article_found = False
        self._stack = [_ElementContext()]
        self._opened_at = []
        self._open_tags = Counter()

    def add_text(self, text: str) -> None:
        context = self._stack[-1]
        if self.blocks[-1] or text.strip():
            self.blocks[-1].append((text, context))
            if context.region:
                context.region.size += len(text)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            block_tag = self._stack[-1].block
            if (block_tag == "p" and tag != "br") or (
                block_tag == tag and tag in _ITEM_TAGS
            ):
                self.close(block_tag)
        if tag not in _VOID_TAGS and not (
            attributes.endswith("/") and attributes[-2:-1] in " \"'"
        ):
            self._stack.append(self._enter(self._stack[-1], tag, attributes))
            self._opened_at.append(len(self.blocks) - 1)
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            closed_tag = self._stack.pop().tag
            first_block = self._opened_at.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag in ("div", "td"):
                self._end_block()
                self.boxes.append(range(first_block, len(self.blocks) - 1))

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def _enter(
        self, parent: _ElementContext, tag: str, attributes: str
    ) -> _ElementContext:
        (
            _,
            block_tag,
            region,
            in_content,
            in_article,
            trusted,
            in_link,
            in_code,
            is_ambiguous,
        ) = parent
        names, element_id, hidden = (
            _parse_element_names(tag, attributes)
            if attributes and not in_code
            else ([], "", False)
        )
        boilerplate_hints = {
            word.lower() for name in names for word in _NAME_WORD.findall(name)
        } & _BOILERPLATE_WORDS
        if boilerplate_hints and (
            in_content or tag in ("article", "main") or tag not in _BLOCK_TAGS
        ):
            if not any(
                _is_explicit_boilerplate(
                    name, is_style=tag in _BLOCK_TAGS and name != element_id
                )
                for name in names
            ):
                boilerplate_hints = set()
                is_ambiguous = is_ambiguous or (in_content and tag in _BLOCK_TAGS)
        if tag in _BOILERPLATE_TAGS or (tag == "article" and self._open_tags[tag]):
            boilerplate_hints.add(tag)
        if in_article or self._open_tags["main"] or tag in _HEADING_TAGS:
            boilerplate_hints.discard("header")
        if region and tag in ("h1", "main"):
            region.holds_title = True
            region.holds_article |= in_content and not self.article_found
        self.article_found |= tag == "h1" and in_content
        if boilerplate_hints or hidden:
            region = _BoilerplateRegion(
                region,
                may_wrap=not hidden and tag not in ("nav", "header", "footer", "aside"),
            )
            self.regions.append(region)
        if tag == "article" or any(map(_ARTICLE_NAME.fullmatch, names)):
            in_content = in_article = trusted = True
        elif tag == "main" or any(map(_MAIN_NAME.fullmatch, names)):
            in_content = trusted = True
        elif tag in _CONTAINER_TAGS:
            trusted = in_article
        in_link = in_link or (tag == "a" and "href" in attributes)
        in_code = in_code or tag in ("pre", "code")
        block_tag = tag if tag in _BLOCK_TAGS else block_tag
        return _ElementContext(
            tag,
            block_tag,
            region,
            in_content,
            in_article,
            trusted,
            in_link,
            in_code,
            is_ambiguous,
        )


def _parse_element_names(tag: str, attributes: str) -> tuple[list[str], str, bool]:
    """Return an element's names (class, role, itemprop and id values), its id, and whether it is hidden.

    Names on ``html`` and ``body`` are ignored because they describe the page layout. A heading's id is
    left out of its names because it repeats the heading text.
    """
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if tag in ("html", "body"):
        return [], "", False
    name_attrs = (
        ("class", "role", "itemprop")
        if tag in _HEADING_TAGS
        else ("class", "role", "itemprop", "id")
    )
    hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        [
            name
            for attribute in name_attrs
            for name in values.get(attribute, "").split()
        ],
        values.get("id", ""),
        hidden,
    )


def _is_explicit_boilerplate(name: str, is_style: bool) -> bool:
    """Return whether a name, such as ``share-bar``, marks boilerplate even inside an article or a sentence.

    The name may contain only boilerplate and layout words, which rules out ``share-price``. An id or an
    inline element's name may just describe the topic, so those count only for ads and comments.
    """
    words = {
        word.lower() for word in _NAME_WORD.findall(name) if not word.isdigit()
    } - _LAYOUT_WORDS
    return words <= _BOILERPLATE_WORDS and bool(
        words if is_style else words & _AD_AND_COMMENT_WORDS
    )


def _mark_page_wrappers(
    regions: list[_BoilerplateRegion], page_size: int, article_found: bool
) -> None:
    """Clear the boilerplate flag on regions that wrap the page's first titled article, regardless of their names.

    If the page has no titled article, a wrapper must contain a title and most of the text.
    """
    for region in reversed(regions):
        if region.parent:
            region.parent.size += region.size
            region.parent.holds_title |= region.holds_title
            region.parent.holds_article |= region.holds_article
    for region in regions:
        has_main_text = region.holds_title and 2 * region.size > page_size
        is_wrapper = region.may_wrap and (
            region.holds_article if article_found else has_main_text
        )
        region.is_furniture = not is_wrapper or bool(
            region.parent and region.parent.is_furniture
        )


def _assign_roles(
    blocks: list[list[tuple[str, _ElementContext]]], containers: list[range]
) -> list[Line]:
    lines, candidates = [], {}
    for index, block in enumerate(filter(None, blocks)):
        fragments = [
            (text, context)
            for text, context in block
            if not (context.region and context.region.is_furniture)
        ]
        contexts = [context for text, context in fragments if text.strip()]
        text = " ".join(
            "".join(text for text, _ in (fragments if contexts else block)).split()
        )
        lines.append(
            Line(
                text, _classify_block(fragments, contexts[0]) if contexts else FURNITURE
            )
        )
        if lines[-1].role != FURNITURE:
            candidates[index] = contexts[0]
    for index in candidates.keys() - _find_content_lines(lines, candidates, containers):
        lines[index] = Line(lines[index].text, FURNITURE)
    return lines


def _find_content_lines(
    lines: list[Line], candidates: dict[int, _ElementContext], containers: list[range]
) -> Iterable[int]:
    """Return the indices of the lines in the main content area.

    Use the lines marked as content, unless they lack the title and make up at most half of the candidate
    text, as with a teaser. In that case use the smallest container with the title and most of the paragraph
    text, falling back to the whole page.
    """
    titles = [index for index, context in candidates.items() if context.block == "h1"]
    content_indices = {
        index for index, context in candidates.items() if context.in_content
    }
    if content_indices.intersection(titles):
        return content_indices
    if 2 * sum(len(lines[index].text) for index in content_indices) > sum(
        len(lines[index].text) for index in candidates
    ):
        return content_indices.union(titles[-1:])
    paragraphs = {
        index for index, context in candidates.items() if context.block == "p"
    }
    prefix_sums = [
        0,
        *accumulate(
            len(line.text) * (index in paragraphs) for index, line in enumerate(lines)
        ),
    ]
    title_spans = (span for span in containers if titles and titles[-1] in span)
    return next(
        (
            span
            for span in title_spans
            if 2 * (prefix_sums[span.stop] - prefix_sums[span.start]) > prefix_sums[-1]
        ),
        candidates,
    )


def _classify_block(
    fragments: list[tuple[str, _ElementContext]], first_context: _ElementContext
) -> int:
    non_link_text = [text for text, context in fragments if not context.in_link]
    if (
        len(non_link_text) < len(fragments)
        and first_context.block not in _HEADING_TAGS
        and not any(map(str.isalnum, "".join(non_link_text)))
    ):
        return UNDECIDED if first_context.trusted else FURNITURE
    return (
        PROSE
        if first_context.trusted
        and first_context.block in _PROSE_TAGS
        and not first_context.in_doubt
        else UNDECIDED
    )
