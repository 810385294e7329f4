"""Parse HTML pages into DOM trees with visible text blocks as leaves, and extract per-node features."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from itertools import compress

import numpy as np

# HTML elements that start a new text block, grouped by purpose.
BLOCK_ELEMENTS = {
    "article": "article",
    "main": "main",
    "division": "div section center details",
    "navigation": "nav menu",
    "header": "header hgroup",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset search",
    "control": "button label legend select option",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "list": "ul ol dl",
    "item": "li dt dd",
    "quotation": "blockquote pre",
    "figure": "figure figcaption caption",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
}

# ARIA landmark roles mapped to their equivalent HTML elements.
LANDMARK_ROLES = {
    "article": "article",
    "banner": "header",
    "complementary": "aside",
    "contentinfo": "footer",
    "main": "main",
    "navigation": "nav",
    "search": "form",
}

# Keywords in class, id and role attributes that indicate an element's purpose. Long keywords also match as prefixes.
ATTRIBUTE_HINTS = {
    "content": "article body content entry main post prose story text",
    "navigation": "breadcrumb crumbs links menu nav navbar navigation pager pagination skip toc toolbar",
    "frame": "banner bottom brand contentinfo copyright foot footer head header legal logo masthead top topbar",
    "aside": "aside complementary more popular rail recommend related side sidebar teaser trending widget",
    "notice": "alert announce consent cookie dialog disclaimer gdpr modal notice notification overlay popup",
    "advert": "ad ads adsbygoogle adslot advert promo sponsor",
    "comment": "comment discussion disqus feedback replies reply respond response",
    "action": "form login newsletter search share sharing signup social subscri",
    "credit": "author byline date meta tags user",
}

# Common labels for ads and comment sections. A label must match the whole text block, ignoring any count.
TEXT_LABELS = {
    "advert": [
        "advertisement",
        "sponsored",
        "sponsored content",
        "anzeige",
        "publicité",
        "publicidad",
    ],
    "comment": [
        "comments",
        "reader comments",
        "replies",
        "leave a comment",
        "leave a reply",
        "kommentare",
        "commentaires",
        "comentarios",
    ],
}

# Elements whose content a browser doesn't render as text.
NON_CONTENT_ELEMENTS = "script style title textarea noscript noframes template svg iframe video audio canvas"

_ELEMENT_KINDS = {
    name: kind for kind, names in BLOCK_ELEMENTS.items() for name in names.split()
}
_HINTS = {
    hint: re.compile(
        "|".join(
            rf"\b{word}" + (r"\b" if len(word) < 6 else "(?!ary)")
            for word in words.split()
        )
    )
    for hint, words in ATTRIBUTE_HINTS.items()
}
_HINT_NAMES = [f"{hint} hint" for hint in ATTRIBUTE_HINTS]
_CUE_NAMES = [
    "page",
    "text",
    "lead link",
    "hidden",
    "hinted by id",
    "chapter",
    *BLOCK_ELEMENTS,
    *_HINT_NAMES,
]
_CUES = {name: 1 << bit for bit, name in enumerate(_CUE_NAMES)}
_BOILERPLATE_CUES = sum(_CUES[name] for name in _HINT_NAMES if name != "content hint")
_LABEL_CUES = {
    label: _CUES[f"{hint} hint"]
    for hint, labels in TEXT_LABELS.items()
    for label in labels
}

# An inline element with one of these cues is classified separately from the surrounding text.
_INLINE_CUES = _CUES["hidden"] | _CUES["advert hint"] | _CUES["notice hint"]

# These cues override the content hint: "comment-body" and "sponsored-content" are not main content.
_OVERRIDING_CUES = (
    _CUES["comment hint"]
    | _CUES["advert hint"]
    | _CUES["notice hint"]
    | _CUES["credit hint"]
)

_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "option": {"option"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Match either non-rendered markup (comments, declarations, scripts etc., including their content) or a tag.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"
    rf"|({'|'.join(NON_CONTENT_ELEMENTS.split())})(?![\w:-]){_ATTRIBUTES}(?<!/)>.*?(?:</\1[^>]*+>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as "has-sidebar", "tag-adverts" and "comments-open" describe an element's state or topic, not its purpose.
_STATE_NAME = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]\S*|\S*[-_](?:open|closed|enabled)(?!\S))"
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DECIMAL_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }


def _hint_cues(names: str) -> int:
    words = " ".join(_NAME_WORD.findall(_STATE_NAME.sub("", names))).lower()
    return sum(
        _CUES[f"{hint} hint"]
        for hint, pattern in _HINTS.items()
        if words and pattern.search(words)
    )


@lru_cache(maxsize=1 << 14)
def _element_cues(name: str, attributes: str) -> int:
    """Return the cue bitmask for a start tag, or 0 if the element's text belongs to the enclosing block."""
    attrs = _parse_attributes(attributes)
    # Treat a custom element name, such as "site-footer", like a class name.
    tag_hints = _hint_cues(name) & _BOILERPLATE_CUES if "-" in name else 0
    non_id_hints = tag_hints | _hint_cues(
        " ".join(attrs.get(key, "") for key in ("class", "role", "itemprop"))
    )
    cues = non_id_hints | _hint_cues(attrs.get("id", ""))
    if cues & _BOILERPLATE_CUES and not non_id_hints & _BOILERPLATE_CUES:
        cues |= _CUES["hinted by id"]
    if cues & _OVERRIDING_CUES:
        cues &= ~_CUES["content hint"]
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _INVISIBLE.search(attrs.get("style", ""))
    ):
        cues |= _CUES["hidden"]
    if name in _ELEMENT_KINDS or tag_hints:
        return (
            cues
            | _CUES[
                _ELEMENT_KINDS.get(
                    LANDMARK_ROLES.get(attrs.get("role"), name), "division"
                )
            ]
        )
    return cues if cues & _INLINE_CUES and name not in ("html", "body") else 0


def _unescape_html(text: str) -> str:
    # Truncate decimal references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
    return html.unescape(_DECIMAL_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def parse_page(page: str, nodes: list[tuple]) -> None:
    """Parse a page and append ``(parent, cues, text, link text length)`` for each node, in document order.

    As in a browser, any input produces a tree: unmatched end tags are ignored and unclosed elements end with their
    parents.
    """
    stack, open_counts = [("", len(nodes))], Counter()
    nodes.append((len(nodes), _CUES["page"], "", 0))
    fragments, link_chars, link_depth, lead_cue = [], 0, 0, 0

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(fragments).split()):
            label_cue = (
                _LABEL_CUES.get(text.strip("0123456789 ():-").lower(), 0)
                if len(text) < 40
                else 0
            )
            nodes.append(
                (
                    stack[-1][1],
                    _CUES["text"] | lead_cue | label_cue,
                    text,
                    min(link_chars, len(text)),
                )
            )
        fragments.clear()
        link_chars = 0

    def close_element() -> str:
        nonlocal link_depth
        name, _ = stack.pop()
        open_counts[name] -= 1
        if len(stack) < link_depth:
            link_depth = 0
        return name

    tokens = iter([*_MARKUP.split(page), None, None, None, None])
    for text, _, is_end_tag, name, attributes in zip(
        tokens, tokens, tokens, tokens, tokens
    ):
        if text and (fragments or not text.isspace()):
            if not fragments:
                lead_cue = _CUES["lead link"] if link_depth else 0
            fragments.append(_unescape_html(text))
            link_chars += len(text) if link_depth else 0
        if not name:
            continue
        name = name.lower()
        if name == "a":
            link_depth = (
                0 if is_end_tag or "href" not in attributes.lower() else len(stack)
            )
        if name in _VOID_ELEMENTS:
            if fragments and name in ("br", "hr"):
                fragments.append(" ")
        elif is_end_tag:
            if fragments and (open_counts[name] or name in _ELEMENT_KINDS):
                flush_block()
            while open_counts[name] and close_element() != name:
                pass
        elif (cues := _element_cues(name, attributes)) or open_counts[name]:
            if fragments:
                flush_block()
            while name in _ELEMENT_KINDS and (
                stack[-1][0] == "p" or stack[-1][0] in _IMPLIED_END_TAGS.get(name, ())
            ):
                close_element()
            nodes.append((stack[-1][1], cues, "", 0))
            stack.append((name, len(nodes) - 1))
            open_counts[name] += 1
    flush_block()


class Forest:
    """DOM trees for a batch of pages, as flat node arrays. Parents precede children, and a root is its own parent."""

    def __init__(self, pages: Iterable[str]):
        nodes = []
        for page in pages:
            parse_page(page, nodes)
        parents, cues, texts, link_chars = zip(*nodes)
        parents, cues, link_chars = map(np.array, (parents, cues, link_chars))
        # Merge an only child into its parent if their cues match, so redundant nesting doesn't penalize the text.
        keep_mask = (
            (np.bincount(parents)[parents] > 1)
            | (cues != cues[parents])
            | (cues == _CUES["page"])
        )
        self.parents = (np.cumsum(keep_mask) - 1)[parents[keep_mask]]
        self.cues = cues[keep_mask]
        self.linked = link_chars[keep_mask]
        self.texts = list(compress(texts, keep_mask))
        depths = (~self._has("page")).astype(np.int64)
        ancestors = self.parents
        while depths[ancestors].any():
            depths = depths + depths[ancestors]
            ancestors = ancestors[ancestors]
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        self.roots, self.pages, self.is_block = (
            self.levels[0],
            np.cumsum(depths == 0) - 1,
            self._has("text"),
        )
        block_indices = np.where(self.is_block, np.arange(len(depths)), len(depths) - 1)
        self._next_block = np.minimum.accumulate(block_indices[::-1])[::-1]
        self._mark_chapters()
        self._mark_comment_sections()

    def _mark_chapters(self) -> None:
        """Replace boilerplate hints with the chapter cue where the id is a heading slug, such as "related-work".

        An id counts as a slug if the element starts with a heading that matches the same hint, or if it contains a
        heading followed by paragraphs within an article. The model learns how to weight the chapter cue.
        """
        candidates = (
            self._has("hinted by id")
            & self.inside(self._has("heading"))[self._next_block]
        )
        is_section = (self._sum_children(self._has("paragraph")) > 0) & (
            self._sum_children(self._has("heading")) > 0
        )
        is_section &= self.inside(self._has("article"))
        for node in np.flatnonzero(candidates & (self.sum_below(self.is_block) > 0)):
            hints = self.cues[node] & _BOILERPLATE_CUES
            matches_heading = hints & _hint_cues(self.texts[self._next_block[node]])
            if matches_heading or (is_section[node] and hints != _CUES["comment hint"]):
                self.cues[node] ^= hints | _CUES["hinted by id"] | _CUES["chapter"]

    def _mark_comment_sections(self) -> None:
        """Move the comment hint from text like "3 Comments" to its heading and the siblings before the next heading."""
        is_label = self.is_block & self._has("comment hint")
        has_label = self._has("heading") & (self._sum_children(is_label) > 0)
        siblings = np.argsort(self.parents, kind="stable")
        is_start = self._has("title", "heading")[siblings] | (
            np.diff(self.parents[siblings], prepend=-1) != 0
        )
        self.cues[is_label] &= ~_CUES["comment hint"]
        self.cues[
            siblings[has_label[siblings[is_start]][np.cumsum(is_start) - 1]]
        ] |= _CUES["comment hint"]

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        sums = values.astype(np.float64)
        for level in self.levels[:0:-1]:
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def inside(self, mask: np.ndarray) -> np.ndarray:
        """Return whether ``mask`` is set for each node or any of its ancestors."""
        mask = mask.copy()
        for level in self.levels[1:]:
            mask[level] |= mask[self.parents[level]]
        return mask

    def _has(self, *cues: str) -> np.ndarray:
        return self.cues & sum(_CUES[cue] for cue in cues) != 0

    def _before(self, mask: np.ndarray) -> np.ndarray:
        """For each node, count the nodes in ``mask`` that start before it on the same page."""
        prefix_counts = np.cumsum(mask) - mask
        return prefix_counts - prefix_counts[self.roots][self.pages]

    def _sum_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.parents, np.where(self._has("page"), 0, values), len(values)
        )

    def _surroundings(self, mask: np.ndarray) -> list[np.ndarray]:
        """Return whether each node is inside, contains, precedes or follows its page's nodes in ``mask``, if any."""
        within = self.inside(mask)
        contains = self.sum_below(mask) > 0
        follows = self._before(mask) > 0
        disjoint = contains[self.roots][self.pages] & ~within & ~contains
        return [within, contains & ~within, disjoint & ~follows, disjoint & follows]

    def features(self) -> np.ndarray:
        """Build one feature row per node from its markup cues, text statistics and position relative to landmarks."""
        text_len = np.fromiter(map(len, self.texts), np.float64)
        ends_sentence = np.array(
            [text.endswith((".", "!", "?", "。")) for text in self.texts]
        )
        is_copyright = np.array(["©" in text[:40] for text in self.texts])
        is_boilerplate = self._has("navigation", "footer", "aside", "comment hint") | (
            self.cues & _INLINE_CUES != 0
        )
        chars = self.sum_below(text_len)
        blocks = self.sum_below(self.is_block)
        # An element that wraps most of the page is not an ad or notice, regardless of its hints.
        wraps_page = (blocks > 3) & (2 * chars > chars[self.roots][self.pages])
        is_boilerplate &= ~(self._has("advert hint", "notice hint") & wraps_page)
        maybe_boilerplate = is_boilerplate | (self.cues & _BOILERPLATE_CUES != 0)
        prose_len = np.where(self.inside(is_boilerplate), 0, text_len - self.linked)
        node_stats = np.column_stack(
            [self.linked, prose_len, ends_sentence, is_copyright, text_len >= 80]
        )
        link_chars, prose_chars, sentences, copyright_blocks, long_blocks = (
            self.sum_below(node_stats).T
        )
        link_density = link_chars / np.maximum(chars, 1)
        prose_ratio = prose_chars / (prose_chars[self.roots][self.pages] + 1)

        # An article's paragraphs share one container, whereas every comment or teaser in a thread has its own.
        is_entry = (
            (blocks > 0)
            & (blocks <= 5)
            & self._has("division", "item", "article", "quotation")
        )
        is_label = (text_len < 40) & ~ends_sentence & ~self.inside(self._has("title"))
        next_block = self._next_block
        # A section has its own heading, followed by paragraphs.
        is_section = (self._sum_children(self._has("heading")) > 0) & (
            self._sum_children(self._has("paragraph")) > 0
        )
        is_section &= self.inside(self._has("article", "content hint")) & ~self.inside(
            is_boilerplate
        )
        is_section &= (
            self._sum_children(self._has("title", "header", "paragraph")) > 0
        )[self.parents]
        is_entry &= ~is_section
        is_entry &= (
            self._has("lead link")[next_block] | is_label[next_block] & (blocks > 1)
        ) & (link_density < 0.8)
        entries = self._sum_children(is_entry)
        is_thread = (entries > 1) & (self._sum_children(is_entry * chars) > 0.7 * chars)
        # Several children with comment hints mark the whole container as a thread, unless it also contains an article.
        has_body = (
            self.sum_below(self._has("title"))
            + self._sum_children(self._has("paragraph", "content hint"))
            > 0
        )
        has_comments = (self._sum_children(self._has("comment hint")) > 2) & ~has_body
        is_thread |= has_comments
        # A container with only entries, headings and forms is a thread, regardless of entry length.
        is_list = (entries > 1) & (
            self._sum_children((blocks > 0) & ~is_entry & ~self._has("heading", "form"))
            == 0
        )
        is_multiblock_list = is_list & (self._sum_children(is_entry & (blocks > 1)) > 1)
        is_thread |= is_list
        mostly_thread = self.sum_below(self.inside(is_thread) * text_len) > 0.8 * chars
        is_container = self._has("page", "article", "main", "division", "cell") & (
            (blocks > 1) | (prose_ratio > 0.5)
        )
        own_prose = (
            self._sum_children(
                np.where(is_container | self.inside(is_thread), 0, prose_chars)
            )
            * is_container
        )
        densest = (own_prose > 0) & (
            own_prose == np.maximum.reduceat(own_prose, self.roots)[self.pages]
        )
        # An article title is followed by prose, whereas a site name is followed by links or a slogan.
        starts_prose = (prose_ratio > 0.3)[self.parents] & (
            next_block == next_block[self.parents]
        )
        titles = (
            self._has("title")
            & (prose_chars > 0)
            & ((link_density < 0.3)[self.parents] | starts_prose)
        )
        headings = (
            self._has("heading")
            & starts_prose
            & (self.sum_below(titles)[self.roots][self.pages] == 0)
        )
        titles |= headings & (self._before(headings) == 0)
        last_title = titles & (
            self._before(titles) + 1 == self.sum_below(titles)[self.roots][self.pages]
        )
        title_container = (
            (self.sum_below(last_title) > 0)
            & (long_blocks + sentences > 0)
            & (blocks > 1)
        )
        title_container &= self._sum_children(title_container) == 0
        # Locate the article by its first passage: comments may be longer, but they come after it.
        is_passage = (prose_len >= 120) & (
            self._before(titles) == self.sum_below(titles)[self.roots][self.pages]
        )
        lead_container = is_container & (
            self.sum_below(is_passage & (self._before(is_passage) == 0)) > 0
        )
        lead_container &= self.sum_below(lead_container) == 1
        articles = self._has("article") & (prose_chars > 0)

        columns = [
            np.ones(len(text_len)),
            *(self._has(cue) for cue in _CUES),
            *(chars > threshold for threshold in (0, 15, 40, 100, 300, 1000)),
            *(blocks > threshold for threshold in (1, 3, 8)),
            *(link_density > threshold for threshold in (0, 0.2, 0.5, 0.8)),
            *(prose_ratio > threshold for threshold in (0.1, 0.3, 0.6, 0.9)),
            *(
                count / np.maximum(blocks, 1)
                for count in (sentences, copyright_blocks, long_blocks)
            ),
            self.sum_below(self._has("control")) > 0,
            is_multiblock_list,
            is_multiblock_list & (self._sum_children(self._has("heading")) > 0),
            is_section,
            is_section & ~maybe_boilerplate & (link_density < 0.3),
            self.inside(
                articles & (chars == prose_chars[self.roots][self.pages]) & (blocks < 3)
            ),
            is_entry,
            is_entry & (entries[self.parents] > 1),
            entries > 1,
            entries > 4,
            has_comments,
            mostly_thread,
            mostly_thread
            & ~self.inside(title_container)
            & (self.sum_below(title_container) == 0),
            mostly_thread
            & (
                self._before(prose_len * ends_sentence * ~self.inside(is_thread) >= 80)
                > 0
            ),
            mostly_thread & self.inside(self._has("heading"))[next_block],
            self._sum_children(is_entry * chars) > 0.7 * chars,
            self.inside(is_thread),
            self.inside(is_boilerplate),
            maybe_boilerplate,
            is_boilerplate,
            self.sum_below(self.inside(is_boilerplate) * text_len) > 0.8 * chars,
            self.inside(
                maybe_boilerplate & (self.sum_below(densest | last_title) == 0)
            ),
            (self._sum_children(last_title) > 0)[self.parents]
            & (self._before(last_title) > 0),
            self._has("article", "main", "content hint") & (prose_ratio > 0.9),
            maybe_boilerplate & (self.sum_below(densest | last_title) == 0),
            is_container & is_label[next_block],
            densest,
            title_container,
            lead_container,
            *self._surroundings(lead_container),
            *self._surroundings(densest),
            *self._surroundings(last_title),
            *self._surroundings(title_container),
            *self._surroundings(articles & (self._before(articles) == 0)),
            *self._surroundings(self._has("main")),
        ]
        return np.array(columns, np.float32).T
