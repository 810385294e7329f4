"""Generate labelled pages to bootstrap training, using common web layouts filled with synthetic text.

Layouts cover semantic markup, descriptive and opaque class names, and tables, so the model can't overfit to one feature.
"""

from __future__ import annotations

import random
from collections.abc import Callable

# Maps each page component to its semantic tag and typical class names.
PARTS = {
    "wrapper": (
        "div",
        [
            "page",
            "container",
            "wrapper",
            "row",
            "site-content",
            "content-sidebar-wrap",
            "ad-margins",
        ],
    ),
    "main": ("main", ["main", "content", "primary", "column"]),
    "article": ("article", ["post", "article", "story", "entry", "content"]),
    "body": ("section", ["entry-content", "article-body", "text", "prose"]),
    "heading": ("header", ["entry-header", "post-head", "headline"]),
    "credit": ("footer", ["byline", "post-meta", "author", "date"]),
    "header": ("header", ["site-header", "masthead", "top", "banner"]),
    "menu": ("nav", ["menu", "navbar", "breadcrumbs", "main-nav", "pagination"]),
    "sidebar": ("aside", ["sidebar", "widget", "related-posts", "rail"]),
    "notice": ("div", ["cookie-banner", "notice", "consent", "alert"]),
    "advert": ("div", ["ad", "advert", "sponsored-content", "promo"]),
    "share": ("aside", ["share", "social", "post-tags"]),
    "signup": ("div", ["newsletter", "subscribe", "search"]),
    "comments": ("section", ["comments", "comment-list", "discussion", "responses"]),
    "comment": ("article", ["comment", "reply", "comment-body", "item"]),
    "footer": ("footer", ["footer", "site-footer", "bottom", "legal"]),
}

# Boilerplate components that can also appear inside an article.
INSERTS = ["advert", "advert", "header", "notice", "share", "sidebar", "signup"]

# Article section headings whose slugified ids resemble boilerplate component names.
TOPICS = [
    "Discussion",
    "Related work",
    "The response",
    "Cookie recipes",
    "Search",
    "Legal status",
    "Side effects",
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa ze an er in on".split()


class _SyntheticPage:
    """A page with a randomly sampled style. ``blocks`` accumulates the main text during rendering."""

    def __init__(self, rng: random.Random):
        self.draw, self.blocks = rng, []
        self.semantic, self.named = rng.choice(
            [(True, True), (True, False), (False, True), (False, False)]
        )
        self.paragraph = rng.choice(["p"] * 5 + ["div"])
        # The model sums evidence over a node's children, so training needs articles and threads of varying length.
        self.most_passages = rng.choice([1, 3, 6, 12, 40])
        self.most_comments = rng.choice([2, 4, 4, 6, 24])
        self.most_words = rng.choice([12, 90, 90, 90, 90, 400])
        self.variety = rng.choice([0, 1, 1]) * min(1, 6 / self.most_passages)

    def _maybe(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self.draw.random() < probability else ""

    def _several(
        self, min_count: int, max_count: int, render: Callable[[], str]
    ) -> str:
        return "".join(render() for _ in range(self.draw.randint(min_count, max_count)))

    def _words(self, min_words: int, max_words: int) -> str:
        syllable_counts = self.draw.choices(
            (1, 2, 3, 4), k=self.draw.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self.draw.choices(_SYLLABLES, k=count)) for count in syllable_counts
        ).capitalize()

    def _prose(self, max_words: int = 90) -> str:
        return self._words(
            1, self.draw.choice([max_words // 6, max_words // 2, max_words])
        ) + self.draw.choice([*"......?!", ""])

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/page">{self._words(1, max_words)}</a> '

    def _box(self, component: str, inner_html: str) -> str:
        tag, classes = PARTS[component]
        tag = tag if self.semantic and self.draw.random() < 0.85 else "div"
        use_descriptive_name = self.draw.random() < (0.9 if self.named else 0.1)
        name = (
            self.draw.choice(classes)
            if use_descriptive_name
            else f"c{self.draw.randrange(99)}"
        )
        attribute = self.draw.choice(["class", "class", "id"])
        return f'<{tag} {attribute}="{name}">{inner_html}</{tag}>'

    def _maybe_boxed(self, probability: float, component: str, inner_html: str) -> str:
        return (
            self._box(component, inner_html)
            if self.draw.random() < probability
            else inner_html
        )

    def _links(self, max_words: int = 2) -> str:
        if self.draw.random() < 0.3:
            return self._several(2, 6, lambda: self._link(max_words) + "| ")
        return f"<ul>{self._several(1, 5, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _line(self, text: str) -> str:
        return self.draw.choice(
            ["{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]
        ).format(text)

    def _caption(self) -> str:
        return self._maybe(0.6, lambda: f"<h3>{self._words(1, 3)}</h3>")

    def _menu(self) -> str:
        return self._box("menu", self._links())

    def _advert(self) -> str:
        return self._box(
            "advert", self._line(self._prose(30)) + self._maybe(0.5, self._link)
        )

    def _notice(self) -> str:
        action = self.draw.choice(
            ["", self._link(), f"<button>{self._words(1, 2)}</button>"]
        )
        return self._box("notice", self._line(self._prose(50)) + action)

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 4)}</label><input><button>{self._words(1, 2)}</button>"
        return self._maybe_boxed(
            0.4,
            "signup",
            f"<form>{self._caption()}{self._line(self._prose(30))}{fields}</form>",
        )

    def _sidebar(self) -> str:
        def render_teaser() -> str:
            return f"<div><h4>{self._link(8)}</h4><p>{self._prose(40)}</p></div>"

        widgets = [
            lambda: self._links(8),
            lambda: f"<p>{self._prose(60)}</p>",
            lambda: self._several(2, 3, render_teaser),
        ]
        return self._box(
            "sidebar",
            self._several(1, 2, lambda: self._caption() + self.draw.choice(widgets)()),
        )

    def _thread(self) -> str:
        author_template = self.draw.choice(
            [
                "<b>{}</b>",
                '<a href="/reader">{}</a>',
                "<h4>{}</h4>",
                "<div>{}</div>",
                "",
            ]
        )
        tag = self.draw.choice([None] * 5 + ["li", "li", "blockquote"])
        inline_template = self.draw.choice([None] * 4 + ["{} {}", "<p>{} {}</p>"])

        def render_comment() -> str:
            inner_html = author_template.format(self._words(1, 3)) + self._several(
                1, 2, lambda: f"<p>{self._prose()}</p>"
            )
            if inline_template:
                inner_html = inline_template.format(
                    author_template.format(self._words(1, 3)), self._prose()
                )
            return (
                f"<{tag}>{inner_html}</{tag}>"
                if tag
                else self._box("comment", inner_html)
            )

        return ("<ol>{}</ol>" if tag == "li" else "{}").format(
            self._several(1, self.most_comments, render_comment)
        )

    def _comments(self) -> str:
        if self.named and self.draw.random() < 0.1:
            return f'<div id="discussion"><h2>Discussion</h2>{self._thread()}</div>'
        return self._box(
            "comments", self._caption() + self._thread() + self._maybe(0.3, self._form)
        )

    def _content(self, tag: str, text: str, starts_with_link: bool = False) -> str:
        self.blocks.append(text)
        words = text.split()
        if len(words) > 5 and (starts_with_link or self.draw.random() < 0.3):
            link_start = 0 if starts_with_link else self.draw.randrange(len(words) - 2)
            words[link_start : link_start + 2] = [
                f'<a href="/source">{words[link_start]}',
                f"{words[link_start + 1]}</a>",
            ]
        return f"<{tag}>{' '.join(words)}</{tag}>" if tag else " ".join(words)

    def _interruption(self) -> str:
        """Render in-article boilerplate that is identifiable by its markup or links."""
        text = self._line(self._prose(40))
        class_name = self.draw.choice(PARTS[self.draw.choice(INSERTS)][1])
        variants = [
            f'<div class="{class_name}">{text}</div>',
            f'<p class="{class_name}">{self._prose(40)}</p>',
        ] * 3
        variants += [
            f'<span class="ad">{self._prose(20)}</span>',
            f"<div hidden>{text}</div>",
            f'<p style="display: none">{self._prose()}</p>',
            f"<aside>{text}</aside>",
            self._box("share", self._links()),
            self._box("sidebar", self._caption() + self._links(8)),
            self._box("advert", self._link(12)),
            self._form(),
            self._line("Advertisement"),
        ]
        return self.draw.choice(variants)

    def _passage(self) -> str:
        def render_row() -> str:
            return f"<tr>{self._several(2, 3, lambda: self._content('td', self._words(1, 4)))}</tr>"

        block_renderers = [
            lambda: self._content("h2", self._words(1, 8)),
            lambda: self._content("pre", self._prose()),
            lambda: f"<blockquote>{self._content(self.draw.choice(['p', '']), self._prose())}</blockquote>",
            lambda: f"<ul>{self._several(1, 4, lambda: self._content('li', self._prose(30)))}</ul>",
            lambda: f"<ul>{self._several(2, 7, lambda: self._content('li', self._words(8, 25), True))}</ul>",
            lambda: f"<figure><img>{self._content('figcaption', self._prose(20))}</figure>",
            lambda: f"<table>{self._several(1, 2, render_row)}</table>",
        ]
        extra_block = self._maybe(0.4 * self.variety, self.draw.choice(block_renderers))
        paragraph = self._content(self.paragraph, self._prose(self.most_words))
        return (
            extra_block
            + paragraph
            + self._maybe(0.25 * self.variety, self._interruption)
        )

    def _wrapped_passage(self) -> str:
        return f"<div>{self._maybe_boxed(0.6, 'body', self._passage())}</div>"

    def _section(self) -> str:
        topic = self._maybe(0.5, lambda: self.draw.choice(TOPICS)) or self._words(1, 4)
        tag = "section" if self.semantic else "div"
        slug = topic.lower().replace(" ", "-")
        return f'<{tag} id="{slug}">{self._content("h2", topic)}{self._several(1, 3, self._passage)}</{tag}>'

    def _article(self) -> str:
        if self.semantic and self.draw.random() < 0.04:
            return f"<article>{self._content('p', self._words(1, 3))}</article>"
        title_tag = self.draw.choice(["h1"] * 3 + ["h2"])
        heading = self._maybe(
            0.85,
            lambda: self._content(
                title_tag, self._words(1, 12) + self._maybe(0.3, lambda: ".")
            ),
        )
        if self.named and self.draw.random() < 0.4:
            heading += self._box(
                "credit", self._words(1, 4) + self._maybe(0.5, self._link)
            )
        heading = heading and self._maybe_boxed(0.25, "heading", heading)
        layout_sample = self.draw.random()
        if layout_sample < 0.1:
            body = self._maybe_boxed(0.5, "body", self._content("", self._prose(400)))
        elif layout_sample < 0.25:
            body = self._several(
                2, 3, lambda: self._box("body", self._several(1, 3, self._passage))
            )
        elif layout_sample < 0.35:
            body = self._several(1, self.most_passages, self._wrapped_passage)
        elif layout_sample < 0.39:
            body = f"<ol>{self._several(1, self.most_passages, lambda: self._content('li', self._prose()))}</ol>"
        elif layout_sample < 0.52:
            body = self._several(0, 2, self._passage) + self._several(
                1, 4, self._section
            )
        else:
            body = self._maybe_boxed(
                0.3, "body", self._several(1, self.most_passages, self._passage)
            )
        body += self._maybe(0.06, lambda: f"<h3>Comments</h3>{self._thread()}")
        if self.draw.random() < 0.1:
            return heading + self._box("article", body)
        if self.named and self.draw.random() < 0.15:
            return heading + body
        return self._box("article", heading + body + self._maybe(0.15, self._comments))

    def write(self) -> str:
        main_column = (
            self._maybe(0.2, self._menu)
            + self._maybe(0.4, self._advert)
            + self._article()
        )
        main_column += (
            self._maybe(0.2, self._sidebar)
            + self._maybe(0.2, self._advert)
            + self._maybe(0.5, self._comments)
        )
        columns = [
            self._maybe_boxed(0.5, "main", main_column),
            self._maybe(0.6, self._sidebar),
        ]
        self.draw.shuffle(columns)
        if not self.semantic and self.draw.random() < 0.3:
            columns.append(
                self._maybe(
                    0.6,
                    lambda: f"{self._prose(40)}<br>{self._several(0, 4, self._link)}",
                )
            )
            top_row = self._maybe(0.5, lambda: f"<tr><td>{self._prose(20)}</td></tr>")
            content = (
                f"<table>{top_row}<tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
            )
        else:
            content = self._maybe_boxed(0.4, "wrapper", "".join(columns))
        site_name = self.draw.choice(
            ["<h1>{}</h1>", "<h1>{}</h1>", "<div>{}</div>", "{}"]
        )
        site_name = site_name.format(self._maybe(0.3, self._link) or self._words(1, 3))
        masthead = (
            site_name
            + self._maybe(0.4, lambda: f"<p>{self._prose(20)}</p>")
            + self._maybe(0.5, self._menu)
        )
        legal = self._line(
            self._maybe(0.6, lambda: "&copy; ") + self._prose(40)
        ) + self._maybe(0.5, self._links)
        header = self._maybe(0.25, self._notice) + self._maybe(
            0.7, lambda: self._box("header", masthead)
        )
        footer = self._maybe(0.2, self._form) + self._maybe(
            0.9, lambda: self._box("footer", legal)
        )
        body = self._maybe_boxed(
            0.4, "wrapper", header + self._maybe(0.7, self._menu) + content + footer
        )
        if self.draw.random() < 0.05:
            body = f"<form>{body}</form>"
        return f"<html><body>{body}{self._maybe(0.2, self._notice)}</body></html>"

    def write_bare(self) -> str:
        """Render article content without a surrounding page layout."""
        renderers = [
            self._article,
            lambda: self._content("", self._prose()),
            lambda: self._several(1, 3, self._passage),
        ]
        return self.draw.choice(renderers)()

    def write_without_article(self) -> str:
        self.semantic = self.named = True
        renderers = [
            self._menu,
            self._advert,
            self._notice,
            self._form,
            lambda: self._box("footer", self._prose(30)),
        ]
        return "".join(
            self._maybe(0.6, render)
            for render in [*renderers, self._sidebar, self._comments]
        )


def generate_training_pages(count: int = 2000, seed: int = 0) -> list[tuple[str, str]]:
    """Generate an ``(html, main_text)`` pair for each page, with one block per line in ``main_text``."""
    rng, pages = random.Random(seed), []
    for _ in range(count):
        page = _SyntheticPage(rng)
        [render] = rng.choices(
            [page.write, page.write_bare, page.write_without_article], [84, 10, 6]
        )
        pages.append((render(), "\n".join(page.blocks)))
    return pages
