"""Synthetic labelled pages with common layouts and filler text, for training before real labelled pages exist.

Each site marks up its components with semantic tags, descriptive class names, or neither, so the model has to learn
from structure as well as from names.
"""

from __future__ import annotations

from random import Random

# The semantic tag, if any, and the typical class names of each page component.
_PAGE_COMPONENTS = {
    "article": (
        "article",
        ("post", "article", "entry", "story", "content", "main-content"),
    ),
    "main": (
        "main",
        (
            "main",
            "content",
            "container",
            "page with-sidebar",
            "layout has-sidebar",
            "wrapper",
            "row",
        ),
    ),
    "body": ("section", ("entry-content", "article-body", "text", "prose", "part")),
    "title": ("header", ("entry-header", "headline", "post-title")),
    "header": (
        "header",
        ("header", "site-header", "masthead", "topbar", "page-header"),
    ),
    "menu": ("nav", ("menu", "main-nav", "navbar", "breadcrumbs", "pagination")),
    "footer": ("footer", ("footer", "page-footer", "copyright", "post-footer")),
    "sidebar": ("aside", ("sidebar", "widget", "related", "related-content")),
    "share": ("aside", ("share", "social", "tags", "post-share")),
    "advert": (
        None,
        ("ad", "advert", "ad-container", "sponsored-content", "promo", "banner"),
    ),
    "notice": (None, ("cookie-notice", "consent", "alert", "newsletter")),
    "comments": (None, ("comments", "discussion", "post-comments", "responses")),
    "comment": ("article", ("comment", "comment-body", "reply", "item")),
}


class _SyntheticSite:
    def __init__(self, seed: int):
        self.random, self.main_blocks = Random(seed), []
        self.naming = self.random.choice(["semantic", "classes", "none"])
        self.clutter = self.random.choice([0.2, 0.5])
        self.wordiness = self.random.choice(
            [40, 90] if self.naming == "none" else [3, 12, 40, 90]
        )

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, min_count: int, max_count: int) -> range:
        return range(self.random.randint(min_count, max_count))

    def words(self, min_words: int, max_words: int) -> str:
        return self.random.randbytes(3 * len(self.some(min_words, max_words))).hex(
            " ", 3
        )

    def part(self, name: str, content: str, *, always_named: bool = False) -> str:
        tag, classes = _PAGE_COMPONENTS[name]
        is_unnamed = (
            self.naming == "none"
            or name not in ("article", "title")
            and self.sometimes(0.12)
        )
        if is_unnamed and not always_named:
            return f"<div>{content}</div>"
        if not tag or self.naming != "semantic" or self.sometimes(0.1):
            tag = "p" if "<" not in content and self.sometimes(0.3) else "div"
        class_attr = (
            f' class="{self.random.choice(classes)}"'
            if tag in ("div", "p") or self.sometimes(0.3)
            else ""
        )
        return f"<{tag}{class_attr}>{content}</{tag}>"

    def links(self, max_words: int) -> str:
        links = [f'<a href="#">{self.words(1, max_words)}</a>' for _ in self.some(1, 7)]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.sometimes(0.6)
            else " | ".join(links)
        )

    def remark(self) -> str:
        text = self.words(
            2, 35
        ) + f' <a href="#">{self.words(1, 3)}</a>' * self.sometimes(0.4)
        return self.random.choice(
            [text, text, f"<p>{text}</p>", f"<p>{text}</p><p>{self.words(2, 25)}</p>"]
        )

    def form(self) -> str:
        return f"<form>{self.remark() * self.sometimes(0.6)}<label>{self.words(1, 3)}</label><input></form>"

    def sidebar(self, *, always_named: bool = False) -> str:
        content = self.random.choice(
            [self.links(8), self.remark(), self.remark() + self.links(8)]
        )
        if self.naming != "none" and self.sometimes(0.2):
            content = "".join(f"<p>{self.words(10, 90)}</p>" for _ in self.some(1, 6))
            always_named = True
        heading = f"<h3>{self.words(1, 3)}</h3>" * self.sometimes(0.6)
        return self.part("sidebar", heading + content, always_named=always_named)

    def comments(self, *, always_named: bool = False) -> str:
        author_templates = [
            '<div><a href="#">{}</a></div>',
            "<b>{}</b>",
            "<h4>{}</h4>",
            *[""] * (self.naming != "none"),
        ]
        author_template = self.random.choice(author_templates)
        heading = f"<h2>{self.words(1, 2)}</h2>" * self.sometimes(0.6)
        items = (
            f"{author_template.format(self.words(1, 3))}<p>{self.words(3, 80)}</p>"
            for _ in self.some(1, 7)
        )
        as_list = self.sometimes(0.3)
        content = (
            f"<ol><li>{'<li>'.join(items)}</ol>"
            if as_list
            else "".join(self.part("comment", item) for item in items)
        )
        content += self.form() * self.sometimes(0.3)
        return self.part(
            "comments",
            heading + content,
            always_named=always_named or not author_template,
        )

    def block(self, tag: str, max_words: int) -> str:
        link = self.words(1, 4) * self.sometimes(0.15)
        text = (
            ""
            if link and tag == "p" and self.sometimes(0.1)
            else self.words(1, max_words)
        )
        self.main_blocks.append(f"{text} {link}")
        content = f'{text} <a href="#">{link}</a>'
        return f"<{tag}>{content}</{tag}>" if tag else content

    def insert(self) -> str:
        """Generate an element to place between the article's paragraphs, either main content or boilerplate."""
        factories = [
            lambda: self.block("h2", 7),
            lambda: self.block(self.random.choice(["blockquote", "pre"]), 40),
            lambda: f"<blockquote>{self.block('p', 40)}</blockquote>",
            lambda: f"<figure>{self.block('figcaption', 12)}</figure>",
            lambda: f"<ul>{''.join(self.block('li', 14) for _ in self.some(2, 4))}</ul>",
            lambda: f"<table>{''.join('<tr>' + self.block('td', 3) + self.block('td', 9) for _ in range(2))}</table>",
            lambda: self.part(
                self.random.choice(["advert", "notice"]),
                self.remark(),
                always_named=True,
            ),
            lambda: f'<p class="{self.random.choice(["ad", "notice", "share"])}">{self.words(2, 50)}</p>',
            lambda: self.part("share", self.links(3)),
            lambda: self.sidebar(always_named=True),
            self.form,
        ]
        return self.random.choice(factories)()

    def article(self) -> str:
        title = (
            self.block(self.random.choice(["h1"] * 5 + ["h2"]), 10)
            if self.sometimes(0.8)
            else ""
        )
        use_wrappers = self.sometimes(0.3)
        title = self.part("title", title) if use_wrappers and title else title
        tag, template = self.random.choice(
            [("p", "{}")] * 7 + [("p", "<div>{}</div>"), ("div", "{}"), ("", "{}")]
        )
        sections, has_chapters = (
            [],
            tag == "p" and self.naming != "none" and self.sometimes(0.15),
        )
        for _ in (
            self.some(2, 8)
            if has_chapters
            else self.some(1, self.random.choice([1, 3]) if tag else 1)
        ):
            heading = self.block("h2", 7) if has_chapters else ""
            max_blocks = self.random.choice([2, 4, 10]) if tag else 1
            blocks = (
                template.format(self.block(tag, self.wordiness * (1 if tag else 5)))
                for _ in self.some(1, max_blocks)
            )
            section_body = "".join(
                block + (self.insert() if self.sometimes(0.2) else "")
                for block in blocks
            )
            sections.append(heading + section_body)
        if has_chapters or self.sometimes(0.8 if use_wrappers else 0.3):
            advert = self.part(
                "advert", self.remark(), always_named=True
            ) * self.sometimes(0.3)
            sections = [self.part("body", section) + advert for section in sections]
        body = "".join(sections) + self.part(
            "footer", self.remark(), always_named=True
        ) * self.sometimes(0.2)
        body += self.comments(always_named=True) * self.sometimes(0.12)
        split_layout = self.part("main", title + self.part("article", body))
        return self.random.choice(
            [self.part("article", title + body)] * 6
            + [split_layout, split_layout, title + body]
        )

    def page(self) -> str:
        def sample_parts(*parts: str) -> str:
            return "".join(part for part in parts if self.sometimes(self.clutter))

        brand_template = self.random.choice(
            [
                "<div>{}</div>",
                '<h1><a href="/">{}</a></h1>',
                "<h1>{}</h1>",
                "<p>{}</p>",
                "{}",
            ]
        )
        header = self.part(
            "header",
            brand_template.format(self.words(1, 6))
            + sample_parts(self.part("menu", self.links(2))),
        )
        notices = [
            self.part(name, self.remark())
            for name in ("notice", "advert", "advert", "notice")
        ]
        body = (
            self.article() if self.naming == "none" or self.sometimes(0.97) else ""
        ) + sample_parts(self.comments())
        for _ in self.some(0, 2):
            body = self.part(
                "main",
                sample_parts(sample_parts(self.sidebar()))
                + body
                + sample_parts(self.sidebar()),
            )
        footer = self.part(
            "footer", self.remark() + sample_parts(self.links(2))
        ) * self.sometimes(0.85)
        top = (
            sample_parts(header)
            + self.part("menu", self.links(2)) * self.sometimes(0.7)
            + sample_parts(*notices[:2])
        )
        if self.sometimes(0.1):
            return f"<table><tr><td>{top}<tr><td>{self.links(2)}<td>{body}<tr><td>{footer or self.remark()}</table>"
        return (
            top
            + body
            + sample_parts(self.sidebar(), sample_parts(self.form(), *notices[2:]))
            + footer
        )


def generate_labelled_layouts(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` pages as (html, main text with one block per line). One in twenty has no boilerplate."""
    pages = []
    for i in range(count):
        site = _SyntheticSite(seed * count + i)
        if i % 20:
            html = site.page()
        else:
            html = "".join(
                site.block(tag, 30)
                for tag in site.random.choice([[""], ["p"], ["h1", "p", "p"], ["div"]])
            )
        pages.append((html, "\n".join(site.main_blocks)))
    return pages
