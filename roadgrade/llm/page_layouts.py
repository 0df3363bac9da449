"""Synthetic HTML pages with known main text, for training an extractor when no labelled pages are available.

Each page embeds an article in a random layout of common boilerplate. Pages use semantic tags, descriptive class
names, both or neither, so the model cannot rely on a single type of feature.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadgrade.llm.dom_features import TOKEN_GROUPS
from roadgrade.sources.tables import create_small_df


def generate_pages(spark: SparkSession, n_pages: int = 500, seed: int = 0) -> DataFrame:
    """Return a DataFrame of synthetic pages with their `html` and main `text`."""
    pages = (generate_page(f"{seed}-{page_index}") for page_index in range(n_pages))
    return create_small_df(spark, pages, "html string, text string")


def generate_page(seed: str) -> tuple[str, str]:
    """Return the HTML and main text of one synthetic page."""
    generator = _PageGenerator(random.Random(seed))
    return generator.html(), "\n".join(generator.main_text)


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.chance = rng
        self.has_tags = rng.random() < 0.5
        self.has_names = rng.random() < 0.7
        self.is_bare = not (self.has_tags or self.has_names)
        self.clutter = rng.choice([0.15, 0.5, 0.8])
        self.paragraph_words = rng.choice(
            [(15, 60), (30, 110)] if self.is_bare else [(1, 12), (1, 70), (15, 120)]
        )
        self.main_text: list[str] = []

    def html(self) -> str:
        if self.chance.random() < 0.04:
            return self.main("", 1, 60) if self.chance.random() < 0.3 else self.body()
        if self.has_names and self.chance.random() < 0.04:
            return (
                self.menu()
                + self.some(self.notice, self.advert, self.form)
                + self.footer()
            )
        header = (
            self.some(self.notice, self.masthead, self.advert)
            + self.menu()
            + self.some(self.advert)
        )
        column = (
            self.some(self.menu)
            + self.article()
            + self.some(self.advert, self.form, self.sidebar, self.comments)
        )
        tag = self.chance.choice(["main", "div"])
        class_name = self.chance.choice(["main", "content", "col"])
        column = self.wrapped(column, tag, class_name)
        columns = [column, self.some(self.sidebar)]
        self.chance.shuffle(columns)
        is_table = not self.has_tags and self.chance.random() < 0.15
        content = (
            f"<table><tr><td>{columns[0]}<td>{columns[1]}</table>"
            if is_table
            else self.wrapped("".join(columns))
        )
        page = (
            header
            + content
            + self.some(self.advert, self.form, self.notice)
            + self.footer()
        )
        if self.chance.random() < 0.08 and "<h1>" in column:
            return self.chance.choice(
                ['<div class="has-sidebar">{}</div>', "<form><input>{}</form>"]
            ).format(page)
        return self.wrapped(page)

    def article(self) -> str:
        title = self.main("h1", 1, 12) if self.chance.random() < 0.85 else ""
        if title and self.chance.random() < 0.25:
            title = self.element(
                "header", "entry-header", title + self.some(self.links)
            )
        body = self.body()
        if self.chance.random() < 0.4:
            body = self.element("div", self.name("content"), body)
        extras = (
            self.some(self.form, self.footer, self.sidebar, self.comments, rate=0.15)
            if self.has_names
            else ""
        )
        tag = (
            self.chance.choice(["article", "article", "main", "section", "div"])
            if self.has_names
            else "article"
        )
        class_name = self.chance.choice(
            [self.name("content"), self.name("content"), "box"]
        )
        return self.element(tag, class_name, title + body + extras)

    def body(self) -> str:
        parts = [self.paragraph() for _ in range(3 if self.is_bare else 1)]
        for _ in range(int(self.chance.lognormvariate(1.7, 1.4))):
            builders = [self.paragraph, self.structure, self.section, self.interruption]
            parts.append(
                self.chance.choices(builders, [14, 3, 1, 2 * self.clutter])[0]()
            )
        return "".join(parts)

    def paragraph(self) -> str:
        tag = self.chance.choices(["p", "div", ""], [18, 1, 1])[0]
        return self.main(tag, *self.paragraph_words) + ("" if tag else "<br><br>")

    def section(self) -> str:
        tag = self.chance.choice(["section", "div"])
        return f"<{tag}>{self.main('h2', 1, 8)}{self.repeated(self.paragraph, 1, 4)}</{tag}>"

    def structure(self) -> str:
        return self.chance.choice(
            [
                lambda: self.main(self.chance.choice(["h2", "h3"]), 1, 8),
                lambda: self.main(self.chance.choice(["pre", "blockquote"]), 3, 40),
                lambda: f"<blockquote>{self.main('p', 3, 40)}</blockquote>",
                lambda: f"<figure><img>{self.main('figcaption', 2, 14)}</figure>",
                lambda: f"<ul>{self.repeated(lambda: self.main('li', 1, 16), 2, 5)}</ul>",
                lambda: f"<table>{self.repeated(self.table_row, 1, 3)}</table>",
            ]
        )()

    def table_row(self) -> str:
        return "<tr>" + self.main("td", 1, 5) + self.main("td", 1, 5)

    def interruption(self) -> str:
        builders = [self.advert, self.sidebar, self.form, self.menu]
        return self.chance.choice(
            [*builders, self.advert, self.notice] if self.has_names else builders
        )()

    def menu(self) -> str:
        return self.element("nav", self.name("menu"), self.links())

    def masthead(self) -> str:
        title = self.filler(self.chance.choice(["h1", "div", "p"]), 1, 4)
        return self.element(
            "header",
            self.name("frame"),
            title + self.some(lambda: self.filler("p", 3, 10), self.menu),
        )

    def footer(self) -> str:
        return self.element(
            "footer", self.name("frame"), self.some(self.links) + self.blurb()
        )

    def sidebar(self) -> str:
        heading = self.some(lambda: self.filler("h3", 1, 3))
        content = (
            self.links()
            if self.is_bare
            else self.some(self.links, self.blurb, rate=0.6) or self.blurb()
        )
        tag = self.chance.choice(["aside", "div"]) if self.has_names else "aside"
        return self.element(tag, self.name("sidebar"), heading + content)

    def notice(self) -> str:
        return self.element(
            "div",
            self.name("notice"),
            self.blurb() + self.some(lambda: "<button>OK</button>"),
        )

    def advert(self) -> str:
        if not self.has_names:
            return f"<div><a>{self.words(3, 20)}</a></div>"
        if self.chance.random() < 0.2:
            template = self.chance.choice(["{}", "<div>{}</div>"])
            return template.format(
                self.element("p", self.name("advert"), self.words(2, 30))
            )
        return self.element(
            "div",
            self.name("advert"),
            self.blurb() + self.some(lambda: self.filler("a", 1, 4)),
        )

    def form(self) -> str:
        fields = self.repeated(
            lambda: f"<div>{self.filler('label', 1, 3)}<input></div>",
            int(self.is_bare),
            2,
        )
        return self.element("form", self.name("form"), self.blurb() + fields)

    def comments(self) -> str:
        def build_comment() -> str:
            content = f"<div>{self.filler(author_tag, 1, 2)} {self.words(1, 3)}</div>{self.blurb()}"
            return self.element(
                tag,
                self.chance.choice([self.name("comments"), "item", "text"]),
                content,
            )

        tag = self.chance.choice(["div", "div", "article", "li"])
        author_tag = self.chance.choice(["a", "b"])
        heading = self.some(lambda: self.filler("h2", 1, 3), rate=0.7)
        thread = heading + self.repeated(build_comment, 1, 6) + self.some(self.form)
        return self.element(
            self.chance.choice(["section", "div"]), self.name("comments"), thread
        )

    def links(self) -> str:
        max_words = self.chance.choice([1, 3, 9])
        if self.chance.random() < 0.6:
            return f"<ul>{self.repeated(lambda: '<li>' + self.filler('a', 1, max_words), 2, 5)}</ul>"
        return f"<div>{self.repeated(lambda: self.filler('a', 1, max_words) + ' | ', 2, 7)}</div>"

    def blurb(self) -> str:
        max_words = self.chance.choice([12, 25, 50 if self.is_bare else 90])
        return self.filler(self.chance.choice(["p", "span"]), 2, max_words)

    def element(self, tag: str, class_name: str, content: str) -> str:
        """Render an element with a semantic tag, a class name, both or neither, depending on the page's style."""
        if not self.has_tags and tag not in ("p", "li"):
            tag = "div"
        is_semantic = tag not in ("div", "section", "p", "li")
        if not self.has_names or (is_semantic and self.chance.random() < 0.7):
            return f"<{tag}>{content}</{tag}>"
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def wrapped(
        self, content: str, tag: str = "div", class_name: str = "wrapper"
    ) -> str:
        return (
            self.element(tag, class_name, content)
            if self.chance.random() < 0.4
            else content
        )

    def main(self, tag: str, min_words: int, max_words: int) -> str:
        text = self.words(min_words, max_words)
        self.main_text.append(text)
        words = text.split()
        if len(words) > 3 and self.chance.random() < 0.25:
            n_linked = self.chance.randint(1, len(words) // 2)
            text = f"{' '.join(words[:-n_linked])} <a>{' '.join(words[-n_linked:])}</a>"
        return f"<{tag}>{text}</{tag}>" if tag else text

    def filler(self, tag: str, min_words: int, max_words: int) -> str:
        return f"<{tag}>{self.words(min_words, max_words)}</{tag}>"

    def name(self, group: str) -> str:
        template = self.chance.choice(["{}", "{}", "site-{}", "{}-box", "post-{}"])
        return template.format(self.chance.choice(TOKEN_GROUPS[group]))

    def words(self, min_words: int, max_words: int) -> str:
        lengths = [
            self.chance.randint(1, 10)
            for _ in range(self.chance.randint(min_words, max_words))
        ]
        return " ".join(
            "".join(self.chance.choices(string.ascii_lowercase, k=length))
            for length in lengths
        )

    def some(self, *builders: Callable[[], str], rate: float | None = None) -> str:
        return "".join(
            builder()
            for builder in builders
            if self.chance.random() < (rate or self.clutter)
        )

    def repeated(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            builder() for _ in range(self.chance.randint(min_count, max_count))
        )
