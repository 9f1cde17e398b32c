"""Generate labelled synthetic training pages from filler words and common web layouts.

Crawled pages can be labelled automatically only when their markup is explicit. Synthetic pages
cover the other cases: plain ``div`` and table layouts, and boilerplate nested inside an article.
"""

from __future__ import annotations

import random

from retailmart.llm.html_blocks import BLOCK_TAGS, CONTENT, SECTION_KEYWORDS

FILLER_WORDS = "a to of the with word about number between something".split()
BOILERPLATE_SECTIONS = [section for section in SECTION_KEYWORDS if section != CONTENT]


def generate_synthetic_pages(count: int) -> list[tuple[str, str]]:
    """Deterministically generate the HTML and main text of ``count`` pages."""
    return [_PageGenerator(seed).compose() for seed in range(count)]


class _PageGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.lines: list[str] = []
        self.phrases = 0
        self.names_content = self.chance(0.65)
        self.naming = self.random.choice((1.0, 1.0, 0.7, 0.0))
        self.paragraph = "p" if self.chance(0.75) else "div"
        self.in_table = self.chance(0.15)

    def compose(self) -> tuple[str, str]:
        top_boilerplate = self.some_furniture(
            "notice", "header", "menu", "form", "advert", "sidebar"
        )
        article = self.article()
        bottom_boilerplate = self.some_furniture(
            "comments", "form", "sidebar", "advert"
        )
        if self.names_content and self.chance(0.4):
            article = self.wrapped(CONTENT, article + bottom_boilerplate, named=True)
            bottom_boilerplate = ""
        page = (
            top_boilerplate
            + article
            + bottom_boilerplate
            + self.some_furniture("menu", "footer", "notice")
        )
        wrapper = self.random.choice(("{}", "{}", "<div>{}</div>"))
        return wrapper.format(page), "\n".join(self.lines)

    def article(self) -> str:
        parts = [self.headline()] if self.chance(0.85) else []
        body = [self.passage() for _ in range(self.random.choice((1, 2, 4, 8, 12)))]
        if self.naming and self.chance(0.5):
            boilerplate = self.furniture(
                self.random.choice(BOILERPLATE_SECTIONS), named=True
            )
            body.insert(self.random.randint(0, len(body)), boilerplate)
        wrapper = self.random.choice(
            ("{}", "{}", "<div>{}</div>", "<section>{}</section>")
        )
        step = self.random.choice((3, len(body)))
        parts += [
            wrapper.format("".join(body[i : i + step]))
            for i in range(0, len(body), step)
        ]
        return self.wrapped(CONTENT, "".join(parts), self.names_content)

    def headline(self) -> str:
        headline = f"<h1>{self.line(2, 12)}</h1>"
        if self.names_content and self.chance(0.3):
            return f"<header>{headline}<p>{self.phrase(2, 8)}</p></header>"
        return f"<div>{headline}</div>" if self.chance(0.1) else headline

    def passage(self) -> str:
        if self.chance(0.7):
            tag = self.random.choice(
                (*[self.paragraph] * 6, "div", "blockquote", "pre")
            )
            return (
                f"<{tag}>{self.line(1, self.random.choice((12, 60, 200)), '.')}</{tag}>"
            )
        outer_tag, inner_tag = self.random.choice(
            [
                ("", "h2"),
                ("", "h3"),
                ("ul", "li"),
                ("ol", "li"),
                ("table", "td"),
                ("dl", "dd"),
            ]
        )
        count = self.random.randint(2, 4) if outer_tag else 1
        items = "".join(
            f"<{inner_tag}>{self.line(1, 10)}</{inner_tag}>" for _ in range(count)
        )
        return f"<{outer_tag}>{items}</{outer_tag}>" if outer_tag else items

    def line(self, min_words: int, max_words: int, suffix: str = "") -> str:
        """Generate and record a main-text block, sometimes wrapping part of it in a link."""
        text = self.phrase(min_words, max_words) + (suffix if self.chance(0.85) else "")
        self.lines.append(text)
        link_chars = int(
            len(text) * self.random.choice((0.1, 0.3, 1 if self.names_content else 0.2))
        )
        return (
            f"<a href=/>{text[:link_chars]}</a>{text[link_chars:]}"
            if self.chance(0.15)
            else text
        )

    def some_furniture(self, *sections: str) -> str:
        selected = [section for section in sections if self.chance(0.5)]
        return "".join(
            self.furniture(section, self.chance(self.naming)) for section in selected
        )

    def furniture(self, section: str, named: bool) -> str:
        item_range = range(self.random.randint(1, 5))
        if named and self.chance(0.35):
            tags = self.random.choices(
                ("p", "p", "p", "div", "li", "h2", "h3"), k=len(item_range)
            )
            inner_html = "".join(
                f"<{tag}>{self.phrase(2, 90)}.</{tag}>" for tag in tags
            )
        elif section == "comments":
            inner_html = f"<h3>{self.phrase(1, 3)}</h3>" + "".join(
                self.comment(named) for _ in item_range
            )
        elif section in ("menu", "sidebar"):
            template = self.random.choice(
                ("<li>{}</li>", "<p>{}</p>", "<div>{}</div>", "{} | ")
            )
            inner_html = "".join(
                template.format(self.link(8 if section == "sidebar" else 2))
                for _ in item_range
            )
            inner_html = f"<ul>{inner_html}</ul>" if "li" in template else inner_html
        elif section == "header":
            inner_html = self.random.choice(("<h1>{}</h1>", "<p>{}</p>", "{}")).format(
                self.phrase(1, 5)
            )
        elif section == "footer":
            inner_html = self.random.choice(("<p>© {}</p>", "© {}.", "{}")).format(
                self.phrase(3, 20)
            )
        else:
            inner_html = (
                f"{self.phrase(2, 25)}. {self.link(2) if self.chance(0.5) else ''}"
            )
        return self.wrapped(section, inner_html, named)

    def comment(self, named: bool) -> str:
        comment_html = (
            f"<div>{self.link(2)} {self.phrase(1, 3)}</div><p>{self.phrase(3, 40)}.</p>"
        )
        return self.wrapped(CONTENT, comment_html, named and self.chance(0.3))

    def wrapped(self, section: str, inner_html: str, named: bool) -> str:
        keywords = SECTION_KEYWORDS[section].split()
        keyword = keywords[0] if self.chance(0.5) else self.random.choice(keywords)
        if named and keyword in BLOCK_TAGS and self.chance(0.7):
            return f"<{keyword}>{inner_html}</{keyword}>"
        attribute = f'class="{keyword if named else self.random.choice("uvwxyz")}"'
        if self.in_table:
            return f"<table><tr><td {attribute}>{inner_html}</table>"
        tag = self.random.choice(("div", "div", "section"))
        return f"<{tag} {attribute}>{inner_html}</{tag}>"

    def link(self, max_words: int) -> str:
        return f"<a href=/>{self.phrase(1, max_words)}</a>"

    def phrase(self, min_words: int, max_words: int) -> str:
        """Generate filler words plus a serial number that makes each block in a page unique."""
        self.phrases += 1
        words = self.random.choices(
            FILLER_WORDS, k=self.random.randint(min_words, max_words) - 1
        )
        return " ".join([*words, str(self.phrases)])

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
