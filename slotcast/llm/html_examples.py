"""Generate training examples for the block labeller without manual annotation.

Pages with semantic markup provide weak labels. A model trained only on those would just learn the
markup, so real paragraphs are also inserted into synthetic layouts that often omit it.
"""

import html
import random
import string
from collections.abc import Sequence

from slotcast.llm.html_blocks import ARTICLE_BIT, CONTENT, FURNITURE, Leaf, parse_leaves

Example = tuple[list[Leaf], list[bool]]

# Prefix for main-content blocks in synthetic pages, stripped once the labels are extracted.
_MARKER = "\ue000"


def self_labelled(page: str) -> Example | None:
    """Return a page's leaves and labels inferred from its markup, or None if no content is marked."""
    leaves = parse_leaves(page)
    for content_bit in (ARTICLE_BIT, CONTENT):
        labels = [
            leaf.path & (content_bit | FURNITURE) == content_bit for leaf in leaves
        ]
        if any(labels):
            return leaves, labels
    return None


class SyntheticPageGenerator:
    """Generates random pages with ground-truth labels from the given paragraphs."""

    def __init__(self, paragraphs: Sequence[str], seed: int) -> None:
        escaped = [html.escape(text) for text in paragraphs if _MARKER not in text]
        self._paragraphs = escaped or [
            "Some words stand here. " * repeats for repeats in (1, 3, 8, 20)
        ]
        self._random = random.Random(seed)
        self._styles = (1.0, 1.0, 1.0)

    def example(self) -> Example:
        """Generate a labelled page that uses semantic tags, class names, neither, or a mix."""
        choice = self._random.choice
        rand = self._random.random
        self._styles = choice(
            [(1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 1, 0), (1, 1, 1), (2, 2, 1)]
        )

        def sample_sections(probability: float, *builders) -> str:
            return "".join(builder() for builder in builders if rand() < probability)

        body = sample_sections(0.3, self._sidebar, self._advert) + self._article()
        body += sample_sections(
            0.4, self._advert, self._menu, self._comments, self._form, self._sidebar
        )
        page = sample_sections(
            0.6, self._notice, self._header, self._menu, self._advert
        )
        page += choice(
            [body, body, f"<div>{body}</div>", f"<div><div>{body}</div></div>"]
        )
        page += sample_sections(0.8, self._footer) + sample_sections(0.2, self._notice)
        leaves = parse_leaves(
            f"<html><body>{page}</body></html>" if rand() < 0.9 else page
        )
        labels = [leaf.text.startswith(_MARKER) for leaf in leaves]
        return [
            leaf._replace(text=leaf.text.lstrip(_MARKER)) for leaf in leaves
        ], labels

    def bare_example(self) -> Example:
        """Generate a labelled page with no boilerplate."""
        tag = self._random.choice(["p", "p", "div", "br"])
        texts = [self._paragraph() for _ in range(self._random.choice([1, 1, 2, 3, 8]))]
        page = "".join(f"<{tag}>{text}</{tag}>" for text in texts)
        leaves = parse_leaves(
            self._random.choice(["", "<body>", "<html><body>"]) + page
        )
        return leaves, [True] * len(leaves)

    def _article(self) -> str:
        choice = self._random.choice
        rand = self._random.random
        tag = choice(["p", "p", "p", "p", "div", "br"])
        blocks = []
        for _ in range(choice([1, 2, 3, 4, 6, 8, 12, 18])):
            link = f' <a href="/">{self._phrase(3)}</a>.' if rand() < 0.1 else ""
            blocks.append(f"<{tag}>{_MARKER}{self._paragraph()}{link}</{tag}>")
            if rand() < 0.2:
                blocks.append(self._inset())
            if rand() < 0.12:
                boilerplate_builder = choice(
                    [self._advert, self._advert, self._notice, self._menu, self._form]
                )
                blocks.append(self._marked(boilerplate_builder))
        if rand() < 0.2:
            blocks.append(
                self._marked(choice([self._comments, self._footer, self._sidebar]))
            )
        title = f"<h1>{_MARKER}{self._phrase(12)}</h1>" if rand() < 0.85 else ""
        body_template = choice(
            ["{}", "{}", "{}", "<div>{}</div>", "<section>{}</section>"]
        )
        inner_html = title + body_template.format("".join(blocks))
        article = self._part(
            choice(["article", "article", "main"]),
            choice(["content", "post"]),
            inner_html,
        )
        if article.startswith("<article") and rand() < 0.3:
            return self._part("main", "main", article + choice(["", self._comments()]))
        return article

    def _inset(self) -> str:
        """Generate non-paragraph article content, such as a heading, quote, list or table."""
        template, tag, count = self._random.choice(
            [
                ("{}", "h2", 1),
                ("{}", "h3", 1),
                ("{}", "h4", 1),
                ("{}", "pre", 1),
                ("{}", "blockquote", 1),
                ("<blockquote>{}</blockquote>", "p", 1),
                ("<figure>{}</figure>", "figcaption", 1),
                ("<ul>{}</ul>", "li", 3),
                ("<ol>{}</ol>", "li", 3),
                ("<dl>{}</dl>", "dd", 2),
                ("<table><tr>{}</tr></table>", "td", 4),
                ("<table><tbody><tr>{}</tr></tbody></table>", "th", 2),
            ]
        )
        elements = (f"<{tag}>{_MARKER}{self._phrase(14)}</{tag}>" for _ in range(count))
        return template.format("".join(elements))

    def _menu(self) -> str:
        links = [
            f'<a href="/">{self._phrase(4)}</a>'
            for _ in range(self._random.randint(2, 7))
        ]
        list_html = f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        return self._part(
            "nav",
            "menu",
            self._random.choice([list_html, list_html, " | ".join(links)]),
        )

    def _header(self) -> str:
        tag = self._random.choice(["div", "p", "h1", "h2", "a"])
        menu = self._random.choice(["", self._menu()])
        return self._part(
            "header", "masthead", f"<{tag}>{self._phrase(4)}</{tag}>{menu}"
        )

    def _notice(self) -> str:
        button = self._random.choice(["", f"<button>{self._phrase(2)}</button>"])
        return self._part("dialog", "notice", self._remark(25) + button)

    def _advert(self) -> str:
        return self._part(
            "aside", "ad", self._remark(self._random.choice([8, 20, 200]))
        )

    def _sidebar(self) -> str:
        widget = self._random.choice(
            [self._menu(), self._remark(80), self._remark(30) + self._menu()]
        )
        return self._part("aside", "sidebar", f"<h3>{self._phrase(3)}</h3>{widget}")

    def _form(self) -> str:
        fields = (
            f"<label>{self._phrase(8)}</label><input><button>{self._phrase(2)}</button>"
        )
        return f"<form>{self._random.choice(['', self._remark(15)])}{fields}</form>"

    def _comments(self) -> str:
        template = self._random.choice(
            [
                "<div><b>{}</b><p>{}</p></div>",
                "<div><div>{}</div><div>{}</div></div>",
                "<div><p>{1}</p></div>",
                "<ol><li>{}: {}</li></ol>",
            ]
        )
        count = self._random.randint(1, 5)
        entries = "".join(
            template.format(self._phrase(2), self._paragraph()) for _ in range(count)
        )
        heading = self._random.choice(["", "<h2>{}</h2>", "<h3>{}</h3>"]).format(
            self._phrase(2)
        )
        if self._random.random() < 0.15:
            return f'<section id="comments">{heading}<article>{entries}</article></section>'
        return self._part('section class="comments"', "comments", heading + entries)

    def _footer(self) -> str:
        menu = self._random.choice(["", self._menu()])
        return self._part("footer", "footer", menu + self._remark(20))

    def _marked(self, builder) -> str:
        """Build a section with a semantic tag or class, for use where nothing else identifies it."""
        saved_styles, self._styles = self._styles, (1, 1, 0)
        section, self._styles = builder(), saved_styles
        return section

    def _part(self, tag: str, class_name: str, inner_html: str) -> str:
        random_class = "".join(self._random.choices(string.ascii_lowercase, k=7))
        generic_tag = self._random.choice(
            ["div", "section", "td", *[f'div class="{random_class}"'] * 3]
        )
        wrapper_tag = self._random.choice(
            ["div", "div", "div" if "<" in inner_html else "p"]
        )
        suffix = self._random.choice(["", f"-{random_class}"])
        tag_with_class = f'{wrapper_tag} class="{class_name}{suffix}"'
        (start_tag,) = self._random.choices(
            [tag, tag_with_class, generic_tag], self._styles
        )
        element = f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
        return f"<table><tr>{element}</tr></table>" if start_tag == "td" else element

    def _remark(self, max_words: int) -> str:
        text = " ".join(self._paragraph().split()[:max_words])
        return self._random.choice([text, f"<p>{text}</p>"])

    def _phrase(self, max_words: int) -> str:
        return " ".join(
            self._paragraph().split(maxsplit=max_words)[
                : self._random.randint(1, max_words)
            ]
        )

    def _paragraph(self) -> str:
        return self._random.choice(self._paragraphs)
