"""A small synthetic training set for main text extraction, for use when no labelled pages are available.

Pages combine common sections in typical layouts, marked up with semantic elements, descriptive class names or
neither. Only block length, links and markup affect the features, so the words are numbered placeholders.
"""

import itertools
import random

from pyspark.sql import DataFrame, SparkSession

from kinetrace.session import create_local_dataframe

# Maps each page section to its semantic element and equivalent class name.
_BOILERPLATE_MARKUP = {
    "menu": ("nav", "menu"),
    "masthead": ("header", "masthead"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "advert"),
    "sidebar": ("aside", "sidebar"),
    "form": ("form", "newsletter"),
    "comments": ("aside", "comments"),
    "footer": ("footer", "footer"),
    "article": ("article", "post-body"),
}

# Blocks that can appear between two paragraphs, as (tag, min words, max words).
_INNER_BLOCKS = (("p", 1, 12), ("h2", 1, 8), ("li", 2, 20), ("p", 15, 150))


class _PageGenerator:
    """Generates one page and records which of its blocks are main text."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.numbers = itertools.count()
        self.main_text = []
        self.marks_article = seed % 4 < 2
        self.marks_furniture = seed % 2 == 0

    def words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.random.random())
        return " ".join(f"w{next(self.numbers)}" for _ in range(count))

    def links(self, max_words: int) -> str:
        count = self.random.randint(2, 5)
        return "".join(
            f'<li><a href="/">{self.words(1, max_words)}</a></li>' for _ in range(count)
        )

    def some(self, *sections: str) -> str:
        return "".join(section for section in sections if self.random.random() < 0.6)

    def part(self, name: str, content: str) -> str:
        element, class_name = _BOILERPLATE_MARKUP[name]
        if not (self.marks_article if name == "article" else self.marks_furniture):
            return f"<div>{content}</div>"
        return self.random.choice(
            [
                f"<{element}>{content}</{element}>",
                f'<div class="{class_name}">{content}</div>',
            ]
        )

    def prose(self, name: str, max_words: int) -> str:
        """Generate prose-like boilerplate. Without markup hints it is kept short so that it stays distinguishable."""
        if not (self.marks_article or self.marks_furniture):
            return self.part(
                name,
                "".join(
                    self.random.sample([f"<p>{self.words(1, 8)}</p>", self.links(2)], 2)
                ),
            )
        return self.part(
            name,
            "".join(
                f"<p>{self.words(1, max_words)}</p>"
                for _ in range(self.random.randint(1, 2))
            ),
        )

    def main(
        self, tag: str, min_words: int, max_words: int, linked: float = 0.2
    ) -> str:
        plain_text = self.words(min_words, max_words)
        link_text = self.words(1, 5) if self.random.random() < linked else ""
        if link_text and self.marks_article and self.random.random() < 0.1:
            plain_text = self.words(1, 2)
        self.main_text.append(f"{plain_text} {link_text}".strip())
        return f'<{tag}>{plain_text} <a href="/">{link_text}</a></{tag}>'

    def article(self) -> str:
        # Without a landmark, paragraph length is the only signal for the article's boundaries.
        min_words = 1 if self.marks_article or self.marks_furniture else 14
        blocks = (
            [self.main("h1", 1, 14, linked=0)] if self.random.random() < 0.85 else []
        )
        for _ in range(self.random.randint(0, 4)):
            blocks.append(self.main("p", min_words, 400))
            blocks.append(self.main(*self.random.choice(_INNER_BLOCKS), linked=0))
            if self.marks_furniture and self.random.random() < 0.25:
                blocks.append(self.prose("advert", 60))
        if not blocks or min_words > 1 or self.random.random() < 0.9:
            blocks.append(self.main("p", min_words, 400))
        if self.random.random() < 0.3:
            blocks.append(f"<ul>{self.links(8)}</ul>")
        if self.marks_furniture and self.random.random() < 0.3:
            blocks.append(self.prose("comments", 150))
        return self.part("article", "".join(blocks))

    def page(self) -> tuple[str, str]:
        top = self.some(
            self.prose("notice", 50),
            self.part("masthead", f"<h2>{self.words(1, 5)}</h2>{self.links(2)}"),
            self.part("menu", self.links(2)),
            self.prose("advert", 60),
        )
        article = self.article()
        bottom = self.some(
            self.part("sidebar", f"<h3>{self.words(1, 3)}</h3>{self.links(20)}"),
            self.prose("comments", 150),
            self.prose("form", 10),
            self.prose("footer", 60),
        )
        return f"<html><body>{top}{article}{bottom}</body></html>", " ".join(
            self.main_text
        )


def generate_labelled_pages(
    spark: SparkSession, n_pages: int = 400, first_seed: int = 0
) -> DataFrame:
    """Generate ``n_pages`` deterministic pages with ``html`` and ``main_text`` columns."""
    return create_local_dataframe(
        spark,
        [_PageGenerator(first_seed + i).page() for i in range(n_pages)],
        "html string, main_text string",
    )
