"""Synthetic labelled pages for users without training data: filler-text articles in many common page layouts.

The extractor uses structure and names rather than words, so filler works as well as real text. The layouts mix
semantic tags, conventional class names and meaningless ones, and place boilerplate both inside and around the
article. They also include hard cases found in real pages: article and section names that resemble boilerplate
names, titles and whole paragraphs that are links, and pages wrapped in a single form.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each page component to its semantic tag and commonly used class names.
CONVENTIONS = {
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu topbar breadcrumb breadcrumbs pagination toc skip-link",
    ),
    "header": ("header", "header site-header masthead banner branding logo top head"),
    "footer": (
        "footer",
        "footer site-footer page-footer foot bottom copyright legal colophon contentinfo",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget rail secondary complementary popular trending",
    ),
    "teasers": (
        "aside",
        "related related-posts related-articles recommended more read-more teaser links",
    ),
    "notice": (
        "dialog",
        "notice cookies cookie-banner consent gdpr alert popup modal overlay disclaimer hidden",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement ad-slot adbox sponsor sponsored promo promotion banner",
    ),
    "form": ("form", "form search newsletter subscribe signup login contact-form"),
    "sharing": ("footer", "share sharing social share-buttons tags toolbar actions"),
    "comments": (
        "section",
        "comments comment-list comments-area discussion responses replies reader-comments",
    ),
    "comment": ("article", "comment comment-body reply response user-comment"),
    "article": (
        "article",
        "article post entry story content main-content article-body entry-content post-body text",
    ),
    "main": ("main", "main content primary main-column"),
    "wrapper": (
        "div",
        "page wrapper wrap container row col layout inner site grid has-sidebar",
    ),
}
# Ambiguous words that identify boilerplate on some pages and an article or section topic on others.
TOPICS = "social popular trending discussion responses legal copyright consent search contact promotion actions links"
# Inline element attributes: PHRASE_CLASSES marks main content, and the other two mark text to exclude.
PHRASE_CLASSES = "highlight note term name external link comment keyword string mention caps date tag emphasis"
BOILERPLATE_CLASSES = "ad ads adbox adsbox advert advertisement ad-label sponsor sponsored promo hidden sr-only"
HIDDEN_ATTRIBUTES = "hidden", 'style="display: none"'


class _PageBuilder:
    """Generates one HTML page and records its article text in `lines`."""

    def __init__(self, seed: int):
        self.random, self.lines = random.Random(seed), []
        self.semantic, self.named = self.random.choice(
            [(0.9, 0.2), (0.7, 0.9), (0.3, 0.9), (0, 1), (0, 0.9), (0.1, 0)]
        )
        self.longest = self.random.choice([8, 25, 60, 60, 150, 400])

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def several(self, generate, min_count: int, max_count: int) -> str:
        return "".join(
            generate() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int) -> str:
        lengths = self.random.choices(
            range(2, 10), k=self.random.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self.random.choices(string.ascii_lowercase, k=length))
            for length in lengths
        )

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def topic(self) -> str:
        return (
            self.random.choice(TOPICS.split())
            if self.sometimes(0.7)
            else self.words(1, 1)
        )

    def any_name(self) -> str:
        return self.random.choice(
            self.random.choice(list(CONVENTIONS.values()))[1].split()
        )

    def intruder(self) -> str:
        """Generate an inline advert or hidden text."""
        tag = self.random.choice(["span", "span", "ins", "small"])
        name = self.random.choice(BOILERPLATE_CLASSES.split())
        extra_class = self.random.choice(
            ["", "", self.words(1, 1), self.random.choice(PHRASE_CLASSES.split())]
        )
        attribute = (
            self.random.choice(HIDDEN_ATTRIBUTES)
            if self.sometimes(0.2)
            else f'class="{name} {extra_class}"'
        )
        return f"<{tag} {attribute}>{self.words(1, 20)}</{tag}>"

    def element(self, component: str, content: str, marked: bool = False) -> str:
        """Wrap `content` in an element. If `marked`, its tag, class or id always identifies the component."""
        tag, names = CONVENTIONS[component]
        if not self.sometimes(0.8 if tag == "form" else 0.8 * self.semantic):
            tag = "section" if self.sometimes(0.15) else "div"
        if component == "article" and self.sometimes(0.2):
            classes = self.several(
                lambda: f" {self.random.choice(['category', 'tag', 'has'])}-{self.any_name()}",
                1,
                3,
            )
            attribute = f' class="{self.random.choice(names.split())}{classes}"'
        elif self.sometimes(self.named) or marked and tag in ("section", "div"):
            attribute = f' {self.random.choice(["class", "id"])}="{self.random.choice(names.split())}"'
        else:
            attribute = f' class="x{self.words(1, 1)}"' if self.sometimes(0.5) else ""
        return f"<{tag}{attribute}>{content}</{tag}>"

    def links(self, max_words: int) -> str:
        if self.sometimes(0.6):
            return f"<ul>{self.several(lambda: f'<li>{self.link(max_words)}</li>', 1, 9)}</ul>"
        template = self.random.choice(["{} ", "{} | ", "<p>{}</p>", "<div>{}</div>"])
        return self.several(lambda: template.format(self.link(max_words)), 2, 7)

    def blurb(self, max_words: int) -> str:
        text = self.words(1, max_words) + (
            f" {self.link()}" if self.sometimes(0.3) else ""
        )
        return f"<p>{text}</p>" if self.sometimes(0.5) else f"{text} "

    def caption(self) -> str:
        level = self.random.randint(2, 4)
        return f"<h{level}>{self.words(1, 4)}</h{level}>" if self.sometimes(0.6) else ""

    def widget(self) -> str:
        return self.caption() + (
            self.blurb(80) if self.sometimes(0.5) else self.links(6)
        )

    def comment(self) -> str:
        author = self.random.choice(
            ["<div>{}</div>", "<h4>{}</h4>", "<b>{}</b>", '<a href="/">{}</a>']
        )
        text = self.several(
            lambda: f"<p>{self.words(2, self.random.choice([30, 60, 200]))}</p>", 1, 3
        )
        reply = self.link(1) if self.sometimes(0.4) else ""
        return self.element(
            "comment",
            (author.format(self.words(1, 4)) if self.sometimes(0.8) else "")
            + text
            + reply,
        )

    def furniture(self, component: str, marked: bool = False) -> str:
        match component:
            case "menu" | "sharing":
                content = self.links(2)
            case "header":
                brand_template = self.random.choice(
                    ["<h1>{}</h1>", "<div>{}</div>", "<div>{}</div>", "{} "]
                )
                content = brand_template.format(
                    self.link(3) if self.sometimes(0.6) else self.words(1, 3)
                )
                content += self.several(lambda: self.blurb(12), 0, 1) + self.around(
                    menu=0.5
                )
            case "footer":
                content = self.several(lambda: self.blurb(40), 1, 2) + self.several(
                    lambda: self.links(2), 0, 1
                )
            case "sidebar":
                content = self.several(self.widget, 1, 3)
            case "teasers":
                teasers = self.several(
                    lambda: f"<article><h3>{self.link(8)}</h3>{self.blurb(25)}</article>",
                    2,
                    4,
                )
                content = self.caption() + (
                    teasers if self.sometimes(0.4) else self.links(9)
                )
            case "notice":
                content = self.blurb(50) + self.random.choice(
                    ["", "<button>OK</button>"]
                )
            case "form":
                content = f"{self.caption()}{self.blurb(20)}<label>{self.words(1, 3)}</label><input><button>Go</button>"
            case "comments" if self.sometimes(0.2):
                comments = self.several(lambda: f"<p>{self.words(2, 60)}</p>", 1, 5)
                name = self.random.choice(["comments", "comment-list"])
                return f'<div class="{name}">{self.caption()}{comments}</div>'
            case "comments":
                content = (
                    self.caption()
                    + self.several(self.comment, 1, 8)
                    + self.around(form=0.3)
                )
            case _:
                content = self.link(12) if self.sometimes(0.3) else self.blurb(40)
        return self.element(component, content, marked)

    def around(self, marked: bool = False, **probabilities: float) -> str:
        return "".join(
            self.furniture(component, marked)
            for component, p in probabilities.items()
            if self.sometimes(p)
        )

    def line(self, max_words: int) -> str:
        """Generate and record a line of article text, and return it with optional inline markup."""
        parts = [
            self.words(1, max_words),
            *(self.words(1, 4) for _ in range(self.sometimes(0.3))),
        ]
        self.lines.append(" ".join(parts) + ".")
        template = self.random.choice(
            ['<a href="/">{}</a>', "<b>{}</b>", "<em>{}</em>"]
        )
        line = " ".join([parts[0], *map(template.format, parts[1:])]) + "."
        if self.sometimes(0.08):
            name = (
                self.random.choice(PHRASE_CLASSES.split())
                if self.sometimes(0.6)
                else f"x{self.words(1, 1)}"
            )
            phrase = self.random.choice([line, parts[0], parts[0].split()[0]])
            return line.replace(phrase, f'<span class="{name}">{phrase}</span>', 1)
        return f"{line} {self.intruder()}" if self.sometimes(0.03) else line

    def linked_line(self, max_words: int) -> str:
        self.lines.append(self.words(2, max_words))
        return f'<a href="/">{self.lines[-1]}</a>'

    def heading(self) -> str:
        level = self.random.randint(2, 4)
        name = self.random.choice([self.topic(), self.any_name()])
        anchor = (
            f' id="{name}{self.several(lambda: "-" + self.words(1, 1), 0, 2)}"'
            if self.sometimes(0.35)
            else ""
        )
        return f"<h{level}{anchor}>{self.line(7)}</h{level}>"

    def block(self, paragraph_template: str) -> str:
        def build_items(tag: str, max_words: int) -> str:
            return self.several(lambda: f"<{tag}>{self.line(max_words)}</{tag}>", 1, 4)

        match self.random.randrange(30):
            case 0 | 1:
                return self.heading() + paragraph_template.format(
                    self.line(self.longest)
                )
            case 2:
                return self.random.choice(["<ul>{}</ul>", "<ol>{}</ol>"]).format(
                    build_items("li", 14)
                )
            case 3:
                cell_tag = self.random.choice(["td", "td", "th"])
                return (
                    "<table>"
                    + self.several(lambda: f"<tr>{build_items(cell_tag, 3)}</tr>", 1, 3)
                    + "</table>"
                )
            case 4:
                templates = (
                    "<blockquote>{}</blockquote>",
                    "<blockquote><p>{}</p></blockquote>",
                    "<pre>{}</pre>",
                )
                return self.random.choice(templates).format(self.line(self.longest))
            case 5 if self.sometimes(0.5):
                return f"<figure><img><figcaption>{self.line(12)}</figcaption></figure>"
            case 5:
                return f"<dl><dt>{self.line(3)}</dt>{build_items('dd', 20)}</dl>"
            case 6:
                template = self.random.choice(
                    ["<section>{}</section>", "<div>{}</div>"]
                )
                return template.format(
                    self.several(lambda: f"<h2>{self.line(6)}</h2>", 0, 1)
                    + build_items("p", self.longest)
                )
            case 7 if self.sometimes(0.7):
                component = self.random.choice(
                    ["advert", "advert", "teasers", "form", "notice", "sidebar"]
                )
                return self.furniture(component, marked=True)
            case 7:
                names = CONVENTIONS[
                    self.random.choice(["advert", "notice", "sharing"])
                ][1].split()
                return f'<p class="{self.random.choice(names)}">{self.words(1, 30)}</p>'
            case 8:
                return f'<section id="{self.topic()}">{self.heading()}{build_items("p", self.longest)}</section>'
            case 9 if self.sometimes(0.5):
                return f"<p>{self.linked_line(14)}</p>"
            case 9:
                return f"<ul>{self.several(lambda: f'<li>{self.linked_line(9)}</li>', 1, 5)}</ul>"
            case 10 if self.sometimes(0.5):
                return f"<p>{self.line(self.longest)}</p>{self.intruder()}<p>{self.line(self.longest)}</p>"
        return paragraph_template.format(self.line(self.longest))

    def article(self) -> str:
        title = ""
        build_title_text = self.linked_line if self.sometimes(0.2) else self.line
        if self.sometimes(0.85):
            attribute = self.random.choice(
                ["", "", ' class="entry-title"', ' class="headline"']
            )
            title = f"<h1{attribute}>{build_title_text(10)}</h1>"
        paragraph_template = self.random.choice(
            ["<p>{}</p>"] * 8 + ["<div>{}</div>", "{}<br><br>"]
        )
        body = paragraph_template.format(self.line(self.longest))
        body += self.several(
            lambda: self.block(paragraph_template),
            0,
            self.random.choice([1, 4, 10, 10, 20, 60]),
        )
        if self.sometimes(0.1):
            return title + self.element("article", body)
        if self.sometimes(0.25):
            body = self.element("article", body)
        if title and self.sometimes(0.25):
            tag = self.random.choice(["header", "header", "div"])
            attribute = (
                f' class="{self.random.choice(["entry", "post", "article"])}-header"'
            )
            title = f"<{tag}{attribute if self.sometimes(0.6) else ''}>{title}</{tag}>"
        footer = self.around(True, sharing=0.2, teasers=0.1, comments=0.12, footer=0.05)
        return self.element(
            "article",
            self.around(menu=0.05)
            + title
            + self.around(True, sharing=0.1)
            + body
            + footer,
        )

    def page(self) -> str:
        content = self.article() if self.sometimes(0.96) else ""
        if content and self.sometimes(0.06):
            return self.random.choice(["{}", "{}", "<form>{}</form>"]).format(
                self.around(menu=0.5) + content
            )
        content += self.around(teasers=0.2, advert=0.15, comments=0.4, form=0.1)
        if self.sometimes(0.5):
            content = self.element("main", content)
        columns = [self.around(sidebar=0.2), content, self.around(sidebar=0.4)]
        if self.sometimes(0.06):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        content = (
            self.element("wrapper", "".join(columns))
            if self.sometimes(0.4)
            else "".join(columns)
        )
        header = self.around(notice=0.2, header=0.5, menu=0.7, form=0.1, advert=0.4)
        content = header + content + self.around(advert=0.1, footer=0.85, notice=0.15)
        if self.sometimes(0.08):
            content = f'<form{self.random.choice(["", " id=form1", " id=mainForm"])}><input>{content}</form>'
        return f"<html><body>{self.element('wrapper', content) if self.sometimes(0.3) else content}</body></html>"


def generate_example_pages(
    spark: SparkSession, num_pages: int, first_seed: int = 0
) -> DataFrame:
    """Generate `num_pages` rows of page `html` and its main `text`. Each page is deterministic given its seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            builders = [_PageBuilder(seed) for seed in batch["id"].to_pylist()]
            pages = [builder.page() for builder in builders]
            yield pa.record_batch(
                {
                    "html": pages,
                    "text": ["\n".join(builder.lines) for builder in builders],
                }
            )

    return spark.range(first_seed, first_seed + num_pages).mapInArrow(
        generate_batches, "html string, text string"
    )
