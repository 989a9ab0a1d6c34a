"""Parse a batch of HTML pages into array-backed trees of block elements and compute node features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from matchweave.llm.arrays import owners

# HTML tags by role: block elements, non-content elements, form controls, and tags that never wrap a phrase.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
CONTROL_TAGS = frozenset("button input select textarea".split())
NON_PHRASE_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps each start tag to the open elements it implicitly closes. Any block element also closes an open `p`.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}}

ROOT, TEXT, HIDDEN = "<root>", "<text>", "hidden"
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Deeper inline nesting is assumed to come from unclosed tags, so each further element closes the previous one.
MAX_OPEN_INLINES = 32


def _attribute_tokens(attributes: list[tuple[str, str | None]]) -> list[str]:
    tokens = []
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop"):
            tokens += [part.lower() for part in NAME_PARTS.findall(value or "")]
        elif (
            name == "hidden"
            or name == "style"
            and HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            tokens.append(HIDDEN)
    return tokens


class Phrase(NamedTuple):
    """The span of an inline element with attribute tokens, as offsets into the raw text of its parent text run."""

    run: int
    kind: int
    start: int
    end: int


class _Inline(NamedTuple):
    tag: str
    tokens: list[str]
    start: int


class _PageParser(HTMLParser):
    """Accumulates block elements, the text runs between their tags, and each run's phrases across pages."""

    def __init__(self):
        super().__init__()
        self.parents = []
        self.depths = []
        self.kinds = []
        self.texts = []
        self.linked = []
        self.controls = []
        self.kind_numbers: dict[tuple[str, ...], int] = {(TEXT,): 0}
        self.phrases: list[Phrase] = []
        self.sources: dict[int, str] = {}

    def read(self, html: str) -> None:
        self.reset()
        self.open, self.open_tags, self.inlines = (
            [(ROOT, len(self.parents))],
            Counter(),
            [[]],
        )
        self.run, self.run_chars, self.run_linked, self.run_phrases = [], 0, 0, []
        self.in_link, self.after_break, self.unshown, self.unshown_tags = (
            False,
            False,
            None,
            Counter(),
        )
        self._add((ROOT,), depth=0)
        self.feed(html)
        self.close()
        self._end_run()

    def _number(self, kind: tuple[str, ...]) -> int:
        return self.kind_numbers.setdefault(kind, len(self.kind_numbers))

    def _add(
        self, kind: tuple[str, ...], depth: int, text: str = "", link_chars: int = 0
    ) -> None:
        self.parents.append(self.open[-1][1])
        self.depths.append(depth)
        self.kinds.append(self._number(kind))
        self.texts.append(text)
        self.linked.append(link_chars)

    def _end_phrases(self, inlines: list[_Inline]) -> None:
        for tag, tokens, start in inlines:
            if tokens and start < self.run_chars:
                self.run_phrases.append(
                    (self._number((f"<{tag}>", *tokens)), start, self.run_chars)
                )

    def _end_run(self) -> None:
        if self.run:
            self._end_phrases(self.inlines[-1])
            self.inlines[-1] = [inline._replace(start=0) for inline in self.inlines[-1]]
            if text := " ".join((raw_text := "".join(self.run)).split()):
                if self.run_phrases:
                    self.sources[len(self.parents)] = raw_text
                    self.phrases += [
                        Phrase(len(self.parents), *phrase)
                        for phrase in self.run_phrases
                    ]
                self._add(
                    (TEXT,), len(self.open), text, min(self.run_linked, len(text))
                )
            self.run, self.run_chars, self.run_linked, self.run_phrases = [], 0, 0, []

    def _end_element(self) -> str:
        tag, _ = self.open.pop()
        self.inlines.pop()
        self.open_tags[tag] -= 1
        return tag

    def _start_block(self, tag: str, tokens: list[str]) -> None:
        self._end_run()
        while self.open[-1][0] == "p" or self.open[-1][0] in IMPLICITLY_CLOSED_BY.get(
            tag, ()
        ):
            self._end_element()
        inherited_tokens = (
            token for inline in self.inlines[-1] for token in inline.tokens
        )
        self._add((f"<{tag}>", *tokens, *inherited_tokens), len(self.open))
        self.open.append((tag, len(self.parents) - 1))
        self.inlines.append([])
        self.open_tags[tag] += 1

    def _start_inline(self, tag: str, tokens: list[str]) -> None:
        inlines = self.inlines[-1]
        if len(inlines) == MAX_OPEN_INLINES:
            self._end_phrases([inlines.pop()])
        if tokens or inlines:
            inlines.append(_Inline(tag, tokens, self.run_chars))

    def _end_inline(self, tag: str) -> None:
        inlines = self.inlines[-1]
        for index in reversed(range(len(inlines))):
            if inlines[index].tag == tag:
                self._end_phrases(inlines[index:])
                del inlines[index:]
                return

    def _is_open(self, tag: str) -> bool:
        in_inline = any(inline.tag == tag for inline in self.inlines[-1])
        return self.open_tags[tag] > 0 or in_inline or tag == "a" and self.in_link

    def handle_starttag(self, tag, attrs):
        if self.unshown:
            self.unshown_tags[tag] += 1
        elif tag in BLOCK_TAGS:
            self._start_block(tag, _attribute_tokens(attrs))
        elif tag == "hr" or tag == "br" and self.after_break:
            self._end_run()
        elif tag == "br":
            self.handle_data(" ")
            self.after_break = True
        else:
            if tag in CONTROL_TAGS:
                self.controls.append(self.open[-1][1])
            if tag == "a":
                self.in_link = any(name == "href" for name, _ in attrs)
            if tag in SKIPPED_TAGS:
                self.unshown, self.unshown_tags = tag, Counter([tag])
            elif tag not in NON_PHRASE_TAGS:
                self._start_inline(tag, _attribute_tokens(attrs))

    def handle_endtag(self, tag):
        if self.unshown:
            if self.unshown_tags[tag]:
                self.unshown_tags[tag] -= 1
                self.unshown = self.unshown if self.unshown_tags[self.unshown] else None
                return
            if not self._is_open(tag):
                return
            # An unclosed skipped element ends when its enclosing element closes.
            self.unshown = None
        if tag in BLOCK_TAGS:
            self._end_run()
            if tag in HEADING_TAGS and self.open[-1][0] in HEADING_TAGS:
                tag = self.open[-1][0]
            while self.open_tags[tag] and self._end_element() != tag:
                self.in_link = False
        else:
            self.in_link &= tag != "a"
            self._end_inline(tag)

    def handle_data(self, data):
        if not self.unshown:
            self.run.append(data)
            self.run_chars += len(data)
            self.after_break = self.after_break and data.isspace()
            if self.in_link:
                self.run_linked += len(data)

    def parse_marked_section(self, i, report=1):
        """Parse `<![...>` as a comment, as browsers do. The base implementation may raise on it."""
        return self.parse_bogus_comment(i, report)


class Forest:
    """The DOM trees of a batch of pages. A node is a block element or a text run, and each root is its own parent.

    `phrases` are stored separately so that inline markup does not affect the tree structure.
    """

    def __init__(self, pages: Iterable[str]):
        parser, offsets = _PageParser(), [0]
        for html in pages:
            parser.read(html)
            offsets.append(len(parser.parents))
        self.offsets = np.array(offsets)
        self.texts = parser.texts
        self.kind_tokens = list(parser.kind_numbers)
        columns = (
            parser.parents,
            parser.depths,
            parser.kinds,
            parser.linked,
            list(map(len, parser.texts)),
        )
        self.parents, self.depths, self.kinds, self.linked, self.chars = (
            np.array(col, np.intp) for col in columns
        )
        self.controls = np.bincount(
            np.array(parser.controls, np.intp), minlength=len(self.parents)
        )
        self.phrases = parser.phrases
        self._sources = parser.sources
        self.roots = self.offsets[owners(self.offsets)]
        self._levels = np.split(
            np.argsort(self.depths, kind="stable"), np.bincount(self.depths).cumsum()
        )[1:-1]

    def fold_up(self, values: np.ndarray) -> np.ndarray:
        """Sum the values in each node's subtree."""
        sums = values.astype(float)
        for level in reversed(self._levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def fold_down(self, values: np.ndarray, combine) -> np.ndarray:
        """Accumulate values with `combine` along the path from the root to each node."""
        accumulated = values.astype(float)
        for level in self._levels:
            accumulated[level] = combine(
                accumulated[self.parents[level]], accumulated[level]
            )
        return accumulated

    def over_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parents, values * (self.depths > 0), len(self.parents))

    def is_only_child(self) -> np.ndarray:
        return (self.depths > 1) & (
            self.over_children(np.ones(len(self.parents)))[self.parents] == 1
        )

    def has_a_choice(self) -> np.ndarray:
        """Return a mask of the nodes to classify: all except roots and text runs that are an element's only child."""
        return (self.depths > 0) & ~(self.is_only_child() & (self.chars > 0))

    def text_without(self, run: int, phrases: Iterable[Phrase]) -> str:
        raw_text = self._sources[run]
        parts = []
        cursor = 0
        for start, end in sorted((phrase.start, phrase.end) for phrase in phrases):
            parts.append(raw_text[cursor:start])
            cursor = max(cursor, end)
        return " ".join("".join([*parts, raw_text[cursor:]]).split())

    def _leaning(
        self, polarities: Mapping[str, float], kinds: np.ndarray
    ) -> np.ndarray:
        """Return the tag polarity, minimum and maximum token polarity, and token count for each of `kinds`."""
        by_kind = [
            [polarities.get(token, 0.0) for token in tokens]
            for tokens in self.kind_tokens
        ]
        return np.array(
            [
                (tag, min([0, *rest]), max([0, *rest]), len(rest))
                for tag, *rest in by_kind
            ]
        )[kinds].T

    def phrase_features(self, polarities: Mapping[str, float]) -> np.ndarray:
        """Build one feature row per phrase: minimum and maximum token polarity, log length, and share of its run."""
        runs, kinds, starts, ends = (
            np.array(self.phrases, np.intp).reshape(-1, len(Phrase._fields)).T
        )
        _, min_polarity, max_polarity, _ = self._leaning(polarities, kinds)
        return np.column_stack(
            [
                min_polarity,
                max_polarity,
                np.log1p(ends - starts),
                (ends - starts) / self.chars[runs],
            ]
        )

    def features(self, polarities: Mapping[str, float]) -> np.ndarray:
        """Build one feature row per node. Tag and token `polarities` range from -1 (boilerplate) to 1 (main text)."""
        tag_polarity, min_polarity, max_polarity, token_count = self._leaning(
            polarities, self.kinds
        )
        tags, tag_ids = np.unique(
            [tokens[0] for tokens in self.kind_tokens], return_inverse=True
        )
        tag_ids = tag_ids[self.kinds]
        parent = self.parents
        ones = np.ones(len(self.parents))
        is_title = (tags == "<h1>")[tag_ids]
        is_paragraph = (tags == "<p>")[tag_ids]
        is_heading = np.isin(tags, [f"<{heading}>" for heading in HEADING_TAGS])[
            tag_ids
        ]
        is_article = np.isin(tags, ["<article>", "<main>"])[tag_ids]

        chars = self.fold_up(self.chars)
        runs = self.fold_up(self.chars > 0)
        titles = self.fold_up(is_title)
        non_link_chars = self.fold_up(self.chars - self.linked)
        link_density = (chars - non_link_chars) / (chars + 1)
        paragraph_share = self.over_children(
            chars * (is_paragraph | (self.chars > 0))
        ) / (chars + 1)
        page_share = non_link_chars / (non_link_chars[self.roots] + 1)
        paragraphs = self.fold_up(is_paragraph)
        # A node with the title and most of the non-link text is not boilerplate, regardless of its tag or attributes.
        is_main_container = (titles > 0) & (page_share > 0.5) | (page_share > 0.9) & (
            paragraphs > 1
        )
        min_path_polarity = self.fold_down(
            np.minimum(tag_polarity, min_polarity) * ~is_main_container, np.minimum
        )
        node_content_chars = (self.chars - self.linked) * (1 + min_path_polarity) ** 2
        content_chars = self.fold_up(node_content_chars)

        def sum_preceding(values: np.ndarray, start_nodes: np.ndarray) -> np.ndarray:
            prefix_sums = np.cumsum(values) - values
            return prefix_sums - prefix_sums[start_nodes]

        siblings = self.over_children(ones)[parent]
        max_child_chars = np.zeros(len(parent))
        np.maximum.at(max_child_chars, parent, non_link_chars * (self.depths > 0))
        _, tag_groups, tag_group_sizes = np.unique(
            parent * len(tags) + tag_ids, return_inverse=True, return_counts=True
        )
        content_before = sum_preceding(node_content_chars, parent)
        has_title_child = self.over_children(is_title) > 0
        features = {
            "tag": tag_polarity,
            "worst token": min_polarity,
            "best token": max_polarity,
            "tokens": token_count,
            "parent's tag": tag_polarity[parent],
            "is an article": is_article,
            "holds an article": self.fold_up(is_article) > is_article,
            "articles above": self.fold_down(is_article, np.add)[parent],
            "is a heading": is_heading,
            "holds a heading": self.fold_up(is_heading) > 0,
            "paragraphs": np.log1p(paragraphs),
            "holds the page": is_main_container,
            "worst tag or token above": min_path_polarity[parent],
            "best token above": self.fold_down(max_polarity, np.maximum)[parent],
            "characters": np.log1p(chars),
            "runs": np.log1p(runs),
            "characters per run": np.log1p(chars / np.maximum(runs, 1)),
            "characters per node": np.log1p(chars / self.fold_up(ones)),
            "link density": link_density,
            "share in own paragraphs": paragraph_share,
            "share of the page's prose": page_share,
            "share that nothing marks as furniture": content_chars
            / (non_link_chars + 1),
            "share of the page's unmarked prose": content_chars
            / (content_chars[self.roots] + 1),
            "holds a title": titles > 0,
            "is a title": is_title,
            "has a title as child": has_title_child,
            "holds a form control": self.fold_up(self.controls) > 0,
            "depth": self.depths,
            "is a run of text": self.chars > 0,
            "follows a title": sum_preceding(is_title, self.roots) > 0,
            "precedes a title": sum_preceding(is_title, self.roots) + titles
            < titles[self.roots],
            "page has a title": titles[self.roots] > 0,
            "place in the page": sum_preceding(self.chars - self.linked, self.roots)
            / (non_link_chars[self.roots] + 1),
            "siblings": np.log1p(siblings),
            "siblings of its tag": tag_group_sizes[tag_groups] / (siblings + 1),
            "place in the parent": sum_preceding(self.chars, parent)
            / (chars[parent] + 1),
            "unmarked prose before it in the parent": np.log1p(content_before.round()),
            "unmarked prose after it in the parent": np.log1p(
                (content_chars[parent] - content_before - content_chars).round()
            ),
            "share of the parent": chars / (chars[parent] + 1),
            "against the largest sibling": non_link_chars
            / (max_child_chars[parent] + 1),
            "has a title as sibling": has_title_child[parent],
            "a sibling holds a title": titles[parent] > titles,
            "parent's link density": link_density[parent],
            "parent's share in own paragraphs": paragraph_share[parent],
            "parent's share of the page's prose": page_share[parent],
        }
        return np.column_stack(list(features.values()))
