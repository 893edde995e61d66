"""Parse a web page into a tree of elements, each with a generalized DOM path and a main-content score."""

import re
from collections import Counter
from collections.abc import Collection
from itertools import groupby

import xxhash

from clicksieve.llm.markup import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    BOILERPLATE_CAPTION,
    IMPLIED_END_TAGS,
    Tag,
    tokenize_html,
)

# An element's base score is its non-link character count. Child container scores are discounted by these factors so
# that the smallest element enclosing the text scores highest. Repeated sections count as one child, at full weight.
BEST_CHILD_SHARE = 0.7
OTHER_CHILD_SHARE = 0.1
# Score multiplier for an <article> and for the container of the lead (the first long text after a headline).
ARTICLE_BONUS = 4
LEAD_LETTERS = 80
# Score bonus, in characters, for an <article> with a headline, regardless of its length.
HEADLINE_LETTERS = 1000
# A list or container with multiple links and at least this link density is a menu, regardless of how it is named.
MENU_LINK_SHARE = 0.7

_MENU_TAGS = ("ul", "ol", "dl", "div", "section", "center", "td")
# Boilerplate hints that also appear on full-page wrappers, so they are ignored if the element contains a headline.
_WRAPPER_HINTS = {"form", "sidebar"}
# Distinguishes article headers from page headers. Matched against the parent's path step followed by the header's.
_ARTICLE_HEADER = re.compile("article|post|entry|story|(?:main|content).* ")


def hash_text(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash that fits in a non-negative BIGINT."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


class Box:
    """An HTML element.

    ``path`` hashes the ``step`` of each block from the body down, and ``start:stop`` is its slice of text runs.
    """

    def __init__(
        self,
        tag: str,
        step: str,
        boilerplate_hints: set[str],
        parent: "Box | None",
        start: int,
    ) -> None:
        self.tag = tag
        self.step = step
        self.signs = boilerplate_hints
        self.parent = parent
        self.start = start
        self.stop = start
        self.block = self if tag in BLOCK_TAGS else parent.block
        self.container = self if tag in CONTAINER_TAGS else parent.container
        self.path = hash_text(step, parent.block.path) if parent else 0
        self.in_article = tag == "article" or (parent is not None and parent.in_article)
        self.in_link = parent is not None and parent.in_link
        self.in_furniture = bool(boilerplate_hints - _WRAPPER_HINTS) or (
            parent is not None and parent.in_furniture
        )
        self.holds_headline = tag in ("h1", "main")
        self.holds_lead = False
        self.holds_blocks = False
        self.letters = self.link_letters = self.links = self.score = 0
        self.inner_scores: dict[object, list[float]] = {}

    def selector(self) -> str:
        """Return the path as a CSS-style selector."""
        steps, box = [self.step], self
        while box.parent:
            box = box.parent.block
            steps.append(box.step)
        return " > ".join(reversed(steps))

    def finish(self, stop: int) -> None:
        """Finalize the score and boilerplate flag, then propagate non-boilerplate statistics to the parent."""
        self.stop = stop
        if self.inner_scores:
            *other_scores, best_scores = sorted(self.inner_scores.values(), key=sum)
            self.score += sum(best_scores) * (
                1 if len(best_scores) > 1 else BEST_CHILD_SHARE
            )
            self.score += sum(map(sum, other_scores)) * OTHER_CHILD_SHARE
        self.score += HEADLINE_LETTERS * (self.tag == "article" and self.holds_headline)
        self.score *= ARTICLE_BONUS ** ((self.tag == "article") + self.holds_lead)
        is_menu = (
            self.tag in _MENU_TAGS
            and self.links > 1
            and self.link_letters >= MENU_LINK_SHARE * self.letters
        )
        self.in_furniture |= bool(self.signs or is_menu) and not self.holds_headline
        if (parent := self.parent) is None or self.in_furniture:
            return
        parent.letters += self.letters
        parent.link_letters += self.link_letters
        parent.links += self.links
        parent.holds_headline |= self.holds_headline
        parent.holds_blocks |= self.holds_blocks or self.block is self
        if self.container is not self or parent.in_article:
            parent.score += self.score
        elif self.score:
            is_standalone = self.tag == "article" or (
                self.holds_blocks and self.step in ("div", "td")
            )
            parent.container.inner_scores.setdefault(
                self if is_standalone else self.path, []
            ).append(self.score)


class Page:
    """A parsed HTML page.

    ``blocks`` lists the non-boilerplate blocks in document order. Missing end tags are inferred as in browsers.
    """

    def __init__(self, html: str) -> None:
        # Each text run is a (box, text) pair; None marks a block boundary.
        self._runs: list[tuple[Box, str] | None] = []
        self._box = Box("body", "body", set(), None, 0)
        self._open_tags = Counter()
        self._awaits_lead = False
        self._boxes, self._last_text = [self._box], -1
        for token in tokenize_html(html):
            if isinstance(token, str):
                self._add_text(token)
                continue
            if token.name in BLOCK_TAGS:
                self._runs.append(None)
            if token.closes:
                self._close(token.name)
            else:
                self._open(token)
        self._open_tags["body"] = 1
        self._close("body")
        for box in self._boxes[1:]:
            box.in_furniture |= box.parent.in_furniture
        self.blocks = [
            box for box in self._boxes if box.block is box and not box.in_furniture
        ]
        self.containers = [box for box in self.blocks if box.container is box]

    def _add_text(self, text: str) -> None:
        box, num_chars = self._box, len(text.strip())
        self._runs.append((box, text))
        box.letters += num_chars
        if box.in_link:
            box.link_letters += num_chars
        else:
            box.score += num_chars
        if box.in_furniture or not num_chars:
            return
        is_first_in_container, self._last_text = (
            self._last_text < box.container.start,
            len(self._runs) - 1,
        )
        if box.block.tag == "h1":
            self._awaits_lead = True
        elif (
            is_first_in_container
            and box.container.tag in ("div", "section")
            and BOILERPLATE_CAPTION.fullmatch(text.strip())
        ):
            box.container.signs.add("caption")
        elif self._awaits_lead and box.score >= LEAD_LETTERS:
            box.container.holds_lead, self._awaits_lead = True, False

    def _open(self, tag: Tag) -> None:
        if tag.name == "a":
            self._close("a")
        elif tag.name in BLOCK_TAGS and tag.name != "br":
            while (name := self._box.block.tag) == "p" or name in IMPLIED_END_TAGS.get(
                tag.name, ()
            ):
                self._close(name)
        if tag.closes_itself():
            return
        parent, (step, boilerplate_hints) = self._box, tag.describe()
        if "header" in boilerplate_hints and (
            parent.in_article or _ARTICLE_HEADER.search(f"{parent.step} {step}")
        ):
            boilerplate_hints.remove("header")
        if parent.block.tag == "pre":
            boilerplate_hints.discard("comment")
        self._box = Box(tag.name, step, boilerplate_hints, parent, len(self._runs))
        if tag.name == "a" and "href" in tag.attributes.lower():
            self._box.in_link, self._box.links = True, 1
        self._boxes.append(self._box)
        self._open_tags[tag.name] += 1

    def _close(self, name: str) -> None:
        remaining = max(self._open_tags[name] - 1, 0)
        while self._open_tags[name] > remaining:
            box, self._box = self._box, self._box.parent
            self._open_tags[box.tag] -= 1
            box.finish(len(self._runs))

    def text(self, box: Box, exclude: Collection[Box] = ()) -> str:
        """Return an element's text, one block per line, skipping boilerplate and the blocks in ``exclude``."""
        blocks = (
            runs
            for is_text, runs in groupby(self._runs[box.start : box.stop], bool)
            if is_text
        )
        block_texts = (
            (
                text
                for run_box, text in runs
                if not run_box.in_furniture and run_box.block not in exclude
            )
            for runs in blocks
        )
        return "\n".join(
            filter(None, (" ".join("".join(texts).split()) for texts in block_texts))
        )

    def with_headline(self, container: Box) -> list[Box]:
        """Return the container, prepending the nearest preceding headline if it has text but no headline."""
        preceding_headlines = [
            box
            for box in self.blocks
            if box.tag == "h1" and box.stop <= container.start
        ]
        return (
            [container]
            if container.holds_headline or not container.letters
            else [*preceding_headlines[-1:], container]
        )

    def leaves(self, container: Box) -> list[Box]:
        """Return a container's non-empty leaf blocks, including its headline."""
        descendants = [
            box for box in self.blocks if container.start < box.start < container.stop
        ]
        return [
            *self.with_headline(container)[:-1],
            *[box for box in descendants if box.letters and not box.holds_blocks],
        ]

    def insets(self, container: Box) -> list[Box]:
        """Return the :meth:`leaves` that may be part of the site template.

        Excludes article content: blocks with no class or nested container, and those on the path with the most text.
        """
        article_blocks = {container}
        chars_by_path = Counter()
        leaves = self.leaves(container)
        for box in self.blocks:
            is_plain = (
                box.step == box.tag
                and box.container is not box
                and box.parent.block in article_blocks
            )
            if is_plain or (box.tag == "h1" and box.start > container.start):
                article_blocks.add(box)
        for box in leaves:
            chars_by_path[box.path] += box.letters
        dominant_path = max(chars_by_path, key=chars_by_path.get, default=None)
        return [
            box
            for box in leaves
            if box not in article_blocks and box.path != dominant_path
        ]

    def text_mark(self, box: Box) -> int:
        """Return a fingerprint of a block's path and text."""
        return hash_text(self.text(box), box.path)
