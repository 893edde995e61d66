"""HTML tokenization into a flat stream of tags and text, with tag-level boilerplate detection."""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# Tags grouped by their behavior in HTML.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("body main article section div td center form".split())
BLOCK_TAGS = HEADING_TAGS.union(
    CONTAINER_TAGS,
    """p pre br hr address blockquote ul ol li dl dt dd table caption thead tbody tfoot tr th figure figcaption
    details summary fieldset legend hgroup header footer nav aside menu dialog""".split(),
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "html head body b big code em font i s small strike strong sub sup tt u".split()
)
# Maps a start tag to the open blocks it implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "li": ("li",),
    "tr": ("td", "th", "tr"),
}

# Tags, roles and class or id words that indicate boilerplate, meaning anything outside the main content.
_BOILERPLATE_TAGS = frozenset(
    "header footer nav aside menu dialog form button select label svg template video audio canvas object".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu".split()
)
_BOILERPLATE_WORDS = frozenset(
    """header masthead topbar toolbar nav navbar topnav navigation menu pagination pager aside related recommended
    trending share sharing social consent gdpr notice banner popup modal subscribe signup login ad ads adbox adslot
    promo replies respond""".split()
)
# These also match inside a longer word, as in "commentlist".
_BOILERPLATE_STEMS = re.compile(
    "comment(?!ar)|cookie|advert|sponsor|sidebar|footer|newsletter|breadcrumb"
)
# A container that starts with one of these captions is boilerplate, regardless of its class or id.
BOILERPLATE_CAPTION = re.compile(
    r"""(?: (?:\d+\ |reader\ )?(?:comments|responses|replies) | leave\ a\ (?:comment|reply) | advertisement
        | sponsored(?:\ content|\ links)? | related(?:\ articles|\ posts|\ stories)? | share\ this ) [\ :(\d)]*""",
    re.IGNORECASE | re.VERBOSE,
)
# Classes that describe a page's state or topic rather than an element's position in the template.
_STATE_CLASS = re.compile(
    r"(?:has|is|no|with|without|tag|category|author)[-_].*|active|current|odd|even|first|last"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# These patterns avoid backtracking, so malformed markup parses as fast as well-formed markup.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"""<(?: !-- (?: -?> | .*? (?:--!?>|\Z) )
        | (script|style|title|textarea|iframe|noscript) (?=[\s/>]) {_ATTRIBUTES} (?<!/)> .*? (?:</\1\b[^>]*+>?|\Z)
        | (/?) ([a-z][^\s/>]*+) ({_ATTRIBUTES}) >?
        | [!?/] [^>]*+ >? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
# Truncate to eight digits, which is already outside the Unicode range; int() raises on thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*", re.ASCII)


class Tag(NamedTuple):
    """A start or end tag with its raw attribute string."""

    name: str
    closes: bool
    attributes: str

    def closes_itself(self) -> bool:
        """Return whether the tag is void or self-closing. As in browsers, a trailing slash does not close a block."""
        has_trailing_slash = self.attributes[-2:].lstrip("\"' \t\n") == "/"
        return self.name in VOID_TAGS or (
            has_trailing_slash and self.name not in BLOCK_TAGS
        )

    def describe(self) -> tuple[str, set[str]]:
        """Return the element's normalized DOM path selector (e.g. ``div.post-0.wide``) and boilerplate signals."""
        signals = {self.name} & _BOILERPLATE_TAGS
        if not self.attributes:
            return self.name, signals
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in reversed(_ATTRIBUTE.findall(self.attributes))
        }
        if (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attrs.get("style", ""))
        ):
            signals.add("hidden")
        signals |= {attrs.get("role")} & _BOILERPLATE_ROLES
        if self.name in HEADING_TAGS or not ("class" in attrs or "id" in attrs):
            return self.name, signals
        names = re.sub(
            "(?<=[a-z])(?=[A-Z])",
            "-",
            f"{attrs.get('class', '')} {attrs.get('id', '')}",
        ).lower()
        stable_names = sorted(
            {
                re.sub(r"\d+", "0", name)
                for name in names.split()
                if not _STATE_CLASS.fullmatch(name)
            }
        )
        words = {
            word.rstrip("0") for name in stable_names for word in re.split("[-_]", name)
        }
        selector = ".".join([self.name, *stable_names])
        return selector, signals.union(
            words & _BOILERPLATE_WORDS, _BOILERPLATE_STEMS.findall(selector)
        )


def _decode_entities(text: str) -> str:
    return html.unescape(
        _DECIMAL_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
    )


def tokenize_html(markup: str) -> Iterator[Tag | str]:
    """Yield a page's tags and decoded text, skipping comments, scripts, styles and formatting-only tags."""
    position = 0
    for match in _MARKUP.finditer(markup):
        if match.start() > position:
            yield _decode_entities(markup[position : match.start()])
        position = match.end()
        _, slash, name, attributes = match.groups()
        if name and (name := name.lower()) not in _IGNORED_TAGS:
            yield Tag(name, bool(slash), attributes)
    if position < len(markup):
        yield _decode_entities(markup[position:])
