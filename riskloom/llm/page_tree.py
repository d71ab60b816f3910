"""Parse HTML into a tree of block elements with visible text nodes as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# Block-level tags grouped by role. All other tags are inline, except custom elements (names with a hyphen).
ROLES = {
    "box": "html body div section center details fieldset hgroup figure",
    "paragraph": "p pre blockquote",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 summary caption figcaption legend",
    "list": "ul ol dl table thead tbody tfoot tr",
    "item": "li dt dd td th",
    "article": "article",
    "main": "main",
    "header": "header",
    "chrome": "nav aside footer form menu dialog address search",
}
ROLE_BY_TAG = {tag: role for role, tags in ROLES.items() for tag in tags.split()}
# Void elements, elements whose content is not prose, and the elements each start tag implicitly closes.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "script style title template noscript iframe svg canvas object video audio select textarea button".split()
)
CLOSED_BY = {
    "li": ["li"],
    "dt": ["dd", "dt"],
    "dd": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
CLOSED_BY["tr"] = ["td", "th", "tr"]

# Keywords in class names, ids and roles that indicate main content or boilerplate.
CONTENT_NAME_PATTERN = re.compile(
    r"\b(article|content|entry|main|post|story|text|body|prose)"
)
BOILERPLATE_NAME_PATTERN = re.compile(
    r"\b(ads?|adv|tags|meta|toc|cta|side|foot|rail)\b|\b(advert|adsense|sponsor|promo|banner|nav|menu|breadcrumb|crumb"
    r"|masthead|topbar|toolbar|footer|copyright|legal|sidebar|aside|widget|related|recommend|trending|popular|teaser"
    r"|share|sharing|social|comment(?!ary)|repl(y|ies)|respon(d|se)|discussion|cookie|consent|gdpr|notice|alert|popup"
    r"|modal|overlay|newsletter|subscri|signup|login|search|pagination|pager|byline|complementary|contentinfo|dialog)"
)
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(has|with|no|tag|category)[-_]\S+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
TAG_START_PATTERN = re.compile(r"<[A-Za-z/!?]")


@dataclass(slots=True)
class Node:
    """An element, or a text node if its role is ``text``. Nodes are indexed in document order.

    ``end`` is the exclusive end index of the subtree. ``style`` is the tag and class signature used for template
    matching. ``hint`` is 1 if the attributes indicate main content, -1 for boilerplate and 0 otherwise.
    """

    parent: int
    depth: int
    end: int
    role: str
    style: str = ""
    hint: int = 0
    text: str = ""
    link_length: int = 0


@lru_cache(maxsize=4096)
def _get_content_hint(names: str) -> int:
    normalized = re.sub(
        r"[^A-Za-z]|(?<=[a-z])(?=[A-Z])", " ", MODIFIER_CLASS_PATTERN.sub("", names)
    ).lower()
    return (
        -1
        if BOILERPLATE_NAME_PATTERN.search(normalized)
        else int(bool(CONTENT_NAME_PATTERN.search(normalized)))
    )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(-1, 0, 1, "box")]
        self.open_blocks = [("", 0)]
        self.open_tags = Counter()
        self.run = []
        self.link_length = 0
        self.link_depth = 0
        # The tag being skipped, its nesting count, and the block depth at which skipping began.
        self.unread_tag = ""
        self.unread_count = 0
        self.unread_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not self.unread_count:
                self._end_run()
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag in ROLE_BY_TAG or "-" in tag:
            self._open_block(tag, attributes)
        elif tag == "a" and "href" in attributes:
            self.link_depth = len(self.open_blocks)
        if self.unread_count:
            self.unread_count += tag == self.unread_tag
        elif (
            tag in SKIPPED_TAGS
            or "hidden" in attributes
            or HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        ):
            self.unread_tag, self.unread_count, self.unread_depth = (
                tag,
                1,
                len(self.open_blocks),
            )

    def handle_endtag(self, tag: str) -> None:
        if self.unread_count:
            self.unread_count -= tag == self.unread_tag
        if tag == "a":
            self.link_depth = 0
        elif self.open_tags[tag]:
            while self._close_block() != tag:
                pass

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        if not self.unread_count:
            self.run.append(data)
            self.link_length += len(data.strip()) if self.link_depth else 0

    def _open_block(self, tag: str, attributes: dict[str, str]) -> None:
        self._end_run()
        for implied_end_tag in ("p", *CLOSED_BY.get(tag, ())):
            if self.open_blocks[-1][0] == implied_end_tag:
                self._close_block()
        node = Node(
            self.open_blocks[-1][1],
            len(self.open_blocks),
            0,
            ROLE_BY_TAG.get(tag, "box"),
            tag,
        )
        if attributes:
            node.style += " " + attributes.get("class", "")
            node.hint = _get_content_hint(
                " ".join(
                    attributes.get(name, "")
                    for name in ("class", "id", "role", "itemprop")
                )
            )
        self.open_blocks.append((tag, len(self.nodes)))
        self.open_tags[tag] += 1
        self.nodes.append(node)

    def _close_block(self) -> str:
        """Close the innermost block, along with any unclosed link or skipped element inside it, and return its tag."""
        self._end_run()
        tag, node_index = self.open_blocks.pop()
        self.open_tags[tag] -= 1
        self.nodes[node_index].end = len(self.nodes)
        if len(self.open_blocks) < self.link_depth:
            self.link_depth = 0
        if len(self.open_blocks) < self.unread_depth:
            self.unread_count = 0
        return tag

    def _end_run(self) -> None:
        if self.run and (text := " ".join("".join(self.run).split())):
            tree_position = (
                self.open_blocks[-1][1],
                len(self.open_blocks),
                len(self.nodes) + 1,
            )
            self.nodes.append(
                Node(
                    *tree_position,
                    "text",
                    text=text,
                    link_length=min(self.link_length, len(text)),
                )
            )
        self.run, self.link_length = [], 0

    def close(self) -> None:
        super().close()
        while self.open_blocks:
            self._close_block()


def parse_page(html: str) -> list[Node]:
    """Parse a page into nodes under a single root. Malformed HTML is repaired roughly as in browsers and never raises.

    Character references are decoded, whitespace is collapsed to single spaces, and ``<br>`` ends a text node.
    """
    builder = _TreeBuilder()
    truncated_tag = TAG_START_PATTERN.search(html, html.rfind(">") + 1)
    builder.feed(html[: truncated_tag.start()] if truncated_tag else html)
    builder.close()
    return builder.nodes
