"""Parse an HTML page into a tree of containers and text blocks in a single fault-tolerant pass."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache

from xxhash import xxh3_64_intdigest


class Role(IntEnum):
    """The role of a container, inferred from its tag and attributes."""

    PLAIN = 0
    ARTICLE = 1
    MAIN = 2
    # Named like a menu or notice. Article sections can have such names too; the site-level tree disambiguates them.
    DOUBTFUL = 3
    # Named like an ad or comments, whose text varies as much as an article's. Page wrappers can have such names too.
    SUSPECT = 4
    FURNITURE = 5


NO_HEADING = 7


# HTML tags grouped by how they structure text. Paragraph tags are containers only if they have a class or a role.
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav ol section "
    "table td ul".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup legend li p pre summary th tr".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, NO_HEADING)}
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th tr",
    "th": "td th tr",
    "tr": "tr",
}

# Tags, ARIA roles and class name keywords that identify article content and boilerplate.
_ARTICLE_NAMES = frozenset("article articlebody".split())
_BOILERPLATE_NAMES = frozenset(
    "aside dialog footer menu nav alert alertdialog banner complementary contentinfo navigation search".split()
)
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts comment comments promo replies reply sponsor sponsored".split()
)
_WEAK_BOILERPLATE_WORDS = frozenset(
    "banner breadcrumb breadcrumbs consent cookie cookies copyright footer form gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup related share sidebar social subscribe toolbar".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
        |(iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
        |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
        |[!?/][^>]*>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate to nine digits: that is already outside the Unicode range, and thousands would exceed Python's int parsing limit.
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,9})[0-9]*")


def fingerprint(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


@dataclass(slots=True)
class Container:
    """A node of the site-level tree as it appears on one page. Its id is a hash of the site and the node's path."""

    node: int
    parent: int | None = None
    role: Role = Role.PLAIN
    in_article: bool = False
    heading: int = NO_HEADING
    link_chars: int = 0
    paragraph_chars: int = 0
    children: Counter = field(default_factory=Counter)


@lru_cache(maxsize=4096)
def _classify_element(tag: str, markup: str) -> tuple[str, Role, bool]:
    """Return the name that distinguishes an element from its siblings, its role, and whether it is hidden."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(markup)
    }
    classes = attrs.get("class", "")
    element_id = attrs.get("id", "")
    semantic_names = {
        tag,
        attrs.get("role", "").lower(),
        attrs.get("itemprop", "").lower(),
    }
    # Ignore the id of a heading or paragraph, since it is an anchor generated from the text.
    names = f"{classes} {element_id}" if tag in _CONTAINER_TAGS else classes
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
    if semantic_names & _BOILERPLATE_NAMES:
        role = Role.FURNITURE
    elif semantic_names & _ARTICLE_NAMES and "comment" not in classes.split():
        role = Role.ARTICLE
    elif "main" in semantic_names:
        role = Role.MAIN
    elif tag in ("form", "header") or words & _STRONG_BOILERPLATE_WORDS:
        role = Role.SUSPECT
    elif words & _WEAK_BOILERPLATE_WORDS:
        role = Role.DOUBTFUL
    else:
        role = Role.PLAIN
    # Drop digits and all but the first class, since they tend to vary between pages.
    name = "-".join(_NAME_WORD_PATTERN.findall(next(iter(names.split()), "")))
    return (
        name,
        role,
        "hidden" in attrs or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))),
    )


class Outline:
    """A parsed page: containers keyed by id (parents first) and (container id, text) blocks in document order."""

    def __init__(self, markup: str, site: str):
        root = Container(fingerprint(site))
        self.containers = {root.node: root}
        self.blocks = []
        # Stack of open elements: (tag, container that receives its text, whether that text is visible).
        self._open = [("", root, True)]
        self._open_tags = Counter()
        self._pending, self._in_link = [], False
        parts = _MARKUP_PATTERN.split(markup.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def layout(self) -> int:
        """Return a layout fingerprint shared by all pages of a site that have the same containers."""
        return fingerprint(str(sorted(self.containers)))

    def _add_text(self, text: str) -> None:
        _, container, is_visible = self._open[-1]
        if is_visible:
            if "&" in text:
                text = html.unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
            self._pending.append(text)
            if self._in_link and not self._open_tags["h1"]:
                container.link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                tag, container, _ = self._open[-1]
                heading_level = (
                    1 if self._open_tags["h1"] else _HEADING_LEVELS.get(tag, NO_HEADING)
                )
                container.heading = min(container.heading, heading_level)
                container.paragraph_chars += len(text) * (tag == "p")
                self.blocks.append((container.node, text))
            self._pending.clear()

    def _push(self, tag: str, container: Container, is_visible: bool) -> None:
        self._open.append((tag, container, is_visible))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self._open[-1][0]
        if tag in _CONTAINER_TAGS or tag in _PARAGRAPH_TAGS:
            self._end_block()
            self._in_link = False
        self._open_tags[tag] -= 1
        return self._open.pop()[0]

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _CONTAINER_TAGS or tag in _PARAGRAPH_TAGS:
            self._start_block(tag, attributes)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_block()
        elif (
            tag not in _VOID_TAGS
            and not attributes.endswith("/")
            and (tag in _IGNORED_TAGS or _classify_element(tag, attributes)[2])
        ):
            self._push(tag, self._open[-1][1], False)

    def _start_block(self, tag: str, attributes: str) -> None:
        self._end_block()
        while (
            (open_tag := self._open[-1][0]) == "p"
            or open_tag in _IMPLICITLY_CLOSED_BY
            and tag in _IMPLICITLY_CLOSED_BY[open_tag].split()
        ):
            self._pop()
        _, container, is_visible = self._open[-1]
        name, role, is_hidden = _classify_element(tag, attributes)
        label = f"{tag}.{name}:{role}"
        container.children[label] += 1
        is_article_text = container.in_article and tag in ("header", "td")
        if (name or role or tag in _CONTAINER_TAGS) and not is_article_text:
            # Siblings with the same name (e.g. comments) share a container; unnamed ones are identified by position.
            node_id = fingerprint(
                label if name else f"{label}{container.children[label]}", container.node
            )
            new_container = Container(
                node_id,
                container.node,
                role,
                container.in_article or role == Role.ARTICLE,
            )
            container = self.containers.setdefault(node_id, new_container)
        self._push(tag, container, is_visible and not is_hidden)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()
