"""Parse real-world HTML into an element tree, inferring omitted tags."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

# As in browsers, elements nested beyond this depth are flattened into siblings; no content is lost.
MAX_DEPTH = 128

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr li listing main menu nav ol p plaintext pre search section
    summary table ul xmp""".split()
)
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"tbody", "tfoot", "thead"})
_TABLE_PART_TAGS = CELLS | ROW_GROUPS | {"caption", "tr"}
_TABLE_CONTAINER_TAGS = ROW_GROUPS | {"table", "tr"}
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_SCOPE_TAGS = ("button", "caption", "object", "table", "td", "template", "th")
_BLOCK_AND_SCOPE_TAGS = (*BLOCK_TAGS, *_SCOPE_TAGS)
# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (("a",), _SCOPE_TAGS),
    "button": (("button",), _SCOPE_TAGS),
    "li": (("li",), (*_SCOPE_TAGS, "menu", "ol", "ul")),
    "dd": (("dd", "dt"), (*_SCOPE_TAGS, "dl")),
    "dt": (("dd", "dt"), (*_SCOPE_TAGS, "dl")),
    "option": (("option",), ("select",)),
    "optgroup": (("optgroup", "option"), ("select",)),
    "rp": (("rp", "rt"), ("ruby",)),
    "rt": (("rp", "rt"), ("ruby",)),
}

# Every alternative can also terminate at end of input, so unclosed markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?: [^=>]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_NUMERIC_CHARREF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


class TreeBuilder:
    """Parses an HTML page into `root` and collects its `<style>` contents in `styles`."""

    def __init__(self, page: str) -> None:
        self.root, self.styles = Element("body"), []
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._read(re.sub("\r\n?", "\n", page).replace("\0", "").removeprefix("\ufeff"))

    def _read(self, page: str) -> None:
        position = 0
        while markup := _MARKUP_PATTERN.search(page, position):
            self._add_text(_decode_entities(page[position : markup.start()]))
            position = markup.end()
            is_end_tag = markup[1]
            tag = (markup[2] or "").lower()
            attributes = markup[3]
            # These tags need no element, since head content is already hidden by its own tags.
            if tag in ("", "body", "colgroup", "head", "html"):
                continue
            if is_end_tag:
                self._end(tag)
                continue
            self._start(Element(tag, _parse_attributes(attributes)))
            if (
                tag in _VOID_TAGS
                or attributes.endswith("/")
                and self._innermost(("math", "svg"))
            ):
                self._close_from(self._innermost((tag,)) or len(self._open))
            elif tag in _RAW_TEXT_TAGS or tag == "plaintext":
                position = self._read_raw_text(page, position, tag)
        self._add_text(_decode_entities(page[position:]))

    def _read_raw_text(self, page: str, start: int, tag: str) -> int:
        """Consume raw text up to the matching end tag and return the position where it ends."""
        end_tag = re.compile(rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE).search(
            page, start
        )
        text = page[start : end_tag.start() if end_tag and tag != "plaintext" else None]
        self._add_text(_decode_entities(text) if tag in ("textarea", "title") else text)
        if tag == "style":
            self.styles.append(text)
        return start + len(text)

    def _start(self, element: Element) -> None:
        tag = element.tag
        if tag in _TABLE_PART_TAGS:
            if not self._innermost(("table",)):
                return
            self._make_room_in_table(tag)
        elif tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        elif tag == "table":
            self._close(("table",), ("caption", "td", "th"))
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE_TAGS)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._close_from(len(self._open) - 1)
        self._push(element)

    def _make_room_in_table(self, tag: str) -> None:
        """Close elements that cannot contain `tag`, then open any implied `tbody` and `tr`."""
        needs_row = tag in CELLS
        needs_row_group = tag in CELLS or tag == "tr"
        container_tags = (
            _TABLE_CONTAINER_TAGS
            if needs_row
            else ROW_GROUPS | {"table"} if needs_row_group else ("table",)
        )
        self._close_from(self._innermost(container_tags) + 1)
        if needs_row_group and self._open[-1].tag == "table":
            self._push(Element("tbody"))
        if needs_row and self._open[-1].tag != "tr":
            self._push(Element("tr"))

    def _end(self, tag: str) -> None:
        # An inline end tag must not close a block element that is still open inside it.
        scope_tags = (
            _SCOPE_TAGS
            if tag in BLOCK_TAGS or tag in _SCOPE_TAGS
            else _BLOCK_AND_SCOPE_TAGS
        )
        if tag in _TABLE_PART_TAGS or tag == "table":
            scope_tags = ("table",)
        if not self._close(
            HEADING_TAGS if tag in HEADING_TAGS else (tag,), scope_tags
        ) and tag in ("br", "p"):
            self._parent(tag).children.append(Element(tag))

    def _close(self, tags: Collection[str], scope_tags: Collection[str]) -> bool:
        """Close the innermost open element in `tags` unless one of `scope_tags` is open in it."""
        depth = self._innermost(tags)
        if (
            not depth
            or depth < len(self._open) - 1
            and depth < self._innermost(scope_tags)
        ):
            return False
        self._close_from(depth)
        return True

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _innermost(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths[tag])), default=0
        )

    def _push(self, element: Element) -> None:
        self._parent(element.tag).children.append(element)
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _add_text(self, text: str) -> None:
        if text and not (
            self._open[-1].tag in _TABLE_CONTAINER_TAGS and text.isspace()
        ):
            self._parent("").children.append(text)

    def _parent(self, tag: str) -> Element:
        """Return the parent for a new element, or for a text node if `tag` is empty."""
        depth = len(self._open) - 1
        if (
            self._open[depth].tag in _TABLE_CONTAINER_TAGS
            and tag not in _TABLE_PART_TAGS
        ):
            # Attach misnested content between cells to the table itself.
            depth = self._innermost(("table",))
        if depth <= MAX_DEPTH:
            return self._open[depth]
        # To preserve document order, keep text in its element only if no sibling was added since.
        current = self._open[depth]
        max_depth_ancestor = self._open[MAX_DEPTH]
        return (
            current
            if not tag and max_depth_ancestor.children[-1] is current
            else max_depth_ancestor
        )


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a start tag's attributes, keeping the first occurrence of a duplicate name."""
    matches = (
        reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes)) if raw_attributes else ()
    )
    return {
        name.lower(): _decode_entities("".join(values)) for name, *values in matches
    }


def _decode_entities(text: str) -> str:
    """Decode HTML character references, including numeric ones too long to parse as an integer."""
    return (
        unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )
