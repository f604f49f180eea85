"""A lenient HTML tree builder that infers the tags the HTML standard allows authors to omit."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = tag_set(
    "script style title textarea xmp iframe noembed noframes noscript"
)
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
CELLS = tag_set("td th")
ROW_GROUPS = tag_set("thead tbody tfoot")
TABLE_PART_TAGS = CELLS | ROW_GROUPS | tag_set("tr caption colgroup")
BLOCK_TAGS = HEADING_TAGS | tag_set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp"
)
SCOPE = CELLS | tag_set("table caption template object button")

# A start tag closes the nearest open element in the first set, unless a scope boundary in the second set is nearer.
LIST_SCOPE = (SCOPE | BLOCK_TAGS) - tag_set("address div p")
IMPLIED_END_TAGS = {
    "li": (tag_set("li"), LIST_SCOPE),
    "a": (tag_set("a"), SCOPE | BLOCK_TAGS),
    "option": (tag_set("option"), tag_set("select datalist")),
    "optgroup": (tag_set("optgroup"), tag_set("select")),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), LIST_SCOPE)),
    **dict.fromkeys(("rt", "rp"), (tag_set("rt rp"), tag_set("ruby"))),
}

# As in browsers, elements nested deeper than this become siblings instead. No text is lost.
MAX_DEPTH = 200

MARKUP = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) (?:>|\Z)
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE | re.ASCII)
    for tag in RAW_TEXT_TAGS
}
LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    tag: str
    attributes: dict[str, str]
    children: list[Element | str]

    def descendants(self, tag: str) -> Iterator[Element]:
        for child in self.children:
            if isinstance(child, Element):
                yield from [child] if child.tag == tag else child.descendants(tag)


def parse_html(page: str) -> Element:
    """Parse ``page`` into a tree whose ``body`` root also contains the head elements. Never raises on bad markup."""
    page = (
        page.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while match := MARKUP.search(page, position):
        builder.text(_unescape_entities(page[position : match.start()]))
        (closing_slash, tag, attribute_text), position = match.groups(""), match.end()
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag:
            builder.start(
                tag,
                _parse_attributes(attribute_text) if attribute_text else {},
                attribute_text.endswith("/"),
            )
            if tag in RAW_TEXT_TAGS and builder.open[-1].tag == tag:
                start = position
                position = RAW_TEXT_END[tag].search(page, position).start()
                builder.text(
                    _unescape_entities(page[start:position])
                    if tag in ("title", "textarea")
                    else page[start:position]
                )
    builder.text(_unescape_entities(page[position:]))
    return builder.open[0]


def _unescape_entities(text: str) -> str:
    # Python rejects integers with thousands of digits, so truncate to eight, which already exceeds any code point.
    return (
        html.unescape(LONG_NUMERIC_ENTITY.sub(r"&#\1", text)) if "&" in text else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(ATTRIBUTE.findall(source))
    }


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element("body", {}, [])]

    def text(self, text: str) -> None:
        if text and not (self._between_cells() and text.isspace()):
            self._attach(text)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        if tag in ("html", "head", "body") or (
            tag in TABLE_PART_TAGS and not self._enter_table_for(tag)
        ):
            return
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, SCOPE)
        if tag == "table" and self._between_cells():
            self.end("table")
        if len(self.open) > MAX_DEPTH or (
            tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS
        ):
            self.open.pop()
        element = Element(tag, attributes, [])
        self._attach(element)
        if tag not in VOID_TAGS and not (
            self_closing
            and (tag in ("svg", "math") or self._find({"svg", "math"}, SCOPE))
        ):
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, {})
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._close({tag}, {"table", "template"})
        elif tag in BLOCK_TAGS or tag in SCOPE:
            if (
                not self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, SCOPE)
                and tag == "p"
            ):
                self._attach(Element("p", {}, []))
        elif not self._close({tag}, SCOPE | BLOCK_TAGS) and (
            depth := self._find({tag}, SCOPE)
        ):
            # Close the misnested inline element but leave the block elements inside it open.
            del self.open[depth]

    def _enter_table_for(self, tag: str) -> bool:
        """Pop open elements up to a valid parent for this table tag, and open an implied row for a cell if needed."""
        parent_tags = {"table"} | (
            ROW_GROUPS
            if tag == "tr"
            else ROW_GROUPS | {"tr"} if tag in CELLS else set()
        )
        if not (depth := self._find(parent_tags, {"template"})):
            return False
        del self.open[depth + 1 :]
        if tag in CELLS and self.open[-1].tag != "tr":
            self.start("tr", {})
        return True

    def _attach(self, node: Element | str) -> None:
        """Append a child to the current element. Misplaced table content goes before the table (foster parenting)."""
        is_misplaced = self._between_cells() and (
            isinstance(node, str) or node.tag not in TABLE_PART_TAGS
        )
        if is_misplaced and (depth := self._find({"table"}, set())):
            self.open[depth - 1].children.insert(-1, node)
        else:
            self.open[-1].children.append(node)

    def _between_cells(self) -> bool:
        return self.open[-1].tag in (
            "table",
            "thead",
            "tbody",
            "tfoot",
            "tr",
            "colgroup",
        )

    def _find(
        self,
        target_tags: set[str] | frozenset[str],
        boundary_tags: set[str] | frozenset[str],
    ) -> int:
        """Return the depth of the nearest open element in ``target_tags``, or 0 if none. Stops at ``boundary_tags``."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in target_tags:
                return depth
            if self.open[depth].tag in boundary_tags:
                break
        return 0

    def _close(
        self,
        target_tags: set[str] | frozenset[str],
        boundary_tags: set[str] | frozenset[str],
    ) -> bool:
        if depth := self._find(target_tags, boundary_tags):
            del self.open[depth:]
        return depth > 0
