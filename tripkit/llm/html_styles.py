"""The subset of the CSS cascade that determines text visibility and whitespace handling."""

from __future__ import annotations

import re
from collections.abc import Iterator

from tripkit.llm.html_tree import Element

DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*:\s*([a-z-]++)[^;!]*+(!\s*+important)?"
)
COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
SELECTOR_PART = re.compile(r"[.#]?[\w-]++")
SCREEN_MEDIA = {"", "all", "screen", "only screen"}

# Declarations are ranked by ``!important``, then inline style, then selector specificity (ID, class and tag counts),
# then source order, where later rules take precedence.
CascadePriority = tuple[int, ...]
Declarations = dict[str, tuple[CascadePriority, str]]


class StyleSheets:
    """A page's CSS rules that apply to all screens and select only by tag, class and ID, such as ``p.note.old``."""

    def __init__(self, root: Element):
        # Index each selector by its last part, so an element is only checked against rules that may match it.
        self._rules: dict[str, dict[frozenset[str], Declarations]] = {}
        sheets = (
            sheet
            for sheet in root.descendants("style")
            if _matches_screen_media(sheet.attributes.get("media", ""))
        )
        rules = (
            rule
            for sheet in sheets
            for rule in _parse_screen_rules("".join(sheet.children))
        )
        for source_order, (parts, body) in enumerate(rules):
            num_ids, num_classes = (
                sum(part.startswith(prefix) for part in parts) for prefix in "#."
            )
            declarations = self._rules.setdefault(parts[-1], {}).setdefault(
                frozenset(parts), {}
            )
            _merge_declarations(
                declarations,
                _parse_declarations(
                    body,
                    (
                        0,
                        num_ids,
                        num_classes,
                        len(parts) - num_ids - num_classes,
                        source_order,
                    ),
                ),
            )

    def style_of(self, element: Element) -> dict[str, str]:
        """Return the cascaded value of each property that the page declares for ``element``."""
        attributes = element.attributes
        style = (
            _parse_declarations(attributes["style"], (1,))
            if "style" in attributes
            else {}
        )
        if self._rules:
            classes = (f".{name}" for name in attributes.get("class", "").split())
            element_parts = {element.tag, *classes, f"#{attributes.get('id', '')}"}
            for part in element_parts:
                for required_parts, declarations in self._rules.get(part, {}).items():
                    if required_parts <= element_parts:
                        _merge_declarations(style, declarations)
        return {name: value for name, (_, value) in style.items()}


def _parse_declarations(body: str, priority: CascadePriority) -> Declarations:
    matches = sorted(
        DECLARATION.findall(body.lower()), key=lambda declaration: bool(declaration[2])
    )
    return {
        name: ((bool(important), *priority), value)
        for name, value, important in matches
    }


def _merge_declarations(style: Declarations, updates: Declarations) -> None:
    for name, declaration in updates.items():
        style[name] = max(declaration, style.get(name, declaration))


def _matches_screen_media(media: str) -> bool:
    return any(query.strip() in SCREEN_MEDIA for query in media.lower().split(","))


def _parse_screen_rules(sheet: str) -> Iterator[tuple[list[str], str]]:
    """Yield each selector's parts and declaration block, skipping rules nested in conditional blocks."""
    tokens = re.split("([{}])", COMMENT.sub("", sheet))
    depth = 0
    unconditional_depth = 0
    for before, brace, after in zip(tokens[::2], tokens[1::2], tokens[2::2]):
        prelude = before.rpartition(";")[2].strip()
        if brace == "{" and depth == unconditional_depth:
            if prelude.lower().startswith("@media"):
                unconditional_depth += _matches_screen_media(prelude[len("@media") :])
            elif DECLARATION.search(after.lower()):
                yield from (
                    (parts, after)
                    for parts in map(_parse_selector, prelude.split(","))
                    if parts
                )
        depth = max(depth + (1 if brace == "{" else -1), 0)
        unconditional_depth = min(unconditional_depth, depth)


def _parse_selector(selector: str) -> list[str]:
    """Split a selector into its tag, class and ID parts. Return an empty list if it uses any other syntax."""
    parts = SELECTOR_PART.findall(selector)
    return (
        [part if part[0] in "#." else part.lower() for part in parts]
        if "".join(parts) == selector.strip()
        else []
    )
