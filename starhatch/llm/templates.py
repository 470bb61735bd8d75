"""Match a page against its site template and extract the article text from the template's content slots."""

import bisect
from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from starhatch.llm.markup import CONTAINER_TAGS, Element, Text

MAIN_SHARE = 0.6
MARKED_SHARE = 0.1
RECORD_WEIGHT = 0.1
MAX_LINK_DENSITY = 0.8
MIN_NOVELTY = 0.3

Token = Element | Text


class TemplateMember(NamedTuple):
    """A template token with its equivalence class, its rank in the class, and whether the class repeats within pages.

    Elements also carry site-wide totals for their direct text nodes. ``novel_chars`` counts each distinct text once,
    excluding link text.
    """

    role: int
    group: int
    rank: int
    repeats: bool
    texts: int
    chars: int
    link_chars: int
    novel_chars: int


def extract_article_text(
    tokens: list[Token], template: dict[int, TemplateMember]
) -> str:
    """Extract a page's article text, one block per line.

    Elements and static text are matched to the template's valid classes; all other text is slot content. The article
    is the element whose slots contribute the most novel text to the site. Elements not covered by the template are
    scored on this page's text instead of site-wide statistics.
    """
    matched_tokens = _filter_nested_tokens(
        _find_ordered_occurrences(tokens, template), tokens
    )
    members = {token: template[token.role] for token in matched_tokens}
    elements = [token for token in tokens if isinstance(token, Element)]
    boilerplate = _find_boilerplate(elements)
    content_texts = [
        token
        for token in tokens
        if isinstance(token, Text) and token.parent not in boilerplate
    ]
    # If every text node matches the template, the site's pages are duplicates of one article.
    slot_texts = [
        text for text in content_texts if text not in members
    ] or content_texts
    region = _find_main_region(
        elements, _compute_content_weights(elements, slot_texts, members)
    )
    region_elements = _with_descendants(elements, [region])
    article_texts = [text for text in slot_texts if text.parent in region_elements]
    headlines = (
        [
            text
            for text in slot_texts[: slot_texts.index(article_texts[0])]
            if text.parent.name == "h1"
        ]
        if article_texts
        else []
    )
    if any(text.parent.name == "h1" for text in article_texts):
        headlines = []
    containers = _with_descendants(
        elements,
        [
            element
            for element in region_elements - {region}
            if element.name == "div" or not element.is_plain
        ],
    )
    return "\n".join(
        text.text
        for text in headlines[-1:]
        + _drop_inline_boilerplate(article_texts, members, containers)
    )


def _find_ordered_occurrences(
    tokens: list[Token], template: dict[int, TemplateMember]
) -> list[list[Token]]:
    """Find the occurrences of each template class on a page. Out-of-order tokens are treated as slot content."""
    role_counts: dict[int, int] = {}
    matches_by_group = defaultdict(list)
    for token in tokens:
        if member := template.get(token.role):
            occurrence_num = role_counts[token.role] = (
                role_counts.get(token.role, 0) + 1
            )
            matches_by_group[member.group].append(
                ((occurrence_num, member.rank), token)
            )
    occurrences = defaultdict(list)
    for group, matches in matches_by_group.items():
        for (occurrence_num, _), token in _longest_increasing_subsequence(matches):
            occurrences[group, occurrence_num].append(token)
    return list(occurrences.values())


def _longest_increasing_subsequence(
    entries: list[tuple[tuple[int, int], Token]],
) -> list[tuple[tuple[int, int], Token]]:
    tails: list[tuple[int, int]] = []
    lengths = []
    for key, _ in entries:
        lengths.append(bisect.bisect(tails, key))
        tails[lengths[-1] : lengths[-1] + 1] = [key]
    subsequence = []
    for entry, length in zip(reversed(entries), reversed(lengths)):
        if length == len(tails) - len(subsequence) - 1:
            subsequence.append(entry)
    return subsequence[::-1]


def _filter_nested_tokens(
    occurrences: list[list[Token]], tokens: list[Token]
) -> list[Token]:
    """Return the tokens of properly nested occurrences, dropping any occurrence that crosses an earlier one."""
    occurrence_by_token = {
        token: occurrence for occurrence in occurrences for token in occurrence
    }
    stack: list[list[Token]] = []
    nested_tokens, crossing_starts = [], set()
    for token in tokens:
        occurrence = occurrence_by_token.get(token)
        if occurrence is None or occurrence[0] in crossing_starts:
            continue
        if token is occurrence[0]:
            stack.append(occurrence)
        while stack[-1] is not occurrence:
            crossing_starts.add(stack.pop()[0])
        if token is occurrence[-1]:
            nested_tokens += stack.pop()
    return nested_tokens


def _with_descendants(
    elements: list[Element], roots: Iterable[Element]
) -> set[Element]:
    """Return ``roots`` and all their descendants."""
    selected = set(roots)
    for element in elements if selected else ():
        if element.parent in selected:
            selected.add(element)
    return selected


def _with_ancestors(elements: list[Element], *tag_names: str) -> set[Element]:
    """Return the elements with the given tag names and all their ancestors."""
    selected = set()
    for element in reversed(elements[1:]):
        if element in selected or element.name in tag_names:
            selected.update((element, element.parent))
    return selected


def _find_boilerplate(elements: list[Element]) -> set[Element]:
    """Return the elements of boilerplate subtrees, ignoring article wrappers such as ``<div class="with-sidebar">``."""
    article_ancestors = _with_ancestors(elements, "main", "h1") & _with_ancestors(
        elements, "p"
    )
    wrappers = {
        element
        for element in article_ancestors
        if element.name in CONTAINER_TAGS or element.name in ("form", "section")
    }
    return _with_descendants(
        elements,
        [
            element
            for element in elements
            if element.is_furniture and element not in wrappers
        ],
    )


def _compute_content_weights(
    elements: list[Element],
    slot_texts: list[Text],
    members: dict[Token, TemplateMember],
) -> dict[Element, float]:
    """Weight each element by the novel text in its subtree, down-weighting repeated records such as thread posts."""
    repeating_group_by_role = {
        member.role: member.group for member in members.values() if member.repeats
    }
    group_sizes = Counter(repeating_group_by_role.values())
    containers = (element for element in elements if element.name in ("div", "li"))
    records = _with_descendants(
        elements,
        [
            container
            for container in containers
            if group_sizes[repeating_group_by_role.get(container.role)] > 1
        ],
    )
    weights = dict.fromkeys(elements, 0.0)
    for text in slot_texts:
        slot = members.get(text.parent)
        novel_chars = (
            slot.novel_chars / slot.texts
            if slot and slot.texts
            else len(text.text) - text.link_chars
        )
        weights[text.parent] += novel_chars * (
            RECORD_WEIGHT if text.parent in records else 1
        )
    for element in reversed(elements[1:]):
        weights[element.parent] += weights[element]
    return weights


def _find_main_region(
    elements: list[Element], weights: dict[Element, float]
) -> Element:
    """Descend from the root while one container holds most of the weight, stopping at a headline or paragraph text."""
    region = elements[0]
    for tag_name in ("main", "article"):
        candidates = [
            element
            for element in elements
            if element.name == tag_name and weights[element]
        ]
        best = max(
            candidates,
            key=lambda element: (_has_headline(element, weights), weights[element]),
            default=None,
        )
        if best and (
            _has_headline(best, weights)
            or weights[best] >= MARKED_SHARE * weights[region]
        ):
            region = best
    while region.name != "article" and not (
        region.parent and _has_headline(region, weights)
    ):
        best_child = max(region.children, key=weights.get, default=None)
        if best_child is None or weights[best_child] <= MAIN_SHARE * weights[region]:
            break
        has_unique_role = (
            sum(child.role == best_child.role for child in region.children) == 1
        )
        paragraph_weight = sum(
            weights[child]
            for child in region.children
            if child.name == "p" and child.is_plain
        )
        if (
            not has_unique_role
            or best_child.name not in CONTAINER_TAGS | {"section"}
            or paragraph_weight > MARKED_SHARE * weights[region]
        ):
            break
        region = best_child
    return region


def _has_headline(element: Element, weights: dict[Element, float]) -> bool:
    candidates = [
        node
        for child in element.children
        for node in (child.children if child.name == "header" else [child])
    ]
    return any(
        candidate.name == "h1" and weights[candidate] for candidate in candidates
    )


def _drop_inline_boilerplate(
    article_texts: list[Text],
    members: dict[Token, TemplateMember],
    containers: set[Element],
) -> list[Text]:
    """Drop text from containers within the article that have high link density or low novelty across the site."""
    slots = {members[text.parent] for text in article_texts if text.parent in members}
    novelty = sum(slot.novel_chars for slot in slots) / max(
        1, sum(slot.chars for slot in slots)
    )
    boilerplate_slots = {
        slot
        for slot in slots
        if slot.link_chars > MAX_LINK_DENSITY * slot.chars
        or slot.novel_chars < MIN_NOVELTY * novelty * slot.chars
    }
    return [
        text
        for text in article_texts
        if text.parent not in containers
        or members.get(text.parent) not in boilerplate_slots
    ]
