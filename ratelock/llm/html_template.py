"""Match a page against its host's template and extract the article text."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from ratelock.llm.html_page import (
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Element,
    NameHint,
    Page,
)

# Frame score multipliers: boost frames that are marked up as an article or contain the headline, and penalize
# those whose names suggest boilerplate.
_ARTICLE_WEIGHT = 4.0
_HEADLINE_WEIGHT = 2.0
_SUSPECTED_BOILERPLATE_WEIGHT = 0.25

# Elements whose text only introduces the content that follows.
_LABEL_TAGS = HEADING_TAGS | {"caption", "dt", "summary", "th"}

# A token this many times rarer than the surrounding paragraphs is treated as an inset within their article.
_INSET_RARITY = 10


@dataclass(frozen=True)
class Template:
    """Token equivalence classes, each in its typical order, with statistics for their elements.

    `single` holds the elements that occur once per page. `variable_chars` is each element's mean number of prose
    characters per page, excluding static template text. `pages` is the number of pages containing each token.
    """

    places: dict[int, tuple[int, int]]
    sizes: list[int]
    single: frozenset[int]
    variable_chars: dict[int, float]
    pages: dict[int, int] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        classes: Iterable[list[int]],
        single_roles: Iterable[int],
        variable_chars: dict[int, float],
    ) -> Template:
        """Build a template that maps each token to its class id and its position within that class."""
        class_list = list(classes)
        positions = {
            token: (class_id, pos)
            for class_id, tokens in enumerate(class_list)
            for pos, token in enumerate(tokens)
        }
        return cls(
            positions,
            [len(tokens) for tokens in class_list],
            frozenset(single_roles),
            variable_chars,
        )

    @classmethod
    def deduced(cls, classes: list[list[dict]]) -> Template:
        """Build a template from a layout's classes, using token statistics aggregated over the host's pages."""
        tokens = [token for members in classes for token in members]
        elements = [token for token in tokens if token["holder"] is None]
        template = cls.of(
            ([token["token"] for token in members] for members in classes),
            (
                token["token"]
                for token in elements
                if token["uses"] < 1.1 * token["pages"]
            ),
            {
                token["token"]: token["variable_chars"] / token["pages"]
                for token in elements
            },
        )
        return replace(
            template, pages={token["token"]: token["pages"] for token in tokens}
        )

    @classmethod
    def of_one_page(cls, page: Page) -> Template:
        """Build a fallback template from a single page by grouping its markup tokens by occurrence count."""
        text_roles = {block.role for block in page.blocks}
        tokens_by_count = defaultdict(list)
        for token, count in Counter(page.tokens).items():
            if token not in text_roles:
                tokens_by_count[count].append(token)
        return cls.of(tokens_by_count.values(), tokens_by_count.get(1, ()), {})

    def describes(self, page: Page) -> bool:
        """Return whether the template contains at least half of the page's distinct element roles."""
        roles = {element.role for element in page.elements}
        return 2 * len(roles & self.places.keys()) >= len(roles)

    def is_inset(self, token: int, block: Block) -> bool:
        """Return whether a known token occurs on far fewer pages than the block's element role."""
        return token in self.pages and _INSET_RARITY * self.pages[
            token
        ] < self.pages.get(block.element.role, 0)

    def valid_tokens(self, page: Page) -> set[int]:
        """Return the page's tokens whose equivalence class is valid on that page.

        A class is valid if each occurrence has its tokens in order and is nested between two consecutive tokens of
        every enclosing occurrence. The stack of open occurrences is the current path through the nested template.
        """
        stack: list[int] = []
        expected_pos = [0] * len(self.sizes)
        invalid_classes = set()
        known_tokens = [
            (token, *self.places[token])
            for token in page.tokens
            if token in self.places
        ]
        for _, class_id, pos in known_tokens:
            if class_id in invalid_classes:
                continue
            if pos != expected_pos[class_id]:
                invalid_classes.add(class_id)
                continue
            if pos == 0:
                stack.append(class_id)
            while stack[-1] != class_id:
                invalid_classes.add(stack.pop())
            expected_pos[class_id] = (pos + 1) % self.sizes[class_id]
            if not expected_pos[class_id]:
                stack.pop()
        invalid_classes.update(stack)
        return {
            token
            for token, class_id, _ in known_tokens
            if class_id not in invalid_classes
        }


def count_non_link_chars(block: Block) -> int:
    """Count the characters in a block that are not link text."""
    return len(block.text) - block.link_chars


def _remove_boilerplate(page: Page) -> tuple[list[Block], set[Element]]:
    """Return the non-boilerplate blocks and the elements suspected of being boilerplate.

    An element that contains the headline or main element and over a third of the prose is treated as a wrapper,
    regardless of its name. An ambiguously named element is dropped if it consists mostly of links or of elements
    with boilerplate names. Otherwise it is kept and flagged as suspected boilerplate.
    """
    prose_chars: Counter[Element] = Counter()
    noise_scores: Counter[Element] = Counter()
    for block in page.blocks:
        prose_chars[block.element] += count_non_link_chars(block)
        noise_scores[block.element] += block.link_chars - count_non_link_chars(block)
    main_containers = {
        element for element in page.elements if element.name in ("h1", "main")
    }
    for element in reversed(page.elements):
        if not element.is_furniture:
            prose_chars[element.parent] += prose_chars[element]
            noise_scores[element.parent] += (
                prose_chars[element]
                if element.naming == NameHint.NAMES_FURNITURE
                else noise_scores[element]
            )
            if element in main_containers:
                main_containers.add(element.parent)
    dropped, suspected = set(), set()
    for element in page.elements:
        hint = (
            NameHint.PLAIN
            if element in main_containers
            and 3 * prose_chars[element] > prose_chars[page.root]
            else element.naming
        )
        is_boilerplate = (
            hint == NameHint.NAMES_FURNITURE
            or hint == NameHint.MENTIONS_FURNITURE
            and noise_scores[element] > 0
        )
        if element.is_furniture or element.parent in dropped or is_boilerplate:
            dropped.add(element)
        elif element.parent in suspected or hint == NameHint.MENTIONS_FURNITURE:
            suspected.add(element)
    return [block for block in page.blocks if block.element not in dropped], suspected


def _find_frames(
    page: Page, template: Template, valid_tokens: set[int]
) -> dict[Element, Element]:
    """Map each element to its frame: the nearest once-per-page template container, `<article>` or `<main>`."""
    frames = {page.root: page.root}
    for element in page.elements:
        is_fixed = (
            element.role in valid_tokens
            and element.role in template.single
            and element.name not in PROSE_TAGS
        )
        frames[element] = (
            element
            if is_fixed or element.name in ("article", "main")
            else frames[element.parent]
        )
    return frames


def _select_main_frame(
    content_blocks: list[Block],
    frames: dict[Element, Element],
    template: Template,
    suspected: set[Element],
) -> Element:
    """Return the frame with the highest weighted prose length on this host, or its enclosing `<article>`."""
    chars_by_frame_role: Counter[tuple[Element, int]] = Counter()
    for block in content_blocks:
        chars_by_frame_role[
            frames[block.element], block.element.role
        ] += count_non_link_chars(block)
    headline_frames = {
        frames[block.element] for block in content_blocks if block.element.name == "h1"
    }
    scores: Counter[Element] = Counter()
    for (frame, role), chars in chars_by_frame_role.items():
        boost = (_ARTICLE_WEIGHT if frame.in_article else 1) * (
            _HEADLINE_WEIGHT if frame in headline_frames else 1
        )
        scores[frame] += (
            boost
            * (_SUSPECTED_BOILERPLATE_WEIGHT if frame in suspected else 1)
            * template.variable_chars.get(role, chars)
        )
    frame = best_frame = max(scores, key=scores.get)
    # A rare box or table without the headline may outscore its enclosing article. Prefer the article in that case.
    outer_frames = {
        frames[block.element]
        for block in content_blocks
        if template.is_inset(best_frame.role, block)
    }
    while (
        frame.parent
        and frame not in headline_frames
        and frame not in outer_frames
        and frame.name not in ("article", "main")
    ):
        frame = frames[frame.parent]
    best_frame = frame if frame in outer_frames else best_frame
    while best_frame.name == "section" and best_frame.parent.name in (
        "section",
        "main",
    ):
        best_frame = best_frame.parent
    element = best_frame
    while element.parent and element.name != "article":
        element = element.parent
    return element if element.parent else best_frame


def _add_template_headings(
    article: list[Block], page: Page, candidates: list[Block]
) -> list[Block]:
    """Restore static template headings, such as a recipe's "Method", that directly precede article text."""
    selected_ids = set(map(id, article))
    candidate_ids = set(map(id, candidates))
    next_is_selected = False
    for block in reversed(page.blocks):
        if (
            next_is_selected
            and block.element.name in _LABEL_TAGS
            and id(block) in candidate_ids
        ):
            selected_ids.add(id(block))
        next_is_selected = id(block) in selected_ids
    return [block for block in page.blocks if id(block) in selected_ids]


def extract_article_text(page: Page, template: Template | None) -> str:
    """Return the article's text blocks in document order, separated by blank lines."""
    if template is None or not template.describes(page):
        template = Template.of_one_page(page)
    valid_tokens = template.valid_tokens(page)
    blocks, suspected = _remove_boilerplate(page)

    def is_content(block: Block) -> bool:
        """Return whether a block is content. It counts as template text only if its element never has variable text."""
        is_constant = (
            block.role in valid_tokens
            and template.variable_chars.get(block.element.role) == 0
        )
        return (
            not is_constant or block.element.name == "h1" and block.element.in_article
        )

    content_blocks = list(filter(is_content, blocks))
    if all(block.element.name in HEADING_TAGS for block in content_blocks):
        # The host's pages are duplicates of one article, so do not treat the repeated text as boilerplate.
        content_blocks, template = blocks, Template.of_one_page(page)
        valid_tokens = template.valid_tokens(page)
    if not content_blocks:
        return ""

    frames = _find_frames(page, template, valid_tokens)
    main_frame = _select_main_frame(content_blocks, frames, template, suspected)
    main_elements = {main_frame}
    for element in page.elements:
        if element.role == main_frame.role or element.parent in main_elements:
            main_elements.add(element)
    longest_block = max(
        (block for block in content_blocks if block.element in main_elements),
        key=count_non_link_chars,
    )
    if template.is_inset(longest_block.role, longest_block):
        # A few duplicates of one article form their own class. Keep its text, even in markup unique to that article.
        duplicate_class_id, _ = template.places[longest_block.role]
        content_blocks = [
            block
            for block in blocks
            if is_content(block) or template.places[block.role][0] == duplicate_class_id
        ]
    net_prose_chars: Counter[Element] = Counter()
    for block in content_blocks:
        net_prose_chars[frames[block.element]] += (
            count_non_link_chars(block) - block.link_chars
        )

    def is_link_list(block: Block) -> bool:
        frame = frames[block.element]
        return (
            frame.role != main_frame.role
            and net_prose_chars[frame] < 0
            and block.element.name != "h1"
        )

    start = next(
        i for i, block in enumerate(content_blocks) if block.element in main_elements
    )
    article = [
        block
        for block in content_blocks[start:]
        if block.element in main_elements and not is_link_list(block)
    ]
    heading_candidates = [
        block
        for block in blocks
        if block.element in main_elements and block.element.name != "h1"
    ]
    article = _add_template_headings(article, page, heading_candidates)
    if all(block.element.name != "h1" for block in article):
        article[:0] = [
            block
            for block in content_blocks[:start]
            if block.element.name == "h1" and count_non_link_chars(block)
        ][-1:]
    return "\n\n".join(block.text for block in article)
