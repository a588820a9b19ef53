"""Main content extraction from a page outline, using node weights from the site style tree.

Weights are aggregated bottom-up. The traversal then follows the highest-scoring subtree from the root to the article:
the first element that has its own title or body text, or is an ``article``. Low-weight siblings along the path are
pruned, even if they differ on every page. Within the article, all body text is kept and only boxes can be pruned.
"""

from collections.abc import Iterator, Sequence

from launchcast.llm.page_blocks import ARTICLE, BOX, HEADINGS, MAIN, SECTION, TEXT

# Markup-based weight multipliers: a penalty for elements marked as boilerplate, and a boost for a marked article or a
# subtree containing the title. The style tree weights can outweigh either.
BOILERPLATE_FACTOR = 0.05
ARTICLE_FACTOR = 4

# Weights are in characters per page; a weight this low is noise.
LOW_WEIGHT_THRESHOLD = 25

_ROOT = 0


def main_text_nodes(outline: Sequence[dict], min_branch_weight: float) -> list[bool]:
    """Return a mask of the nodes to keep. A leaf's ``weight`` is null if the style tree classifies it as template."""
    subtrees = _SubtreeTotals(outline)
    content_nodes = {
        node
        for subtree in subtrees.main(min_branch_weight)
        for node in subtrees.staying(subtree)
    }
    return [index in content_nodes for index in range(len(outline))]


class _SubtreeTotals:
    """Aggregates over each node's subtree. Parents must precede their children in the outline."""

    def __init__(self, outline: Sequence[dict]) -> None:
        self._nodes = outline
        self._children = [[] for _ in outline]
        self._weight = [node["weight"] or 0 for node in outline]
        self._varies = [node["weight"] is not None for node in outline]
        self._kinds = [{node["kind"]} for node in outline]
        self._headings = [
            {node["look"]} & HEADINGS if node["weight"] else set() for node in outline
        ]
        for index in reversed(range(1, len(outline))):
            parent = outline[index]["parent"]
            self._children[parent].append(index)
            self._varies[parent] |= self._varies[index]
            if outline[index]["is_furniture"]:
                self._weight[parent] += BOILERPLATE_FACTOR * self._weight[index]
            else:
                self._weight[parent] += self._weight[index]
                self._kinds[parent] |= self._kinds[index]
                self._headings[parent] |= self._headings[index]
        self._title = min(self._headings[_ROOT], default=None)

    def main(self, min_branch_weight: float) -> Iterator[int]:
        """Yield the article node, plus any titles and article content among the siblings on the path to it."""
        node = _ROOT
        while self._children[node] and self._nodes[node]["kind"] != ARTICLE:
            *siblings, best_child = sorted(self._children[node], key=self._claim)
            siblings = [
                index for index in siblings if not self._nodes[index]["is_furniture"]
            ]
            if self._claim(best_child) <= 0:
                return
            if node != _ROOT and self._make_an_article(best_child, siblings):
                break
            yield from self._parts_beside(best_child, siblings, min_branch_weight)
            node = best_child
        yield node

    def staying(self, subtree: int) -> Iterator[int]:
        """Yield a content subtree's nodes, pruning boilerplate and boxes that contain only template text or links."""
        stack = [(subtree, False)]
        while stack:
            node, in_text = stack.pop()
            yield node
            for child in self._children[node]:
                kind = self._nodes[child]["kind"]
                if self._nodes[child]["is_furniture"]:
                    should_keep = 2 * self._claim(child) > self._weight[subtree]
                else:
                    should_keep = (
                        in_text
                        or kind == TEXT
                        or (self._weight[child] if kind == BOX else self._varies[child])
                    )
                if should_keep:
                    stack.append((child, in_text or kind == TEXT))

    def _make_an_article(self, best_child: int, siblings: Sequence[int]) -> bool:
        if self._kinds[best_child] & {ARTICLE, MAIN}:
            return False
        is_table_layout = self._nodes[best_child]["look"].partition(".")[0] in (
            "tr",
            "td",
        )
        has_text = not is_table_layout and any(
            self._is_text(index) and self._weight[index] for index in siblings
        )
        has_title = any(map(self._has_title, siblings))
        return (
            self._is_text(best_child)
            or has_title
            or (has_text and not self._has_title(best_child))
        )

    def _parts_beside(
        self, best_child: int, siblings: Sequence[int], min_branch_weight: float
    ) -> Iterator[int]:
        is_text_level = self._is_text(best_child) or any(
            self._is_text(i) and self._has_title(i) for i in siblings
        )
        smoothing = 0 if self._is_marked(best_child) else LOW_WEIGHT_THRESHOLD
        for index in siblings:
            node = self._nodes[index]
            weight = self._weight[index]
            meets_min_weight = weight and weight + smoothing >= min_branch_weight * (
                self._weight[best_child] + smoothing
            )
            is_text = self._is_text(index) or node["kind"] == SECTION
            if (
                is_text_level
                and is_text
                and (weight or node["look"][:2] in HEADINGS - {"h1"})
            ):
                yield index
            elif meets_min_weight and (
                node["look"] == self._nodes[best_child]["look"]
                or not self._is_marked(best_child)
            ):
                yield index
            elif self._has_title(index) and not self._has_title(best_child):
                yield from (
                    leaf
                    for leaf in self.staying(index)
                    if self._has_title(leaf) and not self._children[leaf]
                )

    def _claim(self, index: int) -> float:
        if self._nodes[index]["is_furniture"]:
            return BOILERPLATE_FACTOR * self._weight[index] - LOW_WEIGHT_THRESHOLD
        if self._is_marked(index):
            return ARTICLE_FACTOR * (self._weight[index] + self._varies[index])
        return self._weight[index]

    def _is_marked(self, index: int) -> bool:
        return self._has_title(index) or bool(self._kinds[index] & {ARTICLE, MAIN})

    def _has_title(self, index: int) -> bool:
        return self._title in self._headings[index]

    def _is_text(self, index: int) -> bool:
        return self._kinds[index] == {TEXT}
