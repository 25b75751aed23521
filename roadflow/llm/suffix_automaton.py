"""A word-level suffix automaton that tracks the first document in which each phrase occurs."""

from collections.abc import Sequence
from dataclasses import dataclass, field

_END_OF_PASSAGE = b""


@dataclass
class SuffixAutomaton:
    """A suffix automaton stored as lists indexed by state, with at most two states per word. State 0 is the root."""

    edges: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])
    first_documents: list[int] = field(default_factory=lambda: [0])
    last: int = 0

    def add(self, words: Sequence[bytes], doc_id: int) -> None:
        """Add a passage. Passages must be added in ascending ``doc_id`` order."""
        edges = self.edges
        links = self.links
        depths = self.depths
        first_documents = self.first_documents
        last = self.last
        for word in (*words, _END_OF_PASSAGE):
            state, last = last, len(edges)
            edges.append({})
            links.append(0)
            depths.append(depths[state] + 1)
            first_documents.append(doc_id)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = links[state]
            if state < 0:
                continue
            target = links[last] = edges[state][word]
            if depths[target] == depths[state] + 1:
                continue
            clone = len(edges)
            edges.append(edges[target].copy())
            links.append(links[target])
            depths.append(depths[state] + 1)
            first_documents.append(first_documents[target])
            links[target] = links[last] = clone
            while state >= 0 and edges[state][word] == target:
                edges[state][word] = clone
                state = links[state]
        self.last = last

    def matching_statistics(self, words: Sequence[bytes], doc_id: int) -> list[int]:
        """Return the length of the longest match ending at each word, among documents with ids below ``doc_id``."""
        edges = self.edges
        links = self.links
        depths = self.depths
        first_documents = self.first_documents
        lengths, state, length = [], 0, 0
        for word in words:
            while True:
                target = edges[state].get(word)
                if target and first_documents[target] < doc_id:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = depths[state]
            lengths.append(length)
        return lengths
