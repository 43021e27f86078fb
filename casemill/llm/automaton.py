"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by a list of BPE merges.

Construction starts from a single state with an arc for every symbol. For each merge of `left` and `right`, every state
with an arc for `left` gains one for the merged token, and the arcs for `left` are redirected to a copy of their target
that has no arc for `right` (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024). Every
word matches exactly one path, and the labels of that path are its tokens.

All arcs with the same label lead to the same state, so a transition table row only stores its forbidden labels.
Columns are assigned so that a token and all its later extensions are contiguous. Each merge then forbids a single
column range, and a row is stored as the sorted boundaries of its forbidden ranges.
"""

from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# (token id, transition table column, row of the target state)
Arc = tuple[int, int, array]

_START = array("i")


@dataclass(frozen=True)
class TokenAutomaton:
    """A tokenization DFA with arcs keyed by token text: `inner` arcs continue a word and `final` arcs end it."""

    inner: dict[str, Arc]
    final: dict[str, Arc]
    longest: int

    @classmethod
    def compile(
        cls,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str = "",
    ) -> "TokenAutomaton":
        """Build the DFA by applying the merges in order. `word_suffix` is the optional end-of-word marker."""
        free_columns, widths = _allocate_symbol_columns(vocabulary, merges)
        targets = dict.fromkeys(free_columns, _START)
        for left, right in merges:
            forbidden = free_columns[right]
            columns = free_columns[left]
            merged = left + right
            free_columns[left], free_columns[merged] = (
                columns[: -widths[merged]],
                columns[-widths[merged] :],
            )
            if left not in targets or right not in targets:
                continue
            row = targets[left]
            insert_idx = bisect_right(row, forbidden.start)
            if insert_idx % 2 == 0:
                targets[merged] = targets[right]
                targets[left] = (
                    row[:insert_idx]
                    + array("i", (forbidden.start, forbidden.stop))
                    + row[insert_idx:]
                )

        arcs = {
            token: (vocabulary[token], free_columns[token].start, row)
            for token, row in targets.items()
        }
        final = {
            token.removesuffix(word_suffix): arc
            for token, arc in arcs.items()
            if token.endswith(word_suffix)
        }
        inner = (
            {
                token: arc
                for token, arc in arcs.items()
                if not token.endswith(word_suffix)
            }
            if word_suffix
            else final
        )
        return cls(inner, final, max(map(len, [*inner, *final])))

    def encode(self, word: str) -> list[int]:
        """Return the token ids on the unique path that matches `word`. Every symbol in the word must have an arc.

        Tries the longest match first and backtracks on failure. At most one path reaches any position, so no
        position is visited twice and the running time is linear in the word length.
        """
        inner = self.inner
        final = self.final
        max_token_len = self.longest
        word_len = len(word)
        ids, stack = [], []
        row = _START
        start = 0
        end = min(word_len, max_token_len)
        while start < word_len:
            arc = (final if end == word_len else inner).get(word[start:end])
            if arc and bisect_right(row, arc[1]) % 2 == 0:
                ids.append(arc[0])
                stack.append((row, start))
                row = arc[2]
                start = end
                end = min(word_len, end + max_token_len)
                continue
            end -= 1
            while end == start:
                ids.pop()
                row, start = stack.pop()
                end -= 1
        return ids


def _allocate_symbol_columns(
    vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]
) -> tuple[dict[str, range], Counter[str]]:
    """Return each base symbol's column range and the column count each token needs for itself and its extensions."""
    symbols = sorted(set(vocabulary) - {left + right for left, right in merges})
    known_tokens = set(symbols)
    for left, right in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or left + right in known_tokens
        ):
            raise ValueError(
                f"the merge of {left!r} and {right!r} must make a new token of two earlier ones"
            )
        known_tokens.add(left + right)

    widths = Counter(known_tokens)
    for left, right in reversed(merges):
        widths[left] += widths[left + right]
    columns, start = {}, 0
    for symbol in symbols:
        columns[symbol] = range(start, start + widths[symbol])
        start += widths[symbol]
    return columns, widths
