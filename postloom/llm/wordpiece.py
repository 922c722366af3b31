"""Count WordPiece tokens in linear time, without materializing them.

Greedy longest-match tokenization backtracks after every token. The automaton used here
(Song et al., "Fast WordPiece Tokenization", 2021) does not. When the vocabulary trie has no
matching edge, a failure link leads to the node for the suffix that remains after popping the
matched tokens. Only the number of popped tokens is stored.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.llm.batches import iter_bounded_slices, get_list_offsets, sum_segments
from postloom.llm.columns import null_to_empty, pack_columns, unpack_columns

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

_WORD_START, _INSIDE_WORD, _NOWHERE = 0, 1, -1
_BYTES_PER_STEP = 2**23


@dataclass(frozen=True)
class Vocabulary:
    """Word-initial and continuation pieces, both stored without their prefix markers."""

    starting: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def from_pieces(cls, pieces: Iterable[str], prefix: str = "##") -> Vocabulary:
        """Build a vocabulary from word pieces, where continuation pieces start with ``prefix``."""
        pieces = set(pieces) - {""}
        prefixed = {
            piece for piece in pieces if piece.startswith(prefix) and piece != prefix
        }
        return cls(
            frozenset(pieces - prefixed),
            frozenset(piece[len(prefix) :] for piece in prefixed),
        )

    @classmethod
    def from_text_file(cls, path: str) -> Vocabulary:
        """Load a ``vocab.txt`` file with one word piece per line."""
        return cls.from_pieces(Path(path).read_text(encoding="utf-8").split("\n"))

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Load the non-special pieces of a SentencePiece model, where U+2581 marks a word start.

        Single characters are allowed anywhere in a word, as is usual in WordPiece vocabularies.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = (
            token_id
            for token_id in range(len(model))
            if not any(check(token_id) for check in special_checks)
        )
        pieces = set(map(model.id_to_piece, ids)) - {"▁"}
        starting = {piece[1:] for piece in pieces if piece.startswith("▁")}
        continuing = {piece for piece in pieces if not piece.startswith("▁")}
        characters = {piece for piece in starting | continuing if len(piece) == 1}
        return cls(frozenset(starting | characters), frozenset(continuing | characters))


class Automaton:
    """A vocabulary trie with a failure link and a popped-token count per node."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = set()
        roots = {_WORD_START: vocabulary.starting, _INSIDE_WORD: vocabulary.continuing}
        for root, pieces in roots.items():
            for piece in pieces:
                node = root
                for character in piece:
                    node = children[node].setdefault(character, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)

        self.edges: dict[str, dict[int, int]] = {}
        self.links = [_NOWHERE] * len(children)
        self.pops = [0] * len(children)
        queue = deque(roots)
        while queue:
            parent = queue.popleft()
            for character, node in children[parent].items():
                self.edges.setdefault(character, {})[parent] = node
                queue.append(node)
                if node in terminal_nodes:
                    self.links[node], self.pops[node] = _INSIDE_WORD, 1
                    continue
                fallback = self.links[parent]
                n_popped = self.pops[parent]
                while fallback != _NOWHERE and character not in children[fallback]:
                    fallback, n_popped = (
                        self.links[fallback],
                        n_popped + self.pops[fallback],
                    )
                if fallback != _NOWHERE:
                    self.links[node], self.pops[node] = (
                        children[fallback][character],
                        n_popped,
                    )

    def length(self, word: str) -> int:
        """Return the greedy token count of ``word``, or 0 if it cannot be fully tokenized."""
        edges = self.edges
        links = self.links
        pops = self.pops
        node, n_tokens = _WORD_START, 0
        for character in word:
            transitions = edges.get(character, ())
            while node not in transitions:
                n_tokens += pops[node]
                if (node := links[node]) == _NOWHERE:
                    return 0
            node = transitions[node]
        while node != _INSIDE_WORD:
            n_tokens += pops[node]
            if (node := links[node]) == _NOWHERE:
                return 0
        return n_tokens


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, without a shuffle.

    Words are split on ASCII whitespace and are not normalized. A word that cannot be fully
    tokenized counts as one unknown token. Texts and words are never truncated, and null or empty
    texts get zero counts. Rows are processed independently, so duplicates are preserved and empty
    input gives empty output. Other columns pass through unless their names match an added column.
    """
    automaton = Automaton(vocabulary)

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def token_counts(texts: pa.Array) -> pa.Array:
        batch_slices = iter_bounded_slices(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_STEP
        )
        return pa.concat_arrays(
            [
                _count_batch_tokens(texts[batch_slice], automaton)
                for batch_slice in batch_slices
            ]
        )

    counts_df = pack_columns(
        docs, counts=token_counts(F.make_valid_utf8(null_to_empty(text_column)))
    )
    return unpack_columns(
        counts_df, **{name: F.col("counts")[name] for name in COUNT_COLUMNS}
    )


def _count_batch_tokens(texts: pa.Array, automaton: Automaton) -> pa.StructArray:
    """Run the automaton once per distinct word and sum the counts per text."""
    words = pc.ascii_split_whitespace(texts)
    encoded = words.flatten().dictionary_encode()
    lengths = np.fromiter(
        map(automaton.length, encoded.dictionary.to_pylist()), np.int64
    )
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    is_unknown = is_word & (lengths == 0)
    indices = encoded.indices.to_numpy()
    offsets = get_list_offsets(words)
    sums = [
        sum_segments(counts[indices], offsets)
        for counts in (is_word, lengths + is_unknown, is_unknown)
    ]
    return pa.StructArray.from_arrays(sums, COUNT_COLUMNS)
