"""Count the BPE tokens in every prefix of a text using dynamic programming.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is the encoding of
its own concatenation. So exactly one of the pieces ending at a given position can follow the last
piece of the preceding prefix, and ``count[end] = count[end - len(piece)] + 1``.
"""

from array import array
from collections.abc import Callable, Hashable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from skyledger.llm import batches, spans
from skyledger.llm.letters import SPACE, code_points

_SPACE_MARK = "▁"

# No piece contains this Unicode noncharacter, so merges never cross it.
_BARRIER = "\U0010ffff"

# The piece-pair and transition caches are cleared once they exceed this many entries.
_MOST_REMEMBERED = 1_500_000


class _LazyCache(dict):
    """A dict that computes and caches missing values on lookup."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        value = self[key] = self._compute(key)
        return value


def _common_prefix_lengths(words: list[str]) -> list[int]:
    """Return each word's common prefix length with the previous word. Words must be non-empty."""
    sizes = np.fromiter(map(len, words), np.int64)
    codes = code_points(words)
    positions = spans.ranges(0, sizes)
    prev_sizes = np.repeat(np.append(0, sizes[:-1]), sizes)
    is_match = (positions < prev_sizes) & (
        codes == codes[np.arange(len(codes)) - prev_sizes]
    )
    positions[is_match] = len(codes)
    return np.minimum(
        np.minimum.reduceat(positions, spans.sizes_to_offsets(sizes)[:-1]), sizes
    ).tolist()


class PrefixCounter:
    """Computes prefix token counts for a SentencePiece BPE model with byte fallback.

    The model must prepend a space to the text, apply no other normalisation, and have no piece in
    which a space follows a non-space character. Other models raise ``ValueError``.
    """

    def __init__(self, model: bytes) -> None:
        processor = self._library = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._ids = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        }
        self._stems = {
            piece[:size] for piece in self._ids for size in range(1, len(piece) + 1)
        }
        sample = " Ａ\t\n  ﬁ "
        if (
            processor.normalize(sample).replace(_SPACE_MARK, " ") != f" {sample}"
            or not processor.is_byte(processor.encode(_BARRIER)[-1])
            or any(" " in piece.lstrip(" ") for piece in self._ids)
        ):
            raise ValueError(
                "the model normalises text, lacks byte fallback or joins words"
            )
        self._forget()

    def _forget(self) -> None:
        self._remembered = 0
        self._states = _LazyCache(self._state)
        self._endings = _LazyCache(self._ending)

    def _ending(self, piece: str) -> tuple[str, int, int, _LazyCache]:
        """Return the piece, its lookback offset, its token count and a valid-predecessor cache."""

        def can_follow(prev_piece: str) -> bool:
            self._remembered += 1
            if len(piece) == 1:
                return True
            return (
                self._library.encode(_BARRIER + prev_piece + piece)[-1]
                == self._ids[piece]
            )

        num_tokens = 1 if piece in self._ids else len(piece.encode())
        return piece, -len(piece), num_tokens, _LazyCache(can_follow)

    def _state(self, prefix: str) -> tuple[_LazyCache, list[tuple]]:
        """Build the automaton state for ``prefix``, the longest text suffix that starts a piece.

        Returns the transitions by next character and the pieces that end at this state. The
        single character comes last, so it is only chosen if no longer piece is valid.
        """

        def get_next_state(char: str) -> tuple:
            self._remembered += 1
            next_prefix = prefix + char
            while len(next_prefix) > 1 and next_prefix not in self._stems:
                next_prefix = next_prefix[1:]
            return self._states[next_prefix]

        suffixes = (prefix[start:] for start in range(len(prefix)))
        pieces = (
            suffix for suffix in suffixes if len(suffix) == 1 or suffix in self._ids
        )
        return _LazyCache(get_next_state), [self._endings[piece] for piece in pieces]

    def _word_steps(self, words: list[str]) -> pa.ListArray:
        """Return the token count delta at each character of each word.

        Words are sorted, so each reuses the results for its common prefix with the previous word.
        """
        state_stack = [self._states[""][0]]
        last_pieces = [""]
        counts = [0]
        all_counts = array("i")
        for word, prefix_length in zip(
            words, _common_prefix_lengths(words), strict=True
        ):
            stale = slice(prefix_length + 1, None)
            del state_stack[stale], last_pieces[stale], counts[stale]
            transitions = state_stack[-1]
            for char in word[prefix_length:]:
                transitions, candidates = transitions[char]
                for piece, lookback, num_tokens, can_follow in candidates:
                    if can_follow[last_pieces[lookback]]:
                        counts.append(counts[lookback] + num_tokens)
                        last_pieces.append(piece)
                        break
                state_stack.append(transitions)
            all_counts.fromlist(counts)
        offsets = spans.sizes_to_offsets(list(map(len, words)))
        word_boundaries = offsets[1:-1] + np.arange(len(words) - 1)
        deltas = np.delete(
            np.diff(np.frombuffer(all_counts, np.int32)), word_boundaries
        )
        return pa.ListArray.from_arrays(offsets, deltas)

    def tables(self, texts: list[str]) -> list[np.ndarray]:
        """Return one array per text, where entry ``n`` is the token count of ``text[:n]``."""
        if self._remembered > _MOST_REMEMBERED:
            self._forget()
        prefixed = pa.array(
            (f" {text}".replace(_SPACE_MARK, " ") for text in texts), pa.large_utf8()
        )
        data, offsets = batches.flatten(prefixed)
        starts = spans.runs(data == SPACE, offsets).starts
        words = batches.unflatten(
            data, np.append(starts, len(data))
        ).dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        deltas = self._word_steps(batches.decode_texts(words.dictionary.take(order)))
        deltas = (
            deltas.take(np.argsort(order)[words.indices.to_numpy()])
            .flatten()
            .to_numpy()
        )
        boundaries = np.cumsum([len(text) + 1 for text in texts])[:-1]
        prefix_counts = [
            np.cumsum(part, dtype=np.int32) for part in np.split(deltas, boundaries)
        ]
        for counts in prefix_counts:
            # The empty prefix gets no leading space, so it has no tokens.
            counts[0] = 0
        return prefix_counts
