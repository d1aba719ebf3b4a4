"""A BPE tokenizer with end-of-word suffixes, compiled into a deterministic finite-state transducer.

The transducer reads one character at a time. Its state is the character class of the current word and the pending
suffix whose tokenization can still change. A transition emits the tokens that are final regardless of later input, and
stores their count. The full transition table is far too large to build, so transitions are compiled on first use.

Texts are split into fixed-width chunks that are processed in lockstep. Each chunk defines a map from entry state to
exit state. A prefix scan composes these maps to find the actual entry state of every chunk.
"""

import json
import re
import unicodedata
from array import array
from enum import IntEnum
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, models, normalizers

from loanlens.llm.arrays import (
    CODE_POINT_BITS,
    CharacterLookup,
    VectorizedCache,
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
)

# The only pre-tokenizer regex that the state machine implements, and the contractions it matches.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Special tokens are replaced with lone surrogates, which never occur in decoded text.
_FIRST_SPECIAL = 0xD800

# A transition is packed into one integer: next state, offset into the output buffer, and token count.
_COUNT_BITS, _OUTPUT_BITS = 10, 27
_COUNT_MASK = (1 << _COUNT_BITS) - 1
_OUTPUT_MASK = (1 << _OUTPUT_BITS) - 1
_STATE_SHIFT = _COUNT_BITS + _OUTPUT_BITS

_CHUNK_WIDTH = 76
_LOOKBACK = 16
_SPACE = ord(" ")

# To bound memory, the transition cache is cleared between batches once it exceeds this size.
_MAX_TRANSITIONS = 1_300_000


class _CharClass(IntEnum):
    SPACE = 0
    LETTER = 1
    DIGIT = 2
    OTHER = 3
    APOSTROPHE = 4


def validate_tokenizer_definition(definition: bytes) -> None:
    """Raise ``ValueError`` unless the ``tokenizers`` JSON is a lowercasing byte-level BPE with end-of-word suffixes."""
    config = json.loads(definition)
    model = config["model"]
    normalizer_types = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
    ]
    split_patterns = [
        step.get("pattern")
        for step in (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    ]
    token_options = ("normalized", "lstrip", "rstrip", "single_word")
    if (
        not model.get("end_of_word_suffix")
        or any(
            model.get(option)
            for option in ("dropout", "ignore_merges", "continuing_subword_prefix")
        )
        or normalizer_types != ["NFC", "Replace", "Lowercase"]
        or split_patterns != [{"Regex": _WORD_PATTERN}, None]
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only lower-casing, byte-level BPE tokenizers with word ends can be compiled"
        )


class TokenTransducer:
    """Counts or encodes tokens, exactly matching ``tokenizers`` with ``add_special_tokens=False``."""

    def __init__(self, definition: bytes):
        self._definition = definition
        self._transitions = None

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text."""
        transitions, first_chunks = self._run(texts)
        return np.add.reduceat((transitions & _COUNT_MASK).sum(axis=0), first_chunks)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        transitions, first_chunks = self._run(texts)
        flattened = transitions.T.ravel()
        positions = np.flatnonzero(flattened.astype(np.uint16) & _COUNT_MASK != 0)
        emitting = flattened.take(positions)
        counts = emitting & _COUNT_MASK
        ids = np.frombuffer(self._outputs, np.uintc).take(
            concat_ranges(emitting >> _COUNT_BITS & _OUTPUT_MASK, counts)
        )
        return (
            ids,
            lengths_to_offsets(counts)[
                np.append(
                    np.searchsorted(positions, first_chunks * _CHUNK_WIDTH),
                    len(positions),
                )
            ],
        )

    def _run(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the transitions taken (one column per chunk) and the index of each text's first chunk."""
        if self._transitions is None:
            self._load()
        if self._transitions.size > _MAX_TRANSITIONS:
            self._forget()
        # Pad every text with at least one space to flush its last word and return to the start state.
        padded = [
            text + " " * (_CHUNK_WIDTH - len(text) % _CHUNK_WIDTH)
            for text in map(self._prepare, texts)
        ]
        chunks = (
            self._fold(to_code_points("".join(padded)))
            .reshape(-1, _CHUNK_WIDTH)
            .T.copy()
        )

        predicted_states = self._guess_entries(chunks)
        transitions = self._advance(chunks, predicted_states)
        entry_states = _scan_entry_states(
            *self._state_maps(
                chunks, predicted_states, transitions[-1] >> _STATE_SHIFT
            ),
            len(predicted_states),
        )
        mispredicted = np.flatnonzero(entry_states != predicted_states)
        if len(mispredicted):
            transitions[:, mispredicted] = self._advance(
                chunks[:, mispredicted], entry_states[mispredicted]
            )
        return (
            transitions,
            lengths_to_offsets([len(text) // _CHUNK_WIDTH for text in padded])[:-1],
        )

    def _advance(self, chunks: np.ndarray, states: np.ndarray) -> np.ndarray:
        transitions = np.empty(chunks.shape, np.int64)
        for step, symbols in enumerate(chunks):
            transitions[step] = self._transitions(states << CODE_POINT_BITS | symbols)
            states = transitions[step] >> _STATE_SHIFT
        return transitions

    def _guess_entries(self, chunks: np.ndarray) -> np.ndarray:
        """Predict each chunk's entry state from the tail of the previous chunk.

        A space always resets to the start state, so the prediction is exact when the tail contains one.
        """
        tails = chunks[-_LOOKBACK:, :-1]
        tails = np.where(np.logical_or.accumulate(tails == _SPACE), tails, _SPACE)
        return np.append(
            0,
            self._advance(tails, np.zeros(tails.shape[1], np.int64))[-1]
            >> _STATE_SHIFT,
        )

    def _state_maps(
        self, chunks: np.ndarray, predicted_states: np.ndarray, exit_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's entry-to-exit state map, covering every possible exit state of the previous chunk.

        Both arrays hold ``chunk << 32 | state``. Each new state is also evaluated speculatively on a doubling window
        of later chunks, since inside a long periodic word it would otherwise propagate only one chunk per iteration.
        """
        n_chunks = len(predicted_states)
        sources = np.arange(n_chunks) << 32 | predicted_states
        targets = np.arange(1, n_chunks + 1) << 32 | exit_states
        lookahead = 1
        unmapped = targets[:-1][exit_states[:-1] != predicted_states[1:]]
        while len(unmapped):
            candidates = unmapped[:, None] + (
                np.arange(max(1, min(lookahead, n_chunks // len(unmapped)))) << 32
            )
            new_sources = _unique_difference(
                candidates[candidates >> 32 < n_chunks], sources
            )
            exit_states = (
                self._advance(chunks[:, new_sources >> 32], new_sources & 0xFFFFFFFF)[
                    -1
                ]
                >> _STATE_SHIFT
            )
            new_targets = ((new_sources >> 32) + 1) << 32 | exit_states
            sources = np.append(sources, new_sources)
            targets = np.append(targets, new_targets)
            unmapped = _unique_difference(
                new_targets[new_targets >> 32 < n_chunks], sources
            )
            lookahead *= 2
        return sources, targets

    def _load(self) -> None:
        config = json.loads(self._definition)
        model = config["model"]
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        tokenizer = Tokenizer.from_buffer(self._definition)
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._word_tokens = _make_cached_encoder(tokenizer.model)
        self._inner_tokens = _make_cached_encoder(
            models.BPE(model["vocab"], merges, cache_capacity=0)
        )

        word_suffix = model["end_of_word_suffix"]
        token_texts = {
            token_id: token.removesuffix(word_suffix)
            for token, token_id in model["vocab"].items()
        }
        self._token_lengths = {
            token_id: len(text) for token_id, text in token_texts.items()
        }
        self._token_starts = {
            text[:end]
            for text in token_texts.values()
            for end in range(1, len(text) + 1)
        }

        special_tokens = sorted(
            config["added_tokens"], key=lambda token: -len(token["content"])
        )
        self._stand_ins = {
            token["content"]: chr(_FIRST_SPECIAL + i)
            for i, token in enumerate(special_tokens)
        }
        self._special_ids = {
            self._stand_ins[token["content"]]: token["id"] for token in special_tokens
        }
        self._special_strings = re.compile(
            "(" + ("|".join(map(re.escape, self._stand_ins)) or "(?!)") + ")"
        )

        self._describe = lru_cache(None)(self._describe_character)
        self._fold = CharacterLookup(self._representative)
        self._transitions = VectorizedCache(self._compile)
        self._forget()

    def _forget(self) -> None:
        self._transitions.clear()
        self._states = [chr(_CharClass.SPACE)]
        self._state_numbers = {self._states[0]: 0}
        self._outputs = array("I")

    def _prepare(self, text: str) -> str:
        """Apply the two steps that need multi-character context: special token substitution and NFC normalization."""
        parts = self._special_strings.split(text)
        return "".join(
            self._stand_ins.get(part) or _normalize_nfc(part) for part in parts
        )

    def _representative(self, character: str) -> int:
        """Return a canonical code point, so characters with the same normalized form share transitions.

        NUL is mapped to a value outside the Unicode range.
        """
        normalized = (
            character if character in self._special_ids else self._normalize(character)
        )
        return ord(normalized if len(normalized) == 1 else character) or 0x110000

    def _describe_character(self, character: str) -> list[tuple[_CharClass, str]]:
        """Return the class and byte-level text of each normalized character, using the tokenizer's Unicode tables."""
        classified = []
        for normalized in self._normalize(character):
            pair_splits = self._split(normalized * 2)
            if not pair_splits:
                classified.append((_CharClass.SPACE, ""))
            elif len(pair_splits) == 2:
                classified.append((_CharClass.DIGIT, pair_splits[0][0]))
            else:
                kind = (
                    _CharClass.OTHER
                    if len(self._split("!" + normalized)) == 1
                    else _CharClass.LETTER
                )
                classified.append((kind, self._split(normalized)[0][0]))
        return classified

    def _compile(self, key: int) -> int:
        state = self._states[key >> CODE_POINT_BITS]
        character = chr((key & (1 << CODE_POINT_BITS) - 1) % 0x110000)
        kind = ord(state[0])
        pending = state[1:]
        output_offset = len(self._outputs)
        if character in self._special_ids:
            kind, pending = self._read(kind, pending, _CharClass.SPACE, "")
            self._outputs.append(self._special_ids[character])
        else:
            for next_kind, char_bytes in self._describe(character):
                kind, pending = self._read(kind, pending, next_kind, char_bytes)
        state = chr(kind) + pending
        state_id = self._state_numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return (
            state_id << _STATE_SHIFT
            | output_offset << _COUNT_BITS
            | len(self._outputs) - output_offset
        )

    def _read(
        self, kind: int, pending: str, next_kind: _CharClass, char_bytes: str
    ) -> tuple[int, str]:
        """Consume one normalized character, emit finalized tokens, and return the new class and pending bytes."""
        if kind == _CharClass.APOSTROPHE:
            extended = pending + char_bytes
            if extended in _CONTRACTIONS:
                self._outputs.extend(self._word_tokens(extended))
                return _CharClass.SPACE, ""
            if char_bytes and any(
                contraction.startswith(extended) for contraction in _CONTRACTIONS
            ):
                return kind, extended
            if pending == "'":
                kind = _CharClass.OTHER
            else:
                self._outputs.extend(self._word_tokens("'"))
                kind, pending = _CharClass.LETTER, pending[1:]
        if next_kind == kind and kind in (_CharClass.LETTER, _CharClass.OTHER):
            return kind, self._emit_settled(pending + char_bytes)
        self._outputs.extend(self._word_tokens(pending))
        return _CharClass.APOSTROPHE if char_bytes == "'" else next_kind, char_bytes

    def _emit_settled(self, pending: str) -> str:
        """Emit the leading tokens that no continuation of the word can change, and return the remaining bytes.

        The token covering the last byte must start where a suffix of ``pending`` is a token prefix, and the bytes
        before that position are tokenized independently. The common prefix of all such tokenizations is final.
        """
        if pending in self._token_starts:
            return pending
        starts = [
            pos for pos in range(1, len(pending)) if pending[pos:] in self._token_starts
        ]
        common_prefix = self._inner_tokens(pending[: starts[0]])
        for pos in starts[1:]:
            tokens = self._inner_tokens(pending[:pos])
            while common_prefix != tokens[: len(common_prefix)]:
                common_prefix = common_prefix[:-1]
            if not common_prefix:
                return pending
        self._outputs.extend(common_prefix)
        return pending[sum(map(self._token_lengths.get, common_prefix)) :]


def _make_cached_encoder(model: models.Model):
    return lru_cache(1 << 16)(
        lambda text: tuple([token.id for token in model.tokenize(text)])
    )


def _unique_difference(values: np.ndarray, excluded: np.ndarray) -> np.ndarray:
    return np.setdiff1d(np.unique(values), excluded, assume_unique=True)


def _normalize_nfc(text: str) -> str:
    return (
        text
        if unicodedata.is_normalized("NFC", text)
        else normalizers.NFC().normalize_str(text)
    )


def _scan_entry_states(
    sources: np.ndarray, targets: np.ndarray, n_chunks: int
) -> np.ndarray:
    """Return each chunk's entry state by pointer jumping: every pass doubles the number of chunks a map spans."""
    order = np.argsort(sources)
    sources = sources[order]
    jump = np.append(np.searchsorted(sources, targets[order]), len(sources))
    path = np.zeros(1, np.int64)
    while len(path) < n_chunks:
        path = np.append(path, jump[path])
        jump = jump[jump]
    return sources[path[:n_chunks]] & 0xFFFFFFFF
