"""BPE encoding and decoding with a tokenization automaton, for byte-level ``tokenizers`` files."""

import json
import re
import string
from collections.abc import Callable, Iterable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from tokenizers import Tokenizer

from playlytics.llm import arrays
from playlytics.llm.batches import sanitize_utf8, with_computed
from playlytics.llm.tokens.automaton import WORD_END, TokenAutomaton
from playlytics.llm.tokens.vocabularies import WORD_SLICE_BYTES, memoize_short_words
from playlytics.llm.words import Words

_DECODED_IDS_PER_SLICE = 2**18
_ID_BYTES = 4
_END_OF_CYRILLIC = 0x530
_PROBE_TEXT = (
    "It's a well-known camelCase café,\n\n  I'LL pay 12345€ (x2)!\nA\tnew_line."
)


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids``, encoding each full text as the ``tokenizers`` library would.

    No tokens are added, and there is no truncation or padding. Special token strings in the text
    map to their token ids. Null or empty text yields no tokens. Rows are encoded independently, so
    duplicates are preserved. An existing ``token_ids`` is replaced and other columns pass through.
    The tokenizer file is read only on the driver.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))
    return with_computed(
        documents,
        lambda texts: [encoder.value.encode(texts)],
        [sanitize_utf8()],
        "token_ids array<int>",
        WORD_SLICE_BYTES,
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text decoded from ``token_ids``, including special tokens.

    A null or empty list yields an empty string, and null or unknown ids are skipped. An existing
    ``decoded`` is replaced and other columns pass through.
    """
    decoder = encoded.sparkSession.sparkContext.broadcast(Decoder(tokenizer_path))
    return with_computed(
        encoded,
        lambda ids: [decoder.value.decode(ids)],
        [coalesce("token_ids", array())],
        "decoded string",
        _DECODED_IDS_PER_SLICE,
    )


def encode_and_decode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    sc = documents.sparkSession.sparkContext
    broadcast = sc.broadcast((Encoder(tokenizer_path), Decoder(tokenizer_path)))

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        encoder, decoder = broadcast.value
        ids = encoder.encode(texts)
        return [ids, decoder.decode(ids)]

    schema = "token_ids array<int>, decoded string"
    return with_computed(
        documents, round_trip, [sanitize_utf8()], schema, WORD_SLICE_BYTES
    )


class Encoder:
    """Splits texts into words by the tokenizer's rules and encodes distinct words with the DFA.

    Texts are first split at guaranteed word boundaries. A segment of plain letters is one word;
    others go through the tokenizer's own normalizer and pre-tokenizer, so their Unicode tables
    remain authoritative.
    """

    def __init__(self, tokenizer_path: str):
        settings = _read_settings(tokenizer_path)
        self._automaton = _compile_automaton(settings["model"])
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(settings | empty_model))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        specials = sorted(
            settings["added_tokens"], key=lambda token: -len(token["content"])
        )
        self._specials = {token["content"]: token["id"] for token in specials}
        special_regex = "|".join(map(re.escape, self._specials)) or "(?!)"
        self._special_pattern = re.compile(f"({special_regex})")
        self._lowers_case = self._split("A") == ["a"]
        self._drops_white_space = self._split(f"a{string.whitespace}b") == ["a", "b"]
        probes = [
            f"a{char}" for char in map(chr, range(_END_OF_CYRILLIC)) if char.isalpha()
        ]
        words = self._plain_words(pa.array(probes)).to_pylist()
        plain = "".join(
            text[1] for text, word in zip(probes, words) if self._split(text) == [word]
        )
        self._plain_pattern = f"^ ?[{plain}]+$"
        self._cuts = _word_boundary_mask(self._drops_white_space, self._specials)
        reference, _ = arrays.string_bytes(
            self._packed_ids(pa.array(self._split(_PROBE_TEXT)))
        )
        expected = reference.view(np.int32).tolist()
        if not plain or self.encode(pa.array([_PROBE_TEXT])).to_pylist() != [expected]:
            raise ValueError(
                f"{tokenizer_path} splits words by rules that are not supported"
            )
        del (
            self._cached_split
        )  # The cache cannot be pickled; each worker builds its own.

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        segments = Words.cut(texts, self._cuts)
        distinct, indices = arrays.factorize(segments.items)
        is_plain = pc.match_substring_regex(distinct, self._plain_pattern).to_numpy(
            False
        )
        plain = self._plain_words(distinct.filter(is_plain))
        others = list(
            map(self._cached_split, distinct.filter(~is_plain).to_numpy(False))
        )
        words = pa.concat_arrays(
            [plain, pa.array(chain.from_iterable(others), pa.string())]
        )
        word_counts = np.concatenate(
            [np.ones(len(plain), int), np.fromiter(map(len, others), int)]
        )

        ids, offsets = arrays.string_bytes(self._packed_ids(words))
        packed = arrays.strings_from_bytes(
            ids, offsets[arrays.lengths_to_offsets(word_counts)]
        )
        permutation = (
            np.where(is_plain, is_plain.cumsum(), len(plain) + (~is_plain).cumsum()) - 1
        )
        ids, offsets = arrays.string_bytes(packed.take(permutation[indices]))
        return arrays.lists_from_offsets(
            ids.view(np.int32), offsets[segments.offsets] // _ID_BYTES
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return the ids of each word or special token, packed into a byte string."""
        special_ids = np.fromiter(self._specials.values(), np.int32)
        specials = pa.array(list(self._specials), pa.string())
        distinct, indices = arrays.factorize(pa.concat_arrays([specials, words]))
        ids, offsets = self._automaton.encode(distinct[len(specials) :])
        offsets = np.concatenate([np.arange(len(specials)), len(specials) + offsets])
        packed = arrays.strings_from_bytes(
            np.concatenate([special_ids, ids]), offsets * _ID_BYTES
        )
        return packed.take(indices[len(specials) :])

    def _plain_words(self, segments: pa.Array) -> pa.Array:
        words = (
            pc.ascii_ltrim_whitespace(segments) if self._drops_white_space else segments
        )
        return pc.utf8_lower(words) if self._lowers_case else words

    def _split(self, segment: str) -> list[str]:
        words = []
        for part in self._special_pattern.split(segment):
            if part in self._specials:
                words.append(part)
            elif part:
                text = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                pre_tokens = self._pre_tokenizer.pre_tokenize_str(text)
                words += [_token_to_bytes(word).decode() for word, _ in pre_tokens]
        return words

    @cached_property
    def _cached_split(self) -> Callable[[str], list[str]]:
        return memoize_short_words(self._split)


class Decoder:
    """Decodes ids by concatenating token bytes, or space-joining tokens if no decoder is set."""

    def __init__(self, tokenizer_path: str):
        settings = _read_settings(tokenizer_path)
        to_bytes = _token_to_bytes if settings["decoder"] else str.encode
        labels = {
            id_: to_bytes(token) for token, id_ in settings["model"]["vocab"].items()
        }
        labels |= {
            token["id"]: token["content"].encode() for token in settings["added_tokens"]
        }
        self._labels = pa.array(map(labels.get, range(max(labels) + 1)), pa.binary())
        self._separator = b"" if settings["decoder"] else b" "

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, replacing invalid UTF-8 with U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        labels = self._labels.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._labels)))
        )
        offsets = arrays.lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        if labels.null_count:
            offsets = arrays.lengths_to_offsets(labels.is_valid().to_numpy(False))[
                offsets
            ]
            labels = labels.drop_null()
        joined = pc.binary_join(
            arrays.lists_from_offsets(labels, offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _read_settings(path: str) -> dict:
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
        or (settings["decoder"] and settings["decoder"]["type"] != "ByteLevel")
        or any(
            token[option]
            for token in settings["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return settings


def _byte_alphabet() -> dict[int, int]:
    """Map code points to bytes: printable Latin-1 maps to itself, the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)).difference(printable))
    return dict(zip(printable, printable)) | dict(enumerate(remapped, start=256))


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_BYTE_ALPHABET).encode("latin-1")


def _compile_automaton(model: dict) -> TokenAutomaton:
    vocab = model["vocab"]
    suffix = model["end_of_word_suffix"]
    labels = {id_: _token_to_bytes(token) for token, id_ in vocab.items()}
    if suffix:
        suffix_pattern = re.compile(re.escape(suffix.encode()) + rb"\Z")
        valid_labels = {
            id_: label for id_, label in labels.items() if WORD_END not in label
        }
        labels = {
            id_: suffix_pattern.sub(WORD_END, label)
            for id_, label in valid_labels.items()
        }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    return TokenAutomaton(labels, merges, WORD_END if suffix else b"")


def _word_boundary_mask(drops_whitespace: bool, specials: Iterable[str]) -> np.ndarray:
    """Return a mask of the byte pairs that form a word boundary regardless of context."""
    letters = list(string.ascii_letters.encode())
    spaces = list(string.whitespace.encode())
    mask = np.zeros((256, 256), bool)
    if drops_whitespace:
        mask[:, spaces] = mask[spaces, :] = True
        mask[ord(" "), :] = False
    else:
        mask[:, ord(" ")] = True
        mask[
            [char.encode()[-1] for char in map(chr, range(0x10000)) if char.isspace()]
        ] = False
    mask[np.ix_(letters, np.setdiff1d(range(128), letters))] = True
    for special in map(str.encode, specials):
        mask[list(special[:-1]), list(special[1:])] = False
    return mask


_BYTE_ALPHABET = _byte_alphabet()
