"""Encoding texts with a stored tokenizer inside Spark tasks."""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts of so many bytes are encoded together.
SHARED_BYTES = 4 << 20
# Ids of repeated words are kept for the next texts, if a word has at most so many bytes; the table is emptied at this size.
KEPT_WORDS, KEPT_WORD_BYTES = 200_000, 80
# A single blank between other characters: every tokenizer here starts a new piece there.
SINGLE_BLANK = re.compile(r"(?<=\S)(?= \S)")
# Latin letters, perhaps after a blank and before punctuation or a line feed and more letters.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN_WORD = re.compile(rf"( ?[{LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)(?:(\n)([{LETTERS}]+[!-&(-/:-@\[-`{{-~]*))?")
# Accents that follow their letter; whether the two become one character can depend on the letter's case.
ACCENTS = r"[\x{300}-\x{36F}]"
# A Latin letter before punctuation: a word ends between them.
WORD_END = rf"([{LETTERS}])([!-&(-/:-@\[-`{{-~])"
# A line feed between a visible character and a Latin letter is a word of its own.
LINE_END = rf"([!-~{LETTERS}])\n([{LETTERS}])"
# A blank next to other white space, and one between visible characters.
WIDE_BLANK, NARROW_BLANK = r"[\pZ\pC\s] | [\pZ\pC\s]", r"([^\pZ\pC\s]) ([^\pZ\pC\s])"
# Stands between words that are told apart; texts that hold it are encoded alone.
PART = "\x1f"
# Words that show whether plain words can be given to the merge model directly.
PROBES = (" the", " Zebra", " niño", " ÜBERMÄSSIG", "Élan")
# Byte-level models write each byte as a character: printable ones as themselves,
# the others as characters from 256 on, in order.
_HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}
BLANK = chr(BYTE_CHARACTERS[32])
_OPEN: dict[bytes, Encoder] = {}


class Encoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids, word by word.

    ``definition`` is the content of a tokenizer file.  Tokenizers that split at
    white space before merging give the same ids for a text as for its words one
    after another, so each distinct word is encoded once.  Plain words skip the
    tokenizer's normalising and splitting steps when the probes show that this
    changes nothing.
    """

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(definition)
        self._merge = self._tokenizer.model.tokenize
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._bytes = [i.to_bytes(4, "little") for i in range(self.vocabulary)]
        self._known: dict[str, bytes] = {}
        self._style = next(
            (s for s in ((b, lower) for b in (True, False) for lower in (False, True))
             if all(self._plain(w, *s) == self._full(w) for w in PROBES)),
            None,
        )
        # Whether blanks only part words, so that more of them can be put before punctuation.
        self._parted = self._style and self._full("a  b.\n c") == b"".join(map(self._full, ("a", "b", ".", "c")))
        # Whether a blank belongs to the word behind it and a line feed is a word.
        self._led = self._style and self._full("a b.\nc") == b"".join(map(self._full, ("a", " b", ".", "\n", "c")))
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._left_alone = "(?i)" + "|".join([*special, ACCENTS])
        self._alone = "|".join([*special, PART])

    @classmethod
    def of(cls, definition: bytes) -> Encoder:
        """The worker's encoder for this definition, made once."""
        if definition not in _OPEN:
            _OPEN[definition] = cls(definition)
        return _OPEN[definition]

    def encode(self, text: str) -> bytes:
        if "  " in text:
            words = SINGLE_BLANK.split(text)
        else:
            first, *rest = text.split(" ")
            words = [first, *map(" ".__add__, rest)]
        try:
            return b"".join(map(self._known.__getitem__, words))
        except KeyError:
            ids = self._ids(words)
            self._keep((w, i) for w, i in zip(words, ids) if len(w) <= KEPT_WORD_BYTES)
            return b"".join(ids)

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; null gives none.

        The words of many texts are told apart together and each distinct one is
        looked up once, if the tokenizer's treatment of blanks is a known one.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        if not (self._parted or self._led):
            yield from (self.encode(t.as_py()) for t in texts)
            return
        ends = pc.cumulative_sum(pc.binary_length(texts)).to_numpy()
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(ends.searchsorted(before + SHARED_BYTES, "right")))
            yield from self._encode_together(texts[start:end])
            start = end

    def _encode_together(self, texts: pa.Array) -> Iterator[bytes]:
        alone = None if self._parted else pc.match_substring_regex(texts, self._alone)
        split = self._split_at_blanks(texts) if self._parted else self._split_before_blanks(pc.if_else(alone, "", texts))
        starts = pc.cumulative_sum(pc.list_value_length(split)).to_numpy()
        words = split.flatten().dictionary_encode()
        del split
        distinct = words.dictionary.to_pylist()
        found = self._ids(distinct)
        # Most words of a text are rare; only those that are likely to come again are worth their memory.
        again = np.bincount(words.indices, minlength=len(distinct)) > 1
        again &= pc.binary_length(words.dictionary).to_numpy() <= KEPT_WORD_BYTES
        self._keep(itertools.compress(zip(distinct, found), again.tolist()))
        ids = pa.array(found, pa.large_binary()).take(words.indices)
        # The ids of all words lie one after another, so each text's are one range.
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[starts].tolist()
        del words, distinct, found, ids, offsets
        pa.default_memory_pool().release_unused()
        at = 0
        for i, end in enumerate(ends):
            yield self._full(texts[i].as_py()) if alone and alone[i].as_py() else data[at:end].to_pybytes()
            at = end

    def _split_at_blanks(self, texts: pa.Array) -> pa.Array:
        """Each text's words, without blanks."""
        plain = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), WORD_END, r"\1 \2")
        plain = pc.ascii_lower(plain) if self._style[1] else plain
        return pc.split_pattern(pc.if_else(pc.match_substring_regex(texts, self._left_alone), texts, plain), " ")

    @staticmethod
    def _split_before_blanks(texts: pa.Array) -> pa.Array:
        """Each text's words with the blanks before them; joined, they give the text."""
        plain = pc.replace_substring_regex(texts, WORD_END, rf"\1{PART}\2")
        plain = pc.replace_substring_regex(plain, LINE_END, f"\\1{PART}\n{PART}\\2")
        wide = pc.match_substring_regex(texts, WIDE_BLANK)
        narrow = pc.replace_substring_regex(plain.filter(wide), NARROW_BLANK, rf"\1{PART} \2")
        return pc.split_pattern(pc.replace_with_mask(pc.replace_substring(plain, " ", f"{PART} "), wide, narrow), PART)

    def _keep(self, words: Iterable[tuple[str, bytes]]) -> None:
        if len(self._known) > KEPT_WORDS:
            self._known.clear()
        self._known.update(words)

    def _ids(self, words: Iterable[str]) -> list[bytes]:
        known = self._known.get
        return [self._learn(w) if (ids := known(w)) is None else ids for w in words]

    def _learn(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word) if self._style and "<|" not in word else None
        if not plain:
            return self._full(word)
        if plain[1] == word:
            return self._plain(word, *self._style)
        return b"".join(self._ids(filter(None, plain.groups())))

    def _full(self, text: str) -> bytes:
        return b"".join([self._bytes[i] for i in self._tokenizer.encode(text, add_special_tokens=False).ids])

    def _plain(self, word: str, blank: bool, lower: bool) -> bytes:
        word = word if blank else word.strip()
        word = word.lower() if lower else word
        if word.isascii():
            word = word.replace(" ", BLANK)
        else:
            word = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return b"".join([self._bytes[t.id] for t in self._merge(word)])


def read_definition(path: str) -> bytes:
    """A tokenizer file's content, read once where the job is planned and sent along with the tasks."""
    with open(path, "rb") as f:
        return f.read()
