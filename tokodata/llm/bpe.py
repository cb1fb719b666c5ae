"""Byte-pair encoding of whole texts into token ids, and back.

A text is normalised and split into words as its vocabulary file asks. Each
distinct word is encoded once per task and remembered. A long unsplit stretch,
such as an encoded image, is cut into leaves that are encoded side by side and
joined pairwise, as a tree: around each join, a growing window is encoded again
until its outermost tokens are those that both sides already had. Since a
sequence is the encoding of its text exactly when every two neighbours are, the
joined result equals that of encoding the stretch at once.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from tokodata.llm.batches import append_columns, read_table

VOCABULARY = "word_bpe_49k.json"
LEAF = 256  # characters of an unsplit stretch that are encoded at once
REMEMBERED = 400_000  # words
ENCODED = StructType([StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])

#: The vocabulary's words: contractions, letters, single digits, other signs; white space is dropped.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^{spaces}{letters}{numbers}]+"
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
ANY_WORDS = regex.compile(_WORDS.format(letters=r"\p{L}", numbers=r"\p{N}", spaces=_SPACES))
#: The same for texts without characters beyond Latin script, where plain ranges do.
LATIN_WORDS = re.compile(_WORDS.format(letters="A-Za-zªµºÀ-ÖØ-öø-ɏ", numbers="0-9²³¹¼½¾", spaces=r"\t-\r \x85\xa0"))
BEYOND_LATIN = re.compile("[^\x00-ɏ]")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordEncoder:
    """Encodes with a vocabulary whose words end in a suffix (`spec`: its JSON text)."""

    def __init__(self, spec: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already gives each core a task
        parts = json.loads(spec)
        self.full = Tokenizer.from_str(spec)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in parts["added_tokens"]) or r"(?!)")
        self.suffix = parts["model"]["end_of_word_suffix"]
        bare = parts | {"added_tokens": [], "normalizer": None, "pre_tokenizer": None, "post_processor": None, "decoder": None}
        self.ending = Tokenizer.from_str(json.dumps(bare))
        bare["model"] = parts["model"] | {"end_of_word_suffix": None}
        self.inner = Tokenizer.from_str(json.dumps(bare))
        names = {v: k for k, v in self.full.get_vocab(with_added_tokens=True).items()}
        self.tokens = [names.get(k, "") for k in range(max(names) + 1)]
        self.letters = byte_letters()
        self.known: dict[str, list[int]] = {}

    def words(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower() has another sigma at a word's end
        text = text.lower()
        return (ANY_WORDS if BEYOND_LATIN.search(text) else LATIN_WORDS).findall(text)

    def learn(self, words: Iterable[str]) -> None:
        """Encode words that aren't known yet."""
        new = [w for w in words if w not in self.known]
        spelled = [w.encode().decode("latin-1").translate(self.letters) for w in new]
        short = [k for k, w in enumerate(spelled) if len(w) <= 2 * LEAF]
        found = self.ending.encode_batch_fast([spelled[k] for k in short], add_special_tokens=False)
        self.known.update((new[k], x.ids) for k, x in zip(short, found, strict=True))
        for word, letters in zip(new, spelled, strict=True):
            if len(letters) > 2 * LEAF:
                self.known[word] = self.encode_long(letters)

    def encode_long(self, letters: str, leaf: int = LEAF) -> list[int]:
        """Encode one unsplit stretch through a tree of joined parts."""
        leaves = [letters[k : k + leaf] for k in range(0, len(letters), leaf)]
        parts = [x.ids for x in self.inner.encode_batch_fast(leaves[:-1], add_special_tokens=False)]
        parts.append(self.ending.encode(leaves[-1], add_special_tokens=False).ids)
        while len(parts) > 1:
            pairs = range(0, len(parts) - 1, 2)
            joined = [self.join(parts[k], parts[k + 1], k + 2 == len(parts)) for k in pairs]
            parts = joined + parts[2 * len(joined) :]
        return parts[0]

    def join(self, left: list[int], right: list[int], last: bool) -> list[int]:
        """Encode a window around the join, growing until its ends agree with both sides. last: the word ends with `right`."""
        size = 4
        while True:
            ends = last and size >= len(right)
            text = "".join(self.tokens[x] for x in left[-size:] + right[:size])
            text = text.removesuffix(self.suffix) if ends else text
            window = (self.ending if ends else self.inner).encode(text, add_special_tokens=False).ids
            if (size >= len(left) or window[0] == left[-size]) and (size >= len(right) or window[-1] == right[size - 1]):
                return left[:-size] + window + right[size:]
            size *= 2

    def encode(self, texts: list[str]) -> list[list[int]]:
        split = [self.words(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(set(chain.from_iterable(split)))
        known = self.known
        out = [list(chain.from_iterable([known[w] for w in words])) for words in split]
        for k, text in enumerate(texts):
            if self.special.search(text):  # the vocabulary's own markers are single tokens
                out[k] = self.full.encode(text, add_special_tokens=False).ids
        return out

    def decode(self, ids: list[int]) -> str:
        if self.full.decoder is not None:
            return self.full.decode(ids, skip_special_tokens=False)
        return " ".join([self.tokens[x] for x in ids])


_encoders: dict[int, WordEncoder] = {}


def encode_and_decode(df: DataFrame, spec: str, text: str = "text") -> DataFrame:
    """Add `ids`, the tokens of each text, and `decoded`, the text made from them again.

    spec: the vocabulary file's content. A null text counts as empty and gives
    no ids and an empty text.
    """
    key = hash(spec)

    def compute(texts: pa.Array) -> list[pa.Array]:
        if key not in _encoders:  # one per Python worker, with the words that it has met
            _encoders.clear()
            _encoders[key] = WordEncoder(spec)
        encoder = _encoders[key]
        ids = encoder.encode([t or "" for t in texts.to_pylist()])
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.fromiter(chain.from_iterable(ids), dtype=np.int32, count=int(offsets[-1]))
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), pa.array([encoder.decode(x) for x in ids], pa.string())]

    return append_columns(df, text, ENCODED, compute, sliced=True)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The content of a vocabulary file, from `folder` or else the folder named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def run_encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = encode_and_decode(docs, read_vocabulary(VOCABULARY))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
