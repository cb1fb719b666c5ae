"""Finding credentials in texts with one automaton for all rules.

The combined automaton reads each text once. Wherever it passes through an
accepting state, the stretch around it, from the last byte before which no rule
had begun to match to the next such byte, holds a secret; only there, the
rule's own expression gives the exact borders. It may read on to the text's end,
as for a private key, whose first line alone the automaton looks for.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tokodata.llm.automaton import Automaton, compile_automaton, scan
from tokodata.llm.batches import append_columns, read_table
from tokodata.llm.text import text_slices


@dataclass(frozen=True)
class Rule:
    """kind: the name in results. pattern: finds candidates. group: the part that needs `least` bytes, else the match is dropped.

    strict: what the automaton looks for, if the length can be checked on the
    way or the beginning is enough; it must begin to match wherever `pattern` does.
    """

    kind: str
    pattern: bytes
    group: int = 0
    least: int = 0
    strict: bytes | None = None
    onward: bool = False  # a match may go on where the automaton's ends


_ASSIGN = rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]%s)"""
_KEY_LINE = rb"-----%s (?:[A-Z]+ )?PRIVATE KEY-----"
_GAP = rb"(?:\s|\\[nr])++"  # between a key's lines, which may be written as one string
#: All up to the END line; where that is missing, the fields and lines of the key that are there.
_KEY_BODY = rb"""(?:[^-]*+(?:-(?!----)[^-]*+)*+%s|(?:%s[A-Z][A-Za-z-]+:[^\n\\]*+)*+(?:%s[A-Za-z0-9+/]{32,}+=*+)++(?:%s[A-Za-z0-9+/]++=*+)?+)?+"""
RULES = (
    Rule("assign", _ASSIGN % b"+", 2, 6, _ASSIGN % b"{6,}"),
    Rule("access", rb"AKIA[A-Z0-9]+", 0, 20, rb"AKIA[A-Z0-9]{16,}"),
    Rule("hex", rb"[0-9a-f]+", 0, 24, rb"[0-9a-f]{24,}"),
    Rule("private_key", _KEY_LINE % b"BEGIN" + _KEY_BODY % (_KEY_LINE % b"END", _GAP, _GAP, _GAP), strict=_KEY_LINE % b"BEGIN", onward=True),
    Rule("personal_token", rb"gh[oprsu]_[A-Za-z0-9]+", 0, 40),
)
#: Kinds whose spans are counted on their own in the report.
BASE_KINDS = ("assign", "access", "hex")
SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
FOUND = StructType([StructField("secrets", ArrayType(SPAN))])


@lru_cache
def compile_rules(rules: tuple[Rule, ...] = RULES) -> Automaton:
    return compile_automaton([rule.strict or rule.pattern for rule in rules])


def find_in_texts(texts: pa.Array, rules: tuple[Rule, ...], dfa: Automaton) -> pa.Array:
    """The secrets of each text by start, then rule, with offsets in characters."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    kind = pa.large_string()
    # a line's end after each text keeps rules from matching across texts
    ended = pc.binary_join_element_wise(texts.cast(kind).fill_null(""), pa.scalar("", kind), pa.scalar("\n", kind))
    for row, _, data, offsets in text_slices(ended):
        states = scan(data, dfa)
        hits = np.flatnonzero(states >= dfa.first_accepting)
        if not len(hits):
            continue
        rest = np.flatnonzero(states == 0)
        place = np.searchsorted(rest, hits)
        begins, ends = np.where(place > 0, rest[place - 1] + 1, 0), rest[place]
        for begin, end, bits in {*zip(begins.tolist(), ends.tolist(), dfa.accepts[states[hits]].tolist())}:
            doc = int(np.searchsorted(offsets, begin, side="right")) - 1
            for k, rule in enumerate(rules):
                if bits >> k & 1:
                    limit = int(offsets[doc + 1]) - 1 if rule.onward else end
                    for m in re.compile(rule.pattern).finditer(data, begin, limit):
                        if m.start() >= end:
                            break
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            found[row + doc].append((m.start() - int(offsets[doc]), k, m.end() - int(offsets[doc])))
        for doc in range(len(offsets) - 1):
            if spans := found[row + doc]:
                spans = sorted(set(spans))
                own = data[offsets[doc] : offsets[doc + 1]]
                if (own >= 128).any():
                    chars = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)])
                    spans = [(int(chars[a]), k, int(chars[b])) for a, k, b in spans]
                found[row + doc] = spans
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in spans] for spans in found], kind)


def find_secrets(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add `secrets`: kind, start and end (exclusive, in characters) of each secret, by start, then rule.

    Matches of one rule don't overlap; those of different rules may. Null and
    empty texts have none.
    """
    dfa = compile_rules(rules)
    return append_columns(df, text, FOUND, lambda texts: [find_in_texts(texts, rules, dfa)])


def redact_secrets(df: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Put `mark` in place of each secret in the column `text`; secrets that overlap become one mark. Nulls stay."""
    dfa = compile_rules()

    def redact(texts: pa.Array) -> list[pa.Array]:
        out = texts.to_pylist()
        for k, spans in enumerate(find_in_texts(texts, RULES, dfa).to_pylist()):
            parts, done = [], 0
            for span in spans:
                if span["start"] >= done:
                    parts += [out[k][done : span["start"]], mark]
                done = max(done, span["end"])
            if spans:
                out[k] = "".join([*parts, out[k][done:]])
        return [pa.array(out, pa.string())]

    return append_columns(df, text, StructType([StructField(text, StringType())]), redact).select(*(f"`{c}`" for c in df.columns))


def _joined(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: how many of each base kind, a digest of the base spans, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_joined(of(*BASE_KINDS)), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )
