"""Text operators against brute force on small tables. All texts, secrets and labels are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tokodata.llm import bpe, minhash, packing, passages, secrets, token_counts, toxicity

SCHEMA = "doc_id long, text string, score double, n_words long, secrets string, opened boolean"
WORD = re.compile("[^\x20\x09-\x0d]+")


def sample_texts():
    pick = random.Random(11)
    base = [f"{a}{b}" for a in "ka lo mi nu re".split() for b in "sta dor vi xe lum".split()]
    story = [pick.choice(base) for _ in range(400)]
    texts = [None, "", " \n\t ", "one", "a " * 90, "x" * 5000, "é " * 40 + "日本語", " ".join(story), " ".join(story)]
    for k in range(60):
        at = pick.randrange(300)
        words = story[at : at + pick.randrange(5, 120)]
        if k % 3:
            words = words + [f"w{pick.randrange(10**6)}" for _ in range(30)]
        if k % 5 == 0:
            words = list(story)
            words[pick.randrange(len(words))] = f"new{k}"
        texts.append(" ".join(words))
    texts += ["token = 'abcdef123' and AKIA" + "Q7" * 9, "é password: hunter22 " + "0af" * 9, "secret=abc; API_KEY=xyzxyz=="]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return sample_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(k, v, 1.0, 5, "mine", True) for k, v in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return WORD.findall(text or "")


@pytest.mark.parametrize("hot_anchor", [passages.HOT_ANCHOR, 3])
def test_repeated_passages(spark, texts, docs, empty, tmp_path, hot_anchor):
    seen = Counter(tuple(w[i : i + 35]) for w in map(words_of, texts.values()) for i in range(len(w) - 34))
    rows = {r.doc_id: r for r in passages.remove_repeated_passages(docs, str(tmp_path / "a"), hot_anchor).collect()}
    assert rows.keys() == texts.keys()
    for k, text in texts.items():
        words = words_of(text)
        gone = {i + j for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for j in range(35)}
        left = [w for i, w in enumerate(words) if i not in gone]
        assert (words_of(rows[k].text), rows[k].n_words, rows[k].n_removed) == (left, len(words), len(gone))
        assert gone or rows[k].text == (text or "")
    assert passages.remove_repeated_passages(empty, str(tmp_path / "b")).count() == 0


def test_a_short_passage_in_most_texts_is_spread_over_many_keys():
    pick = np.random.default_rng(5)
    shared, keys, runs = pick.integers(0, 2**63, 25).astype(np.uint64), Counter(), defaultdict(set)
    for _ in range(500):
        words = np.concatenate([pick.integers(0, 2**63, 20).astype(np.uint64), shared, pick.integers(0, 2**63, 20).astype(np.uint64)])
        parts = passages.split_fragment(words)
        assert [first for first, _, _ in parts] == list(np.cumsum([0, *(n for _, n, _ in parts)])[:-1]) and sum(n for _, n, _ in parts) == 31
        keys.update(key for _, _, key in parts)
        for first, n, key in parts:  # a window by itself has the same key
            runs[key].update(passages.split_fragment(words[k : k + 35])[0][2] for k in range(first, first + n))
    assert all(same == {key} for key, same in runs.items())
    assert max(keys.values()) < 250 and len(keys) > 2000


def test_texts_keep_their_layout_around_removed_passages(spark, tmp_path):
    passage = "\n".join(f"p{k}" for k in range(40))
    texts = ["  A title\n\n\tindented  line\r\n", f"one\n\n{passage}\n\n two\tthree\n", f"{passage} four\n  five"]
    left = [texts[0], "one\n\n\n\n two\tthree\n", " four\n  five"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id: r.text for r in passages.remove_repeated_passages(df, str(tmp_path / "a")).collect()} == dict(enumerate(left))
    digests = {r.doc_id: r.kept_sha256 for r in passages.run_remove_repeated_passages(spark, str(tmp_path)).collect()}
    assert digests == {k: hashlib.sha256(" ".join(x.split()).encode()).hexdigest() for k, x in enumerate(left)}


@pytest.mark.parametrize("bucket", [minhash.BUCKET, 3])
def test_near_duplicates(spark, texts, docs, empty, tmp_path, bucket):
    sets = {}
    for k, text in texts.items():
        words = words_of(text and re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = minhash.group_near_duplicates(docs, str(tmp_path / "a"), bucket=bucket).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {k: (len(sets[k]), group[k], group[k] == k) for k in texts}
    assert minhash.group_near_duplicates(empty, str(tmp_path / "b")).count() == 0


def test_corpus_drops_copies_that_share_four_fifths(spark, tmp_path):
    words = [f"w{k}" for k in range(104)]
    near = [*words[:50], "new", *words[51:90], "other", *words[91:]]  # shares 90 of 110 runs
    far = [w if k % 25 else f"x{k}" for k, w in enumerate(words)]  # shares 80 of 120 runs
    df = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate((words, near, far))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, df, str(tmp_path)).collect()} == {0, 2}


def test_secrets(texts, docs, empty):
    rules = [(r.kind, re.compile(r.pattern.decode(), re.ASCII), r.group, r.least) for r in secrets.RULES]
    rows = {r.doc_id: r.secrets for r in secrets.find_secrets(docs).collect()}
    for k, text in texts.items():
        found = [(m.start(), i, m.end()) for i, (_, p, g, n) in enumerate(rules) for m in p.finditer(text or "") if len(m[g]) >= n]
        assert [(s.start, s.kind, s.end) for s in rows[k]] == [(a, rules[i][0], b) for a, i, b in sorted(found)]
    hidden = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert hidden[0] is None and hidden[3] == "one"
    assert hidden[max(texts)] == "secret=abc; [secret]"
    assert secrets.find_secrets(empty).count() == 0


def test_private_keys_are_hidden_to_their_end():
    rules = secrets.compile_rules()
    pick = random.Random(3)
    # made up for the test: random letters between the lines of a key file
    body = ["".join(pick.choice("ABCxyz019+/") for _ in range(64)) for _ in range(12)] + ["Ab+/9xQ=="]
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B", ""]
    whole = ["\n".join([first, *body, last]), "\r\n".join([first, *fields, *body, last]), "\\n".join([first, *body, last])]
    cut = ["\n".join([first, *body[:5], body[5][:20]]), "\n".join([first, *fields, *body[:5]]), first]
    texts = [f"é before {key} after\n" for key in whole] + [f"é before {key}" for key in cut] + [body[0], f"{first} begins a key", "\n".join([*whole[:2], "x"])]
    spans = secrets.find_in_texts(pa.array(texts), secrets.RULES, rules).to_pylist()
    keys = [[text[s["start"] : s["end"]] for s in own if s["kind"] == "private_key"] for text, own in zip(texts, spans, strict=True)]
    assert keys == [*([key] for key in whole + cut), [], [first], whole[:2]]


def test_byte_pair_encoding(texts, docs, empty):
    spec = bpe.read_vocabulary(bpe.VOCABULARY)
    full = Tokenizer.from_str(spec)
    for r in bpe.encode_and_decode(docs, spec).collect():
        ids = full.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == full.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(empty, spec).count() == 0


@pytest.mark.parametrize("letters", ["ab", "theandingonre", "漢字テスト"])
@pytest.mark.parametrize("leaf", [5, 64])
def test_joined_parts_equal_one_encoding(letters, leaf):
    encoder = bpe.WordEncoder(bpe.read_vocabulary(bpe.VOCABULARY))
    word = "".join(random.Random(leaf).choice(letters) for _ in range(900))
    spelled = word.encode().decode("latin-1").translate(encoder.letters)
    assert encoder.encode_long(spelled, leaf) == encoder.full.encode(word, add_special_tokens=False).ids


def test_packing(texts, docs, empty, tmp_path):
    spec = bpe.read_vocabulary(packing.VOCABULARY)
    full = Tokenizer.from_str(spec)
    rows = packing.pack(packing.cut_documents(docs, spec, size=64), str(tmp_path / "a"), size=64, per_partition=40).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for k, own in pieces.items():
        ids, at = [*full.encode(texts[k] or "", add_special_tokens=False).ids, 2], 0
        for number, r in enumerate(sorted(own, key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (number, at, zlib.crc32(np.array(ids[at : at + r.length], dtype="<u4")))
            assert r.length == 64 or number == 0
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    least = packing.fewest_sequences(np.array([r.length for r in rows]), 64)
    assert least <= len(sequences) <= least * 1.1 + 1
    assert packing.pack(packing.cut_documents(empty, spec), str(tmp_path / "b")).count() == 0


def test_token_counts(texts, docs, empty):
    pieces = token_counts.read_pieces()
    for r in token_counts.count_tokens(docs, pieces).collect():
        ways = [token_counts.count_one(token_counts.WORD_START + w.encode(), pieces) for w in words_of(texts[r.doc_id])]
        assert (r.n_words, r.n_tokens) == (len(ways), sum(n for _, n in ways))
        assert r.log_prob == pytest.approx(sum(p for p, _ in ways))
    assert token_counts.count_tokens(empty, pieces).count() == 0


def test_marginals_equal_enumeration():
    chain, odds = np.array([0.5, 0.7, 4.0]), np.array([0.3, 2.0, 5.0, 0.1])
    weight = np.zeros((4, 2))
    for tags in np.ndindex(2, 2, 2, 2):
        own = np.prod(odds ** np.array(tags)) * (chain[0] if tags[0] else 1)
        for a, b in zip(tags, tags[1:]):
            own *= 1 if a == b == 0 else chain[2] if a == b else chain[0] if b else chain[1]
        for place, tag in enumerate(tags):
            weight[place, tag] += own
    got = toxicity.marginals(odds, np.array([0, 4, 4]), chain)
    assert got == pytest.approx(weight[:, 1] / weight.sum(axis=1))


def test_marginals_of_long_texts_equal_plain_passes():
    pick, (enter, leave, stay) = np.random.default_rng(4), (0.7, 1.3, 20.0)
    counts = [3, 0, 512, 513, 1, 2100, 1024]
    odds = np.exp(pick.uniform(-8, 5, sum(counts)))
    first = np.cumsum([0, *counts])
    expected = []
    for a, b in zip(first, first[1:]):
        own = odds[a:b]
        before, after = [enter] if b > a else [], [1.0] if b > a else []
        for o in own[:-1]:
            before.append((enter + before[-1] * o * stay) / (1 + before[-1] * o * leave))
        for o in own[:0:-1]:
            after.append((leave + after[-1] * o * stay) / (1 + after[-1] * o * enter))
        expected += [x * o * y / (1 + x * o * y) for x, o, y in zip(before, own, after[::-1])]
    assert np.allclose(toxicity.marginals(odds, first, np.array([enter, leave, stay])), expected, rtol=1e-9)


def test_toxicity_on_held_out_documents(spark, sf001, docs, empty):
    sf01 = os.path.join(os.path.dirname(sf001), "sf0.1")
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.run_score_toxicity(spark, sf01).where("held_out").join(labels.where("toxic is not null"), "doc_id").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    wrong = [r.predicted for r in rows if r.toxic == 0]
    assert np.mean(caught) > 0.85 and np.mean(wrong) < 0.01
    blank = toxicity.train_toxicity(empty, labels)
    unjudged = toxicity.score_toxicity(docs, blank).collect()
    assert len({r.score for r in unjudged}) == 1 and unjudged[0].score < 0.5 and not any(r.toxic_spans for r in unjudged)
    assert toxicity.score_toxicity(empty, blank).count() == 0
    assert toxicity.score_texts(pa.array(["", None]), blank)[1].to_pylist() == [[], []]


@pytest.mark.parametrize("labels", [[], [(3, None), (7, None)]])
def test_corpus_keeps_all_documents_without_labels(spark, texts, docs, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()} == texts.keys()


def test_base_span_digest_of_a_clean_text(spark, sf0001):
    rows = secrets.run_find_secrets(spark, sf0001).where("spans = ''").limit(1).collect()
    assert rows[0].base_sha256 == hashlib.sha256(b"").hexdigest()
