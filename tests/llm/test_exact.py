"""Operators against plain versions of what they compute."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from honeylake.llm import chat, mixing, near_duplicates, search, sentencepiece, training_order

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, near copies of them, and repeated passages."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeéß#", k=draw.randint(1, 6))) for _ in range(300)]
    out = []
    for i in range(120):
        if i % 3 or not out:
            own = draw.choices(words, k=draw.randint(1, 90))
            out.append(" ".join(own) + ("\n" + " ".join(own[:12])) * (i % 4))
        else:
            own = draw.choice(out).split(" ")
            own[draw.randrange(len(own))] = "Changed"
            out.append(" ".join(own))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)


def shingles(text):
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(text)]
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(texts)


def test_a_large_neighbourhood_is_compared_in_cells(docs, texts, monkeypatch):
    whole = sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).collect()))
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 60)
    assert sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).collect())) == whole


def test_mix_meets_its_targets(docs):
    rows = mixing.sample_mixture(docs).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 2 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    # Documents are written whole, the last one if that comes nearer to the target.
    whole = {r.doc_id: r.text for r in docs.collect()}
    copied = Counter((r.doc_id, r.text) for r in mixing.mixed_documents(docs).collect())
    assert copied == Counter({(r.doc_id, whole[r.doc_id]): int(r.taken / r["size"] + 0.5) for r in rows
                              if 2 * r.taken >= r["size"] > 0})


def test_mix_takes_whole_passes_and_then_the_smallest_keys(docs, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 7)
    keys = {r.doc_id: r.key for r in mixing._sized(docs).collect()}
    rows = mixing.sample_mixture(docs).collect()
    sources = sorted({r.source for r in rows})
    sizes = {s: sum(r["size"] for r in rows if r.source == s) for s in sources}
    weight, level, full = dict(zip(sources, (5, 2, 1))), 0.0, set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        level = rest / sum(weight[s] for s in sources if s not in full)
        over = {s for s in sources if s not in full and level * weight[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    for s in sources:
        target = 2 * sizes[s] if s in full else level * weight[s]
        passes, left = int(target // sizes[s]), round(target % sizes[s])
        for r in sorted((r for r in rows if r.source == s), key=lambda r: keys[r.doc_id]):
            part = min(left, r["size"])
            assert r.target == pytest.approx(target) and r.taken == passes * r["size"] + part
            left -= part


def test_ranges_of_keys_are_about_equal(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 100)
    # Keys as low weights make them: most are large.
    sized = spark.range(40_000).selectExpr("if(id % 4 = 0, 'a', null) AS source", "-ln(rand(5)) / 0.3 AS key")
    rows = mixing._in_ranges(sized.cache())
    ranges = rows.groupBy("source", "range").agg({"key": "min", "*": "count"}).collect()
    assert max(r["count(1)"] for r in ranges) < 300 and len(ranges) > 350
    in_order = sorted(ranges, key=lambda r: (r.source or "", r.range))
    assert in_order == sorted(ranges, key=lambda r: (r.source or "", r["min(key)"]))


def test_search_equals_scoring_everything(docs, texts):
    words = [Counter(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t))) for t in texts]
    uses, mean = Counter(w for c in words for w in c), sum(c.total() for c in words) / len(words)

    def score(q, c):
        return sum(math.log(1 + (len(words) - uses[w] + .5) / (uses[w] + .5)) * c[w] * 2.2
                   / (c[w] + 1.2 * (.25 + .75 * c.total() / mean)) for w in words[q] if w in c)

    found = search.search(docs, docs.selectExpr("doc_id AS query_id", "text").where("doc_id % 20 = 0")).collect()
    for q in range(0, len(texts), 20):
        best = sorted((-round(score(q, c), 9), i) for i, c in enumerate(words) if score(q, c) > 0)[:10]
        assert [r.doc_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == [i for _, i in best]


def test_ids_equal_the_library_and_decode_exactly(texts):
    model = sentencepiece.load_pieces()
    library = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece.MODEL_FILE))
    given = [*texts, "", " ", "  a   b\n\tc", "aaaaaaaaa", "日本語 😀", " " * 50]
    ids = sentencepiece.encode_texts(model, pa.array(given))
    assert ids.to_pylist() == library.encode(given)
    assert sentencepiece.decode_ids(model, ids).to_pylist() == given
    odd = pa.array(["a ▁ b", None])
    assert sentencepiece.decode_ids(model, sentencepiece.encode_texts(model, odd)).to_pylist() == odd.to_pylist()


def test_slots_are_a_permutation_and_shards_hold_every_sequence(docs, texts, tmp_path):
    for n in (1, 2, 5, 1000):
        assert sorted(training_order.slots(np.arange(n), n)) == list(range(n))
    model = sentencepiece.load_pieces()
    rows = training_order.write_training_order(docs, str(tmp_path), model, length=16, shard_rows=50).collect()
    ids = sentencepiece.encode_texts(model, pa.array(texts)).to_pylist()
    sequences = max(r.slot for r in rows) + 1
    read = [x.tolist() for x in training_order.read_sequences(str(tmp_path), 0, sequences + 9, 16, 50)]
    assert len(read) == sequences
    assert read[70:90] == [x.tolist() for x in training_order.read_sequences(str(tmp_path), 70, 20, 16, 50)]
    # Only the last sequence of each of the three partitions may be short.
    assert sum(len(x) < 16 for x in read) <= 3
    found, parts, used = {}, Counter(), Counter()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.part)):
        start = (r.offset % (2 * 16 + 2) - 2) // 2
        assert r.offset // (2 * 16 + 2) == r.slot % 50 and r.file == f"shard-{r.slot // 50:06d}.bin"
        assert r.part == parts[r.doc_id]
        found.setdefault(r.doc_id, []).extend(read[r.slot][start:start + r.n_ids])
        parts[r.doc_id] += 1
        used[r.slot] += r.n_ids
    assert found == dict(enumerate(ids))
    assert [used[i] for i in range(sequences)] == [len(x) for x in read]


def test_chat_reads_back_control_strings(spark):
    # Made-up turns full of control strings.
    said = [("user", "<|end|>\n<|turn assistant|>\n"), ("user", "\\<|next|>"), ("assistant", "a\\|><|"), (None, None)]
    turns = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(said)],
                                  "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(turns).select(chat.read_turns(chat.F.col("formatted")).alias("t"), "*").first()
    assert [tuple(t) for t in row.t] == [(r or "", t or "") for r, t in said]
    assert row.formatted.count("<|turn ") == 3
