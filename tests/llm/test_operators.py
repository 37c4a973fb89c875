"""Training-data operators against brute force, on made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from emporion.llm.components import connected_components
from emporion.llm import contamination
from emporion.llm.contamination import contamination_report, remove_contamination
from emporion.llm.encoding import encode_texts
from emporion.llm.language import language_prototypes, predict_language
from emporion.llm.licenses import CUES, RULES, SENTENCES, license_report
from emporion.llm import neighbours
from emporion.llm.neighbours import nearest_neighbours
from emporion.llm.passages import _match, passage_report, remove_repeated_passages
from emporion.llm.perplexity import ORDER, drop_low_quality, judge_quality, perplexities
from emporion.llm.sharding import interleaved_shards
from emporion.llm.simhash import drop_near_duplicates, near_duplicate_groups
from emporion.llm.tables import written
from emporion.llm.token_counts import count_tokens

DOCS = "doc_id long, text string, lang string, source string, fence string"
RND = random.Random(5)
WORDS = ["".join(RND.choices("abcdeéo", k=RND.randint(1, 7))) for _ in range(60)]


def prose(n: int) -> str:
    return " ".join(RND.choices(WORDS, k=n))


def documents() -> list[tuple]:
    shared, page = prose(25), prose(120)
    texts = [prose(RND.randint(0, 90)) for _ in range(30)]
    texts += [f"{prose(9)} {shared} {prose(7)}" for _ in range(6)] + [page, page, page + " end", "aaaa " * 300, "aaaa " * 200, "", " ", None, "Über!", "a▁b \U0001F600"]
    rows = [(i, t, RND.choice(["xx", "yy", None]), RND.choice(["s", "s", "t", None]), "kept") for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, page, None, None, None)]


ROWS = documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_passages_match_brute_force(docs, empty):
    first: dict[bytes, int] = {}
    for doc, text, *_ in sorted((r for r in ROWS if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], doc)
    want = Counter()
    for doc, text, *_ in ROWS:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49 if doc is not None else 0):
            if first[data[i : i + 50]] < doc:
                gone[i : i + 50] = b"\1" * 50
        want[doc, len(data), sum(gone), len(bytes(gone).replace(b"\0", b" ").split())] += 1
    assert Counter(tuple(r)[:4] for r in passage_report(docs).collect()) == want
    cut = remove_repeated_passages(docs)
    assert cut.columns == docs.columns and cut.count() == len(ROWS)
    assert passage_report(empty).count() == remove_repeated_passages(empty).count() == 0


def test_runs_are_equal_only_if_all_bits_of_their_content_are():
    content = [7, 7 + (1 << 32), 7 + (1 << 60), 7]
    rows = [{"bucket": 0, "anchor": [5], "content": [c], "doc": [doc], "place": [doc]} for doc, c in enumerate(content)]
    kind = pa.list_(pa.int64())
    batch = pa.RecordBatch.from_pylist(rows, pa.schema({"bucket": pa.int32(), "anchor": kind, "content": kind, "doc": kind, "place": kind}))
    found = [x for part in _match(True)(iter([batch])) for x in part.to_pylist()]
    assert [x["doc"] for x in found if x["anchor"] is None] == [3]
    assert sorted((x["doc"], x["anchor"]) for x in found if x["anchor"] is not None) == [(0, 5), (1, 5), (2, 5)]


@pytest.mark.parametrize("partial", [True, False])
def test_repeats_are_found_if_the_first_document_comes_last(partial):
    kind = pa.list_(pa.int64())
    rows = [{"bucket": bucket, "anchor": x, "content": x, "doc": [doc] * len(x), "place": x}
            for bucket in (0, 1) for doc, x in ((8, [*range(9)]), (2, [5]))]
    batch = pa.RecordBatch.from_pylist(rows, pa.schema({"bucket": pa.int32(), "anchor": kind, "content": kind, "doc": kind, "place": kind}))
    found = [x for part in _match(partial)(iter([batch])) for x in part.to_pylist()]
    assert [(x["doc"], x["place"]) for x in found if x["anchor"] is None] == [(8, 5), (8, 5)]


def test_blocks_in_thue_morse_order_match_brute_force(spark):
    """Made-up texts that swap two blocks in an order on which sums modulo 2**64 cancel out."""
    block, order = "zzfuwrohjgbphvbysyyypaueiro", [i.bit_count() % 2 for i in range(1024)]
    texts = [f"{block[:20]}#{''.join(f'{block}{x ^ swap}' for x in order)}#{block[:20]}" for swap in (0, 1)]
    known = {texts[0][i : i + 50] for i in range(len(texts[0]) - 49)}
    gone = {x for i in range(len(texts[1]) - 49) if texts[1][i : i + 50] in known for x in range(i, i + 50)}
    kept = "".join(c for i, c in enumerate(texts[1]) if i not in gone)
    assert kept
    cut = remove_repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id: r.text for r in cut.collect()} == {0: texts[0], 1: kept}


def test_common_phrase_in_many_contexts(spark):
    rnd, phrase = random.Random(9), "a phrase of sixty bytes that every single document contains."
    texts = ["".join(rnd.choices("abcdefgh", k=40)) + phrase + "".join(rnd.choices("abcdefgh", k=40)) for _ in range(1200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in remove_repeated_passages(df).collect()}
    first: dict[str, int] = {}
    for doc, text in enumerate(texts):
        gone = set()
        for i in range(len(text) - 49):
            if first.setdefault(text[i : i + 50], doc) < doc:
                gone.update(range(i, i + 50))
        assert kept[doc] == "".join(c for i, c in enumerate(text) if i not in gone)


def test_documents_in_any_order_match_brute_force(spark):
    """Few long documents and many short ones, so that the parts of the index differ in size."""
    rnd = random.Random(4)
    phrases = ["".join(rnd.choices("abcdefgh", k=70)) for _ in range(40)]
    texts = ["".join(rnd.choice(phrases) + "".join(rnd.choices("abcdefgh", k=rnd.randint(1, 40))) for _ in range(60 if i % 90 == 89 else 2)) for i in range(900)]
    df = spark.createDataFrame([*enumerate(texts)][::-1], "doc_id long, text string")
    first: dict[str, int] = {}
    want = []
    for doc, text in enumerate(texts):
        gone = {x for i in range(len(text) - 49) if first.setdefault(text[i : i + 50], doc) < doc for x in range(i, i + 50)}
        kept = "".join(c for i, c in enumerate(text) if i not in gone)
        want.append((doc, len(text), len(gone), sum(x - 1 not in gone for x in gone), hashlib.sha256(kept.encode()).hexdigest()))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        assert sorted(map(tuple, passage_report(df).collect())) == want
    finally:
        spark.conf.unset(coalesce)


def test_written_tables_leave_no_shuffle_files(spark):
    def files() -> set[str]:
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return set(re.findall(r"shuffle_\d+_\S+", disk.getAllFiles().mkString(" ")))

    before = files()
    table = written(spark.range(1000).repartition(3, "id"))
    end = time.monotonic() + 10
    while files() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not files() - before
    assert table.count() == 1000


def test_near_duplicates_match_brute_force(docs, empty):
    def simhash(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(doc, simhash(text)) for doc, text, *_ in ROWS]
    group = list(range(len(prints)))
    for _ in group:
        for i, (_, a) in enumerate(prints):
            group[i] = min(group[j] for j, (_, b) in enumerate(prints) if (a ^ b).bit_count() <= 3)
    least = {g: min(d for (d, _), x in zip(prints, group) if x == g and d is not None) for g in set(group)}
    want = Counter((d, p, least[g]) for (d, p), g in zip(prints, group))
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near_duplicate_groups(docs).collect()) == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*least.values()})
    assert near_duplicate_groups(empty).count() == 0


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_contamination_matches_brute_force(spark, empty, monkeypatch):
    words = [w for w in WORDS[:12]]
    items = [(i, " ".join(RND.choices(words, k=n))) for i, n in enumerate((30, 20, 13, 3, 2, 1))] + [(6, None), (7, "!!")]
    texts = [" ".join(RND.choices(words, k=40)) for _ in range(20)]
    texts += [f"{prose(5)} {items[0][1][10:]} {prose(200)}", f"X {items[1][1].upper()}!", "", None]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        own = split(text)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[i : i + 13])].add(str(item))
    want = {}
    for doc, text, *_ in rows:
        own, found = split(text), set()
        hit = [0] * len(own)
        for window, names in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit[i : i + len(window)] = [1] * len(window)
                    found |= names
        want[doc] = (len(own), sum(hit), sorted(found))
    df = spark.createDataFrame(rows, DOCS)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination_report(df, benchmark).collect()} == want
    cleaned = remove_contamination(df, benchmark)
    assert cleaned.columns == df.columns
    assert not contamination_report(cleaned, benchmark).where("contaminated").count()
    # Items that need several automata give the same, one automaton at a time.
    monkeypatch.setattr(contamination, "AUTOMATON_BYTES", 100)
    assert len(contamination._passes(benchmark)) > 2
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination_report(df, benchmark).collect()} == want
    assert sorted(remove_contamination(df, benchmark).collect(), key=str) == sorted(cleaned.collect(), key=str)
    assert contamination_report(empty, benchmark).count() == 0
    assert not contamination_report(df, benchmark.limit(0)).where("n_hit > 0").count()


def test_shards_mirror_the_mixture(spark, docs, empty):
    df = spark.range(5000).selectExpr("id AS doc_id", "IF(id = 7, NULL, 'é') AS text", "IF(id % 3 = 0, 'a', IF(id % 7 = 0, NULL, 'b')) AS source")
    rows = interleaved_shards(df, 16).join(df, "doc_id").collect()
    sizes, mixture = Counter(r.shard for r in rows), Counter((r.shard, r.source) for r in rows)
    assert len(rows) == 5000 and max(sizes.values()) - min(sizes.values()) <= 1
    for source, n in Counter(r.source for r in rows).items():
        assert all(abs(mixture[s, source] - n / 16) <= 2 for s in range(16))
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(sizes[s])) for s in range(16))
    assert {r["size"] for r in rows} == {1, 3}
    assert interleaved_shards(docs).count() == len(ROWS) and interleaved_shards(empty).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer's vocabulary")
def test_tokens_restore_the_text(docs, empty):
    rows = encode_texts(docs, ["doc_id", "text"]).collect()
    assert len(rows) == len(ROWS)
    assert all(r.restored if r.text is not None else r.token_ids is None for r in rows)
    counts = count_tokens(docs, ["doc_id", "text"]).collect()
    assert Counter((r.doc_id, r.text, r.n_tokens) for r in counts) == Counter((r.doc_id, r.text, r.n_tokens) for r in rows)
    assert encode_texts(empty, ["doc_id"]).count() == count_tokens(empty, ["doc_id"]).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer's vocabulary")
def test_best_pieces_match_plain_search():
    from emporion.llm.encoding import best_pieces
    from emporion.llm.pieces import Pieces, default_model

    pieces = Pieces(default_model())
    score = {pieces.texts[i].decode(): s for i, s in zip(pieces.ids.tolist(), pieces.scores.tolist())}
    for word, ids in zip([*WORDS, " the", " something", "日本語", "x" * 100], best_pieces(pieces, [*WORDS, " the", " something", "日本語", "x" * 100])):
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[i] + score.get(word[i:end], pieces.byte_score * len(word[i:end].encode()) if end - i == 1 else -1e9) for i in range(max(0, end - 16), end)))
        own = sum(score.get(pieces.texts[i].decode("utf-8", "replace"), pieces.byte_score) for i in np.frombuffer(ids, np.int32))
        assert own == pytest.approx(best[-1], abs=1e-3)


def test_languages_are_told_apart(spark, docs, empty):
    kinds = {"one": ["the", "and", "with", "that"], "two": ["der", "und", "nicht", "über"]}
    rows = [(i, " ".join(RND.choices(kinds[k], k=12)), k, None, None) for i in range(60) for k in kinds] + [(900, "12 !", "one", None, None), (901, None, "one", None, None), (902, "\u2764\ufe0f", "one", None, None), (903, "1\ufe0f\u20e3 !", "two", None, None)]
    df = spark.createDataFrame(rows, DOCS)
    found = predict_language(df, language_prototypes(df.where("doc_id < 40")), ["doc_id", "lang"]).collect()
    assert all(r.lang_pred == ("und" if r.doc_id >= 900 else r.lang) and 0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in predict_language(docs, language_prototypes(empty), ["doc_id"]).collect()} == {"und"}


def test_quality_rejects_noise_and_keeps_prose(spark, docs, empty):
    rows = [(i, prose(60), "xx", None, "kept") for i in range(80)] + [(i, "%$ #| " * 60, "xx", None, "kept") for i in range(80, 90)] + [(90, None, None, None, None), (91, "", "zz", None, None)]
    df = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)] + [(85, 0, 0)], "doc_id long, quality int, toxic int")
    kept = drop_low_quality(df, labels)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {*range(80), 90, 91}
    assert judge_quality(docs, labels.limit(0)).where("accepted").count() == len(ROWS)
    assert judge_quality(empty, labels).count() == 0


def test_quality_fence_is_the_quantile_of_held_out_texts(spark):
    rnd = random.Random(7)
    rows = [(i, " ".join(rnd.choices(WORDS, k=60)), "xx", None, None) for i in range(600)]
    labels = spark.range(600).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    held_out = {r.id for r in spark.range(600).where("pmod(xxhash64(id), 4) = 0").collect()}
    found = judge_quality(spark.createDataFrame(rows, DOCS), labels).collect()
    rejected = sum(not r.accepted for r in found if r.doc_id in held_out)
    assert 0.03 <= rejected / len(held_out) <= 0.06


def test_quality_of_a_language_with_one_judging_text(spark):
    rnd = random.Random(8)
    one = spark.range(400, 440).where("pmod(xxhash64(id), 4) = 0").first().id
    rows = [(i, " ".join(rnd.choices(WORDS, k=60)), "xx", None, None) for i in range(400)]
    # The judging text repeats a word, so the model finds it easier than any other.
    rows += [(i, f"{WORDS[0]} " * 60 if i == one else " ".join(rnd.choices(WORDS, k=60)), "yy", None, None) for i in range(400, 440)]
    labels = spark.createDataFrame([(i, 1, 0) for i in [*range(400), one]], "doc_id long, quality int, toxic int")
    found = judge_quality(spark.createDataFrame(rows, DOCS), labels).where("lang = 'yy'").collect()
    assert sum(r.accepted for r in found) >= 30


def test_perplexities_match_plain_model(spark, docs):
    def grams(text):
        data = bytes(ORDER - 1) + (text or "").encode()
        return [data[i : i + ORDER] for i in range(len(data) - ORDER + 1)]

    trusted = set(range(0, 30, 2))
    counts = {ORDER: Counter(g for doc, text, *_ in ROWS if doc in trusted for g in grams(text))}
    for size in range(ORDER - 1, 0, -1):
        counts[size] = Counter(g[1:] for g in counts[size + 1])
    shares = {}
    for size, found in counts.items():
        n1, n2, n3, n4 = (max(1, sum(n == i for n in found.values())) for i in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        discounts = [min(max(x, 0.1), i + 0.9) for i, x in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3))]
        total, free = Counter(), Counter()
        for gram, n in found.items():
            total[gram[:-1]] += n
            free[gram[:-1]] += discounts[min(n, 3) - 1]
        for gram, n in found.items():
            shares[gram] = (n - discounts[min(n, 3) - 1]) / total[gram[:-1]]
            shares[size, gram[:-1]] = free[gram[:-1]] / total[gram[:-1]]

    def perplexity(text):
        logs = []
        for gram in grams(text):
            p = 1 / 256
            for size in range(1, ORDER + 1):
                p = shares.get(gram[-size:], 0) + shares.get((size, gram[-size:-1]), 1) * p
            logs.append(np.log(p))
        return round(float(np.exp(-np.mean(logs))), 2) if logs else None

    found = perplexities(docs, spark.createDataFrame([(i,) for i in trusted], "doc_id long")).collect()
    key = lambda x: (x[0] is None, x[0] or 0, x[1] or 0)
    got = sorted(((r.doc_id, r.perplexity) for r in found), key=key)
    want = sorted(((doc, perplexity(text)) for doc, text, *_ in ROWS), key=key)
    assert [x for x, _ in got] == [x for x, _ in want]
    assert all(a == b if b is None else a == pytest.approx(b, rel=0.01) for (_, a), (_, b) in zip(got, want))


def test_licences(spark):
    assert all(any(c in s.lower() for c in CUES) for s in SENTENCES.values())
    mit = f"{SENTENCES['mit-grant']}:\n\n{SENTENCES['mit-notice']}.\n\n{SENTENCES['mit-warranty']}.".replace("restriction, ", "restriction,\n")
    bsd = ". ".join(SENTENCES[x] for x in ("bsd-grant", "bsd-source", "bsd-binary")) + "."
    texts = {"MIT": f"Hello. {mit} Bye", "Apache-2.0": "x\nLicensed under the Apache License, Version 2.0\ny", "BSD-2-Clause": bsd,
             "BSD-3-Clause": f"{bsd} {SENTENCES['bsd-endorse']}.", None: "No licence, no software.", "": None}
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts.values())], "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in license_report(df).collect()} == {i: [x] if x else [] for i, x in enumerate(texts)}
    assert license_report(df.limit(0)).count() == 0


def test_licences_match_plain_search(spark):
    rnd, names = random.Random(6), ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "mit-grant", "mit-notice", "unlicense"]
    found = [rnd.choices(names, k=rnd.randint(0, 4)) for _ in range(40)]
    found += [names[:3] + names[:4], names[:4] + names[:3], names[:3] * 2]

    def plain(ids):
        spans = [(i, i + len(own), name) for name, own in RULES for i in range(len(ids)) if ids[i : i + len(own)] == own]
        return sorted({name for a, b, name in spans if not any(c <= a and b <= d and d - c > b - a for c, d, _ in spans)})

    df = spark.createDataFrame([(i, "".join(f"{SENTENCES[x]}.\nOther words. " for x in ids)) for i, ids in enumerate(found)], "doc_id long, text string")
    assert {r.doc_id: (r.sentences, r.licenses) for r in license_report(df).collect()} == {i: (ids, plain(ids)) for i, ids in enumerate(found)}
    assert plain(found[40]) == ["BSD-2-Clause", "BSD-3-Clause"]


def test_every_licence_rule_finds_its_own_wording(spark):
    rows = []
    for name, ids in RULES:
        wording = [SENTENCES[x] for x in ids]
        rows += [(name, f"Hello. {'. '.join(wording)}. Bye"), (name, "x\n" + "\n".join(wording) + "\ny"),
                 (name, "Hello.\n" + ".\n".join(re.sub(r"((?:\S+ ){5})", r"\1\n", x) for x in wording) + ".\nBye")]
    df = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in license_report(df).collect()} == {i: [name] for i, (name, _) in enumerate(rows)}


def test_licences_in_wrapped_sentences_and_on_lines_add_up(spark):
    wrapped = ".\n\n".join(SENTENCES[x].replace(", ", ",\n") for x in ("mit-grant", "mit-notice", "mit-warranty"))
    header = SENTENCES["apache-header"].replace(" (", "\n(")
    texts = [f"{wrapped}.\nLicensed under CC BY 4.0\nand more text", f"{header};\nx\n{SENTENCES['apache-compliance']}\ny", f"{header}; x"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.sentences, r.licenses) for r in license_report(df).collect()}
    assert found == {0: (["mit-grant", "mit-notice", "mit-warranty", "cc-by-short"], ["CC-BY-4.0", "MIT"]),
                     1: (["apache-header", "apache-compliance"], ["Apache-2.0"]), 2: (["apache-header"], ["Apache-2.0"])}


@pytest.mark.parametrize("sample, leaf_rows, block_rows", [(20000, 5000, 20000), (300, 150, 25)])
def test_neighbours_reach_their_recall(spark, monkeypatch, sample, leaf_rows, block_rows):
    """Also with a small first tree, whose leaves are divided again."""
    monkeypatch.setattr(neighbours, "SAMPLE", sample)
    monkeypatch.setattr(neighbours, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    random_ = np.random.default_rng(3)
    centres = random_.normal(size=(30, 16))
    data = centres[random_.integers(0, 30, 3000)] + random_.normal(size=(3000, 16)) * 0.4
    data[100:140] = data[50]
    rows = [(i, x.tolist()) for i, x in enumerate(data)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (None, rows[0][1]), (5150, [1.0]), (5200, [None] * 16)]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in sorted(nearest_neighbours(df, "vec_id % 50 = 0").collect(), key=lambda r: (r.query_id, r["rank"])):
        found[r.query_id].append(r.vec_id)
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        score = unit @ unit[q]
        score[q] = -2
        hits += len({*found[q]} & {*np.lexsort((np.arange(3000), -score.round(12)))[:5].tolist()})
    assert sorted(found) == list(range(0, 3000, 50)) and hits >= 0.9 * 300
    assert found[50] == [100, 101, 102, 103, 104]
    assert nearest_neighbours(df.limit(0), "vec_id % 50 = 0").count() == 0


def test_leaf_of_equal_vectors(spark, monkeypatch):
    """A leaf that cannot be divided still gives the smallest ids."""
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 100)
    df = spark.createDataFrame([(i, [1.0, 2.0] if i % 4 else [-1.0, i + 1.0]) for i in range(1200)], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in sorted(nearest_neighbours(df, "vec_id % 50 = 1").collect(), key=lambda r: (r.query_id, r["rank"])):
        found[r.query_id].append(r.vec_id)
    assert {q: x for q, x in found.items() if q % 4} == {q: [x for x in (1, 2, 3, 5, 6, 7) if x != q][:5] for q in range(1, 1200, 50) if q % 4}


def test_stages_keep_columns_of_any_name(spark):
    """Names that the operators use themselves, or that hold a dot."""
    rows = [(i, prose(60), "xx", i, "a", "b", 1, 2, 3) for i in range(60)]
    rows += [(60, rows[3][1], "xx", 60, "a", "b", 1, 2, 3), rows[5], (5, prose(60), "xx", 5, "a", "b", 1, 2, 3)]
    names = ["doc_id", "text", "lang", "places", "rejected id", "a.b", "mark", "row", "spans"]
    df = spark.createDataFrame(rows, names)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, rows[7][1])], "item_id long, text string")
    stages = (lambda d: drop_low_quality(d, labels), drop_near_duplicates, remove_repeated_passages, lambda d: remove_contamination(d, benchmark))
    for stage in stages:
        found = stage(df)
        assert found.columns == names and [x.dataType for x in found.schema] == [x.dataType for x in df.schema]
        assert all(r["places"] == r["doc_id"] and r["a.b"] == "b" for r in found.collect())
    # The copy of document 3 and the repeated row go; the other text of document 5 stays.
    assert sorted(r.doc_id for r in drop_near_duplicates(df).collect()) == sorted([*range(60), 5])
