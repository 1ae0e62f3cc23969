"""Corpus operators against brute-force versions, exact round trips and odd rows.

All texts, insults included, are made up for these tests.
"""

from __future__ import annotations

import base64
import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockface.llm import common, decontamination, fingerprints, licences, packing, quality, repeats
from blockface.llm import sharding, similarity, toxicity, warc

DOCS = "doc_id long, text string, source string, n_chars long"


def stored_docs(spark, folder, texts, name="docs"):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    path = f"{folder}/{name}"
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def near_copies(rnd, base, copies, edits):
    words = [f"w{base}x{i}" for i in range(rnd.randint(3, 120))]
    for _ in range(copies):
        own = list(words)
        for _ in range(rnd.randint(0, edits)):
            own[rnd.randrange(len(own))] = f"e{rnd.randrange(10**6)}"
        yield " ".join(own)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(7)
    found = [t for k in range(12) for t in near_copies(rnd, k, 12, 5)]
    shared = " ".join(f"common{i}" for i in range(70))
    found += [f"{t} {shared} {k}" for k, t in enumerate(found[:15])]
    return [*found, found[3], found[3], found[3].upper(), None, "", " \n ", "one", "no no no no " * 300]


def test_similar_groups_equal_brute_force(spark, scratch, texts):
    docs = stored_docs(spark, scratch, texts)
    rows = similarity.linked_documents(docs, 3, similarity.Threshold(9, 10)).collect()
    split = [(t or "").encode().lower().split() for t in texts]
    sets = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set() for w in split]
    lowest = list(range(len(texts)))
    for _ in texts:
        before = list(lowest)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 10 * len(a & b) >= 9 * len(a | b):
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
        if before == lowest:
            break
    first = {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        first.setdefault(r.group, r.doc_id)
    assert {r.doc_id: (r.size, first[r.group]) for r in rows} == {
        i: (len(s), lowest[i]) for i, s in enumerate(sets)
    }


def test_similar_texts_that_do_not_link_take_little_room(spark, scratch, monkeypatch):
    rnd = random.Random(5)
    found = []
    for k in range(20):  # made-up texts: ten of a kind have most of their words in common, too few to link
        words = [f"w{k}x{i}" for i in range(400)]
        found += [" ".join(f"e{rnd.random()}" if i % 50 < 9 else w for i, w in enumerate(words)) for _ in range(10)]
    tables = {}

    def stored(df, name):
        tables[name] = common.stored(df, name)
        return tables[name]

    monkeypatch.setattr(similarity, "stored", stored)
    rows = similarity.linked_documents(stored_docs(spark, scratch, found), 5, similarity.Threshold(4, 5)).collect()
    assert len({r.group for r in rows}) == len(found)
    # No set is stored, and each text is searched in a few lists however many blocks it shares.
    assert not [name for name, t in tables.items() if "elements" in t.columns]
    # Neither are the marks of its blocks, which may take more room than the text.
    assert not [name for name, t in tables.items() if "array" in t.schema.simpleString()]
    assert tables["mixed"].count() <= 10 * len(found)


@pytest.mark.parametrize("shard_bytes", [2_000_000, 1_000])
def test_repeated_passages_equal_brute_force(spark, scratch, texts, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    docs = stored_docs(spark, scratch, texts).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    length = repeats.LENGTH
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    expected = {}
    for k, b in enumerate(raw):
        covered = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                covered[i : i + length] = True
        if covered.any():
            expected[k] = [(a, z + 1) for a, z in repeats._spans(covered)]
    found = repeats.repeated_spans(docs).join(docs, "row").select("doc_id", "spans").collect()
    assert {r.doc_id: repeats.joined(r.spans) for r in found} == expected


def test_a_shard_gets_a_common_passage_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1_000)
    common = " ".join(f"common{i}" for i in range(200))
    received = spark.sparkContext.accumulator(0)
    search = repeats._search_shards

    def counted(*args):
        run = search(*args)

        def each(batches):
            def seen():
                for batch in batches:
                    received.add(sum(bytes(p) in common.encode() for p in batch["passages"]))
                    yield batch

            return run(seen())

        return each

    monkeypatch.setattr(repeats, "_search_shards", counted)
    docs = stored_docs(spark, scratch, [f"{i}{'x' * 500}{i} {common}" for i in range(300)])
    kept = repeats.without_repeats(docs, 400, repeats.Bytes).collect()
    assert len(kept) == 300 and all(common[:400] not in r.text for r in kept)
    assert 0 < received.value < 300


@pytest.mark.parametrize("shard_bytes", [2_000_000, 1_000])
def test_passages_of_over_fifty_words_are_cut(spark, scratch, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    short, fifty = (" ".join(f"{c}{i % 7}{i}" for i in range(n)) for c, n in (("a", 51), ("b", 50)))
    assert len(short) < repeats.LENGTH
    signs = "".join(chr(0x4E00 + i) for i in range(60))
    texts = [f"one {short} two", "three " + short.replace(" ", "\n ") + " four", f"x {fifty} y", f"z {fifty} v"]
    texts += [f"{signs} five", f"six {signs}", None, "same text " * 30, "same text " * 30]
    kept = repeats.without_repeats(stored_docs(spark, scratch, texts)).collect()
    assert {r.doc_id: r.text for r in kept} == {
        0: "one two", 1: "three four", 2: texts[2], 3: texts[3], 4: "five", 5: "six ", 6: None, 7: "", 8: ""
    }
    assert all(r.n_chars == len(r.text) for r in kept if r.text is not None)


@pytest.mark.parametrize("module", [repeats, similarity])
def test_rows_keep_their_numbers_when_scans_are_split_anew(spark, scratch, monkeypatch, module):
    common = " ".join(f"common{i}" for i in range(60))
    texts = [" ".join(f"w{i}x{k}" for k in range(80)) for i in range(60)]
    texts[40], texts[50] = f"{texts[40]} {common}", f"{texts[50]} {common}"
    texts[45] = texts[20] + " more"
    docs = stored_docs(spark, scratch, texts)
    setting, step = "spark.sql.files.maxPartitionBytes", module.stored

    def resplit(df, name):
        found = step(df, name)
        spark.conf.set(setting, "2k" if spark.conf.get(setting) != "2k" else "128m")
        return found

    monkeypatch.setattr(module, "stored", resplit)
    before = spark.conf.get(setting)
    try:
        if module is repeats:
            kept = {r.doc_id: r.text for r in repeats.without_repeats(docs).collect()}
            own = {40: texts[40].replace(common, ""), 50: texts[50].replace(common, ""), 20: "", 45: "more"}
            assert kept == {i: own.get(i, t) for i, t in enumerate(texts)}
        else:
            kept = {r.doc_id for r in similarity.without_near_copies(docs).collect()}
            assert kept == set(range(60)) - {45}
    finally:
        spark.conf.set(setting, before)


def test_packed_pieces_join_to_the_texts(spark, scratch, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = packing.vocabulary_path()
    odd = [*texts, "a  b \n\n c ", " lead", "é<|endoftext|> x", "tab\tand  spaces   "]
    pieces = packing.pack(stored_docs(spark, scratch, odd), path, length=64).collect()
    plain = tokenizers.Tokenizer.from_file(path)
    own, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length and zlib.crc32(p.ids) == p.ids_crc32
        own.setdefault(p.doc_id, []).extend(ids.tolist())
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert own == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(odd)}
    for k, parts in filled.items():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and (ends[-1] == 64 or k == max(filled))


def test_archives_give_back_every_page(spark, scratch):
    bodies = ["<p>a</p>", None, "", "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n", "<p>a</p>", "é"]
    pages = spark.createDataFrame([(i, f"http://h/{i} x", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    pages.write.parquet(f"{scratch}/pages")
    warc.write_captures(spark.read.parquet(f"{scratch}/pages"), f"{scratch}/warc")
    got = {int(r.metadata.fields["page-id"]): r for r in warc.transactions(warc.read_records(spark, f"{scratch}/warc")).collect()}
    assert sorted(got) == list(range(6))
    for i, body in enumerate(bodies):
        raw, answer = (body or "").encode(), got[i].response
        first = next(k for k, b in enumerate(bodies) if (b or "") == (body or ""))
        assert answer.payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert answer.record_type == ("response" if first == i else "revisit")
        assert bytes(answer.payload) == (raw if first == i else b"") and got[i].request is not None


def test_block_max_search_finds_all_items_above_the_threshold():
    rnd = random.Random(2)
    index = decontamination.Index([(i, " ".join(rnd.choices("abcdefg", k=12))) for i in range(90)])
    for _ in range(300):
        terms = sorted(rnd.sample(range(len(index.postings)), rnd.randint(1, 12)))
        threshold, sums = rnd.choice([0.05, 0.2, 0.4]), np.zeros(90)
        for t in terms:
            sums[index.postings[t].items] += index.postings[t].impacts
        found = {i for i, _ in index.search(terms, threshold)}
        assert all(abs(sums[i] - threshold) < 1e-9 for i in found ^ set(np.flatnonzero(sums >= threshold).tolist()))


def test_documents_that_repeat_an_item_are_found(spark):
    item = "Which river runs through the old town of Brenn? It is the quiet river Lauter."
    noise = " ".join(f"filler{i}" for i in range(100))
    docs = spark.createDataFrame([(0, f"{noise} {item} {noise}"), (1, noise), (2, None), (3, "")], "doc_id long, text string")
    items = spark.createDataFrame([(5, item), (6, None), (7, "one"), (8, "other words of a wholly different test item")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, items).collect()] == [(0, 5)]


def test_long_items_are_found_whole():
    made_up = lambda c, n: " ".join(f"{c}{i}" for i in range(n))
    item = f"{made_up('story', 400)}. {made_up('answer', 12)}."
    match = decontamination.Matcher(decontamination.Index([(3, item), (4, "an item of quite other words")]))
    quote = " ".join(item.split()[:64])
    for before in range(0, 64, 7):
        noise = made_up("noise", before)
        assert [m[0] for m in match(f"{quote} {made_up('gap', 900)} {noise} {item} {noise}")] == [3]
    assert match(f"{quote} {made_up('gap', 900)}") == []


def test_items_with_signs_between_words_are_found():
    item = "What is 3 + 4 = ? Add 3 + 4 - 0 = 7 * 1 , so x = 7 ."
    match = decontamination.Matcher(decontamination.Index([(3, item), (4, "an item of quite other words")]))
    assert [(m[0], m[1], m[4]) for m in match(f"- {item} -")] == [(3, pytest.approx(1.0), 1)]
    assert match("- + = *") == []


def test_licences_are_found_where_they_stand():
    find = licences.Scanner()
    assert find(None) == find("") == find("plain words only") == []
    name, first, words, alike = find("some words\nReleased under the MIT License.\nmore words")[0]
    assert (name, first, words, alike) == ("MIT notice", 2, 5, 1.0)
    edited = licences.TEMPLATES["MIT"].replace("furnished", "given").replace("Software", "Program", 1)
    assert "MIT" in [f[0] for f in find(f"intro {edited} outro")]


def test_a_licence_with_moved_words_is_found():
    text = licences.TEMPLATES["BSD-3-Clause"]
    for mark in ("1.", "2.", "3."):
        text = text.replace(f" {mark} ", " * ")
    found = {f[0]: f for f in licences.Scanner()(f"intro {text} outro {text}") if f[0] == "BSD-3-Clause"}
    assert found["BSD-3-Clause"][3] > 0.9
    words = licences.TEMPLATES["MIT"].split()
    for k in range(8, len(words), 16):
        words[k] += " inserted"
    assert [f[0] for f in licences.Scanner()(" ".join(words * 2))].count("MIT") == 2


def test_each_licence_is_told_from_its_relatives():
    find = licences.Scanner()
    for name, text in licences.TEMPLATES.items():
        assert [(f[0], f[3]) for f in find(f"intro words {text} outro words")] == [(name, 1.0)]
    assert {"GPL-2.0", "GPL-3.0", "LGPL-2.1", "AGPL-3.0", "MPL-2.0", "Apache-2.0"} <= set(licences.TEMPLATES)
    notice = "This work is licensed under the GNU General Public License, version 2."
    assert [f[0] for f in find(notice)] == ["GPL-2.0 notice"]


def test_grammar_weighs_how_an_insult_is_used():
    score = lambda t: toxicity.Grammar().score(t)[0]
    assert score("you are an idiot") > score("an idiot") > score("you are not an idiot")
    assert score("I will hurt you") > score("I will hurt nobody") == score("") == score(None)


def test_each_transducer_rewrites_its_own_pattern():
    read = lambda transducer, tags: " ".join(transducer(tags.split()))
    assert read(toxicity.THREATENED, "target threat other target") == "target threat other aimed"
    assert read(toxicity.THREATENED, "threat other other other target") == "threat other other other target"
    assert read(toxicity.TARGETED, "plain target other plain") == "plain target other aimed"
    assert read(toxicity.REPORTED, "aimed report other aimed plain") == "aimed report other reported reported"
    assert read(toxicity.DENIED, "negation other other other plain plain") == "negation other other other denied plain"


def test_composed_transducer_equals_its_parts_in_turn():
    rnd = random.Random(2)
    for _ in range(500):
        tags = rnd.choices(toxicity.TAGS, k=rnd.randrange(20))
        in_turn = tags
        for part in (toxicity.THREATENED, toxicity.TARGETED, toxicity.REPORTED, toxicity.DENIED):
            in_turn = list(part(in_turn))
        assert list(toxicity.CLAUSE(tags)) == in_turn


def test_classifiers_hold_on_unseen_rows():
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choices("aeioubcdfg", k=5))
    bad = [rnd.random() < 0.3 for _ in range(600)]
    toxic = [" ".join([word() for _ in range(30)] + ["zork" + word()] * b) for b in bad]
    grammar = toxicity.fit(toxic[:400], np.array(bad[:400]))
    right = [(grammar.score(t)[0] >= 0.7) == b for t, b in zip(toxic[400:], bad[400:])]
    assert np.mean(right) > 0.95
    junk = [" ".join([word() + "!!" * b for _ in range(30)]) for b in bad]
    rows = list(map(quality.Hasher(), junk))
    weights = quality.follow_leader(rows[:400], 1.0 - np.array(bad[:400]))
    right = [(weights[s] @ v < 0) == b for (s, v), b in zip(rows[400:], bad[400:])]
    assert np.mean(right) > 0.95


def test_fingerprints_estimate_the_similarity_of_word_bags(spark):
    rnd, pairs = random.Random(4), []
    for i in range(60):
        a = rnd.choices([f"w{k}" for k in range(60)], k=100)
        pairs.append((i, " ".join(a), " ".join(a[: rnd.randrange(101)] + rnd.choices("xyz", k=20))))
    pairs += [(98, None, ""), (99, "Same  text", "same text")]
    docs = spark.createDataFrame(pairs, "row long, a string, b string")
    prints = fingerprints.fingerprints(docs, "row", {"a": "x", "b": "y"}, 64)
    got = {r.row: r.s for r in prints.select("row", fingerprints.likeness(F.col("x"), F.col("y"), 64).alias("s")).collect()}
    bags = {i: (Counter(a.split()), Counter(b.split())) for i, a, b in pairs[:60]}
    true = {i: sum((a & b).values()) / sum((a | b).values()) for i, (a, b) in bags.items()}
    assert got[98] == got[99] == 1.0
    assert abs(np.mean([got[i] - true[i] for i in true])) < 0.03


def test_matches_do_not_depend_on_the_size_of_an_index(spark, monkeypatch):
    rnd = random.Random(8)
    texts = [" ".join(rnd.choices([f"w{k}" for k in range(40)], k=rnd.randint(1, 150))) for _ in range(60)]
    items = spark.createDataFrame([*enumerate(texts), (3, texts[3]), (99, None), (98, "")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(i, " ".join(t.split()[: rnd.randint(20, 160)]) + " more words") for i, t in enumerate(texts)], "doc_id long, text string"
    )
    found = []
    for most in (20_000, 40):
        monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", most)
        rows = decontamination.contaminated(docs, items).collect()
        found.append(sorted((r.doc_id, r.item_id, r.first_word, round(r.score, 9)) for r in rows))
    assert len(list(decontamination.item_indexes(items))) > 1
    assert found[0] == found[1] and len(found[0]) > 20


def test_archived_pages_nest_their_records(spark, scratch):
    rows = [(3, "http://a/", "same"), (1, "http://b/ c", "same"), (2, None, None), (7, "http://d/", "é\r\n\r\nWARC/1.1\r\n")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: r for r in warc.archived_pages(spark, scratch).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in got.items()} == {
        1: ("response", None, 4), 3: ("revisit", 1, 4), 2: ("response", None, 0), 7: ("response", None, 16),
    }
    for i, r in got.items():
        assert r.capture.metadata.fields["page-id"] == str(i)
        assert r.capture.request.record_id.endswith(f"request:{i}") and r.capture.response.record_id == r.capture.capture_id


def test_shards_are_even_gapless_and_keep_equal_texts(spark, scratch):
    texts = [f"text {i} " * (1 + i % 17) for i in range(900)] + ["copy"] * 40 + [None, ""]
    rows = sharding.shard(stored_docs(spark, scratch, texts), 4).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == len(texts) and len(sizes) == 4 and sizes.max() < 1.05 * sizes.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard")["slot"])
    assert (rows.groupby("text_crc32")["shard"].nunique() == 1).all()


@pytest.mark.parametrize("placed_share", [0.01, 0.3])
def test_heavy_groups_stay_whole_while_a_shard_has_room(spark, scratch, monkeypatch, placed_share):
    monkeypatch.setattr(sharding, "PLACED_SHARE", placed_share)
    # Of about 80,000 bytes, "a" takes nearly a whole shard of four and "b" more than one.
    texts = ["a" * 99] * 180 + ["b" * 99] * 300 + [f"{i:019}" for i in range(1600)]
    rows = sharding.shard(stored_docs(spark, scratch, texts), 4).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == len(texts) and len(sizes) == 4 and sizes.max() < 1.06 * sizes.mean()
    parts = rows.groupby("text_crc32")["shard"].nunique()
    assert sorted(parts)[-2:] == [1, 2]


def test_groups_are_dealt_only_where_none_fits():
    placed, left = sharding.place_groups([(1, 60), (2, 150), (3, 40), (4, 30)], 100, 3)
    shards = {g: [p[3] for p in placed if p[0] == g] for g in (1, 2, 3, 4)}
    assert {g: len(k) for g, k in shards.items()} == {1: 1, 2: 2, 3: 1, 4: 1}
    assert sum(left) == 20 and min(left) >= 0
    for g in shards:
        steps = sorted(p[1:3] for p in placed if p[0] == g)
        assert steps[0][0] == 0 and steps[-1][1] == sharding.DEAL and all(a[1] == b[0] for a, b in zip(steps, steps[1:]))


def test_an_empty_table_gives_no_rows(spark, scratch):
    docs = stored_docs(spark, scratch, ["x"]).where("doc_id < 0")
    docs.write.parquet(f"{scratch}/none")
    docs = spark.read.parquet(f"{scratch}/none")
    assert sharding.shard(docs).count() == 0
    assert packing.pack(docs, packing.vocabulary_path()).count() == 0
    assert repeats.without_repeats(docs).count() == 0
    assert similarity.without_near_copies(docs).count() == 0
    assert toxicity.score(docs, toxicity.Grammar()).count() == 0


def test_very_long_runs_have_the_vocabulary_files_ids():
    from tokenizers import Tokenizer

    encode, own = packing.encoder(packing.vocabulary_path()), Tokenizer.from_file(packing.vocabulary_path())
    for text in ("a" + " " * 5_000_000 + "b", "\n" * 5_000_000, "ab" * 2_500_000, "x y" + " \n\t" * 400_000 + " z"):
        assert encode(text).tolist() == own.encode(text, add_special_tokens=False).ids


def test_only_the_sample_reaches_the_training_task(spark):
    docs = spark.range(1000, numPartitions=8).selectExpr("id as doc_id", "cast(id as string) as text")
    labels = spark.range(1000).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic")
    sample = common.in_one_task(common.labelled_sample(docs, labels, "toxic", F.lit(True), 50))
    assert "Coalesce 1" not in sample._jdf.queryExecution().executedPlan().toString()
    first = [tuple(r) for r in sample.collect()]
    assert len(first) == 50 and first == [tuple(r) for r in sample.collect()]
