"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stockplan.llm import decontamination, huffman, language, mixing, neighbours, pages, passages, sentences, sharding, simhash, tokens
from stockplan.llm.components import connected_components
from stockplan.workspace import shared_dir

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, target long"


@pytest.fixture(scope="module", autouse=True)
def shared(spark):
    return shared_dir(spark)


def prose(seed: int, n: int, stem: str = "") -> str:
    """Made-up words in made-up sentences."""
    rng = random.Random(seed)
    words = [stem + "".join(rng.choices("abdegiklmnorstu", k=rng.randint(3, 7))) for _ in range(n)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words))


def documents(spark, texts):
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3], 0, 7, 9) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n", "...", "word", prose(1, 300), prose(1, 300), "x " * 30_000]


@pytest.mark.parametrize("n", [1, 2, 3, 17, 100, 1009])
def test_permutation_is_one_to_one(spark, n):
    places = [r[0] for r in spark.range(n).select(sharding.permuted(F.col("id"), n, seed=5)).collect()]
    assert sorted(places) == list(range(n))


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = documents(spark, ODD * 20).withColumn("slot", F.lit("old"))
    first, second = (
        {r["doc_id"]: (r["shard"], r["slot"]) for r in sharding.assign_shards(x, "doc_id", 7).collect()} for x in (rows, rows.repartition(5))
    )
    assert first == second
    slots = defaultdict(list)
    for shard, slot in first.values():
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(rows.limit(0), "doc_id", 7).count() == 0


def plain_targets(sizes):
    """Shares by weight; what is above a source's limit goes to the others by weight, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target, free, left = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}, set(order), sum(sizes.values())
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s for s in free if share[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in above} or share
        left -= sum(3 * sizes[s] for s in above)
        free = free - above if above else set()
    return target


def test_what_is_taken_comes_from_awarded_blocks(spark):
    rows = [(i, "abc"[i % 3] if i % 5 else "a", 100 + i % 7, "old") for i in range(400)]
    table = spark.createDataFrame(rows, "id long, source string, size long, _words string")
    mixed = mixing.mix_sources(table, "source", "size", "id", blocks=40).collect()
    targets = {r["source"]: r["_target"] for r in mixed}
    seats, taken = Counter(dict.fromkeys(targets, 1)), Counter()
    while sum(seats.values()) < 40:
        seats[max(targets, key=lambda s: targets[s] / (2 * seats[s] + 1))] += 1
    for r in mixed:
        taken[r["source"]] += r["_taken"]
    block = sum(r["size"] for r in mixed) / 40
    assert {s: taken[s] / block for s in taken} == pytest.approx(dict(seats), abs=0.01)
    assert {r["_words"] for r in mixed} == {"old"}


def test_mix_meets_targets_within_repeats(spark):
    rng = random.Random(3)
    sizes = [(i, rng.choice(["a", "a", "a", "b", "c", "tiny", None]), rng.choice([0, 1, 50, 900])) for i in range(600)]
    mixed = mixing.mix_sources(spark.createDataFrame(sizes, "id long, source string, size long"), "source", "size", "id").collect()
    total, taken, target = Counter(), Counter(), {}
    for r in mixed:
        assert 0 <= r["_taken"] <= 3 * r["size"]
        total[r["source"]] += r["size"]
        taken[r["source"]] += r["_taken"]
        target[r["source"]] = r["_target"]
    assert all(abs(taken[s] - target[s]) <= sum(total.values()) / mixing.BLOCKS + 1 for s in total)
    assert sum(target.values()) == pytest.approx(sum(total.values()))
    assert target == pytest.approx(plain_targets(total))
    assert all(target[s] <= 3 * total[s] for s in total)


def test_repeats_of_a_small_source_reach_every_shard(spark):
    sizes = [(i, "small" if i < 400 else "large", 10 if i < 400 else 1000) for i in range(800)]
    mixed = mixing.mix_sources(spark.createDataFrame(sizes, "id long, source string, size long"), "source", "size", "id").collect()
    assert all(len(r["_shards"]) == -(-r["_taken"] // r["size"]) for r in mixed)
    small = [r["_shards"] for r in mixed if r["source"] == "small"]
    assert all(len(s) == 3 and s[0] < s[1] < s[2] for s in small)
    found = Counter(shard for s in small for shard in s)
    assert set(found) == set(range(mixing.SHARDS)) and max(found.values()) <= 2 * min(found.values())


def test_awards_follow_highest_quotients(spark):
    targets = {"a": 53.0, "b": 24.0, "c": 23.0}
    rows = [(s, 100, t) for s, t in targets.items()]
    won = Counter(r["source"] for r in mixing.award_blocks(spark.createDataFrame(rows, "source string, source_size long, target double"), 10, 2).collect())
    seats = Counter()
    for _ in range(10):
        seats[max(targets, key=lambda s: targets[s] / (2 * seats[s] + 1))] += 1
    assert won == seats


def test_language_of_unseen_texts(spark):
    texts = [prose(i, 40, "sch" if i % 3 == 1 else "th") for i in range(150)]
    docs = documents(spark, texts)
    model = language.train(docs.where("doc_id < 90"), "text", "lang", "doc_id")
    got = docs.where("doc_id >= 90 and lang is not null").select("lang", language.language_of(spark, "text", model)["lang"]).collect()
    assert sum(a == b for a, b in got) >= 0.95 * len(got)
    langs, scores = language.classify(["", "!!! 12", "sch"], model)
    assert langs[:2] == ["und", "und"] and langs[2] != "und" and all(0 <= s <= 1 for s in scores)
    assert language.train(docs.limit(0), "text", "lang", "doc_id").languages == []


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_bits():
    for text in [None, "", "A b", "A b C d \x0b e É", prose(4, 90)]:
        assert simhash.simhash(text) & (1 << 64) - 1 == plain_simhash(text)


def test_near_fingerprints_find_all_within_two_bits(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(63) for _ in range(40)}
    for v in list(values):
        for _ in range(4):
            v ^= 1 << rng.randrange(63)
            values.add(v)
    expected = {v: v for v in values}
    for _ in values:
        for a in values:
            expected[a] = min(expected[b] for b in values if (a ^ b).bit_count() <= 2)
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = dict(connected_components(links).collect())
    assert {v: found.get(v, v) for v in values} == expected


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert {found[i] for i in range(100, 161)} == {100} and {found[i] for i in range(200, 260)} == {7}


def test_benchmark_items_are_found_whole_or_lightly_changed(spark):
    items = [(i, prose(100 + i, 20 + i)) for i in range(30)] + [(99, None), (98, "")]
    changed = items[4][1].upper().replace(" ", "  ", 3).split(" ")
    changed[5] = "other"
    texts = [prose(1, 500), prose(2, 90) + " " + items[3][1] + " " + prose(3, 90), " ".join(changed), *ODD]
    index = next(decontamination.indexes(decontamination.benchmark_items(spark.createDataFrame(items, "item_id long, text string"))))
    found = [[leak["item_id"] for leak in leaks] for leaks in decontamination.find_items(texts, index)]
    assert found == [[], [3], [4]] + [[]] * len(ODD)


def test_item_weights_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    rows = [(i, prose(i, 12) + " the same", "or not" * (i % 2)) for i in range(20)] + [(20, None, "")]
    items, found = spark.createDataFrame(rows, "item_id long, question string, answer string"), []
    for most in (decontamination.INDEX_WORDS, 60):
        monkeypatch.setattr(decontamination, "INDEX_WORDS", most)
        made = list(decontamination.indexes(items))
        names = [list(index.terms) for index in made]
        found.append({(item[0], n[t]): g for index, n in zip(made, names) for item, gain in zip(index.items, index.gains) for t, g in gain.items()})
    assert len(made) > 1 and found[1] == pytest.approx(found[0])


def test_repeated_passages_equal_brute_force(spark):
    shared_text = prose(50, 70)
    texts = [prose(i, 120) + " " + shared_text * (i % 2) + " " + prose(900 + i, 60) for i in range(8)] + ODD[:5] + [prose(77, 60) + " " + prose(77, 60)]
    words = [(t or "").split() for t in texts]
    places = defaultdict(list)
    for i, w in enumerate(words):
        for at in range(len(w) - passages.LEAST_WORDS + 1):
            places[tuple(w[at : at + passages.LEAST_WORDS])].append((i, at))
    expected = {(i, at + k) for found in places.values() if len(found) > 1 for i, at in found for k in range(passages.LEAST_WORDS)}
    found = passages.repeated_passages(documents(spark, texts), "doc_id", "text").collect()
    assert {(r["doc_id"], k) for r in found for k in range(r["first_word"], r["last_word"] + 1)} == expected


def test_passages_among_many_edited_copies_are_kept_once(spark):
    rng, base, texts = random.Random(4), prose(60, 300).split(), []
    for i in range(80):  # made-up edits leave runs of 30 to 75 words
        copy, at = list(base), rng.randrange(60)
        while at < len(copy):
            copy[at] = f"edit{i}x{at}"
            at += rng.randrange(31, 77)
        texts.append(" ".join(copy))
    places = defaultdict(list)
    for i, t in enumerate(texts):
        w = t.split()
        for at in range(len(w) - passages.LEAST_WORDS + 1):
            places[tuple(w[at : at + passages.LEAST_WORDS])].append((i, at))
    repeated = [p for p in places.values() if len(p) > 1]
    found = passages.repeated_passages(documents(spark, texts), "doc_id", "text").collect()
    covered = {(r["doc_id"], k) for r in found for k in range(r["first_word"], r["last_word"] + 1)}
    assert covered == {(i, at + k) for p in repeated for i, at in p for k in range(passages.LEAST_WORDS)}
    starts = {
        (r["doc_id"], r["first_word"] + k, r["first_key"], r["first_at"] + k, r["kept"])
        for r in found for k in range(r["last_word"] - r["first_word"] - passages.LEAST_WORDS + 2)
    }
    assert starts >= {(*place, *min(p), place == min(p)) for p in repeated for place in p}


def split_sentences(text):
    """Sentences with the white space after them, by a plain loop."""
    out, now = [], ""
    for i, char in enumerate(text or ""):
        if now.strip() and not char.isspace() and text[i - 1].isspace():
            last = now.rstrip()
            if last[-1] in ".!?" or "\n" in now[len(last):]:
                out, now = [*out, now], ""
        now += char
    return [*out, now] if now.strip() else out


def test_every_later_run_of_sentences_goes(spark):
    rng = random.Random(5)
    parts = [f"{'Abc'[i % 3]}{i}{end}" for i, end in enumerate(["\n", ". ", "!\n\n", "? ", ".\t", " x.y. ", "\n  "] * 2)]
    texts = [rng.choice(["", " ", "\n"]) + "".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(120)]
    passage = "This notice stands below every page. So it is.\n\n- All rights\n- to it. "
    texts += [None, "", " \n", passage, f"Before it.\n\n{passage}After it.", passage]
    found = {r["doc_id"]: tuple(r)[1:] for r in sentences.without_repeats(documents(spark, texts), "doc_id", "text").collect()}
    split, first, covered, keepers = [split_sentences(t) for t in texts], {}, defaultdict(set), defaultdict(set)
    for i, s in enumerate(split):
        for at in range(len(s) - sentences.RUN + 1):
            run = tuple(x.strip() for x in s[at : at + sentences.RUN])
            if first.setdefault(run, i) != i or run in [tuple(x.strip() for x in s[k : k + sentences.RUN]) for k in range(at)]:
                covered[i].update(range(at, at + sentences.RUN))
                keepers[i].add(first[run])
    assert found == {i: ("".join(x for k, x in enumerate(split[i]) if k not in c), len(c), sorted(keepers[i])) for i, c in covered.items()}
    assert found[124][0] == "Before it.\n\nAfter it." and sentences.without_repeats(documents(spark, texts).limit(0), "doc_id", "text").count() == 0


def test_one_or_two_long_sentences_go_too(spark):
    long, short = "A made-up sentence of more than a hundred characters is never the same in two texts by chance, so it was copied. ", "Quite so. "
    pair = "This made-up sentence alone is rather too short to count. " + "Together with a second one it is long enough. "
    texts = [f"First. {long}{short}Then. {pair}", f"Other. {long}New.", f"More. {long}{short}End.", f"Start. {pair}Stop.", f"Here. {short}There."]
    found = {r["doc_id"]: (r["text"], r["removed"]) for r in sentences.without_repeats(documents(spark, texts), "doc_id", "text").collect()}
    assert found == {1: ("Other. New.", 1), 2: ("More. End.", 2), 3: ("Start. Stop.", 2)}


def test_huffman_round_trip():
    rng = np.random.default_rng(1)
    for ids in (np.array([5]), np.zeros(300, int), rng.zipf(1.3, 40_000) % 60_000, np.repeat(np.arange(40), 2 ** np.minimum(np.arange(40), 16))):
        code = huffman.build_code(huffman.code_lengths(np.bincount(ids)))
        bits, at = huffman.encode(ids, code)
        counts = np.full(len(at), huffman.STRIDE)
        counts[-1] = len(ids) - huffman.STRIDE * (len(at) - 1)
        assert (huffman.decode(bits, at, counts, code) == ids).all()
        assert code.lengths.max() <= huffman.MOST_LENGTH


def test_stored_tokens_are_the_tokenizers(spark):
    texts = [*ODD, "It's a.'s b", "<|endoftext|>. x", "İstanbul. ΟΔΟΣ, éa", "a_b,c １２3 foo—. bar"]
    rows = tokens.store_tokens(documents(spark, texts).repartition(3), TOKENIZER).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for i, (text, row) in enumerate(zip(texts, rows, strict=True)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, tokens.END_ID], "<u4")
        assert tuple(row) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert tokens.store_tokens(documents(spark, texts).limit(0), TOKENIZER).count() == 0


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    vectors = [(c + rng.normal(size=16) * 0.12).tolist() for c in centres for _ in range(6)] + [centres[0].tolist()] * 3
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15]]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in neighbours.near_duplicate_vectors(rows, "vec_id", "embedding").collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = (unit @ unit.T >= neighbours.COSINE).sum(axis=1) - 1
    assert all(found[i] <= n for i, n in enumerate(exact))
    assert sum(found.values()) >= 0.9 * exact.sum() > 0
    assert all(found[len(vectors) + i] == 0 for i in range(len(odd)))


@pytest.mark.parametrize(("n", "members", "cosine"), [(10_000, 3_333, 0.95), (10_000, 3_333, 0.85), (300, 300, 0.99)])
def test_near_vectors_of_a_large_group_are_found(spark, n, members, cosine):
    rng = np.random.default_rng(3)
    unit = rng.normal(size=(n + 1, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    centre, unit = unit[-1], unit[:-1]
    unit[:members] = cosine**0.5 * centre + (1 - cosine) ** 0.5 * unit[:members]
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    rows = spark.createDataFrame(list(enumerate(unit.tolist())), "vec_id long, embedding array<double>")
    found = neighbours.near_duplicate_vectors(rows, "vec_id", "embedding").agg(F.sum("n_links")).first()[0]
    exact = sum(int((part @ unit.T >= neighbours.COSINE).sum()) for part in np.array_split(unit, 10)) - n
    assert 0.9 * exact <= found <= exact


def test_near_pairs_are_found_among_many_vectors(spark):
    n, twins = 100_000, 5_000
    rng = np.random.default_rng(5)
    unit = rng.normal(size=(n, 64)).astype(np.float32)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    unit[:twins] = unit[-twins:] + 0.45 * unit[:twins]  # cosines around 0.91; others stay far below
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    exact = int(((unit[:twins].astype(float) * unit[-twins:]).sum(axis=1) >= neighbours.COSINE).sum())
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(n), "embedding": pa.FixedSizeListArray.from_arrays(unit.ravel(), 64).cast(pa.list_(pa.float32()))}))
    found = neighbours.near_duplicate_vectors(rows, "vec_id", "embedding").agg(F.sum("n_links")).first()[0]
    assert 0.9 * 2 * exact <= found <= 2 * exact and exact > twins / 2


def test_a_tile_is_compared_with_itself_and_others_in_parts(monkeypatch):
    monkeypatch.setattr(neighbours, "PART", 4)
    a, b = pa.table({"id": range(10)}), pa.table({"id": range(20, 25)})
    pairs = lambda x, y: sorted((i, j) for p, q in neighbours.parts_of(x, y) for i in p["id"].to_pylist() for j in q["id"].to_pylist() if p is not q or i < j)
    assert pairs(a, a) == [(i, j) for i in range(10) for j in range(i + 1, 10)]
    assert pairs(a, b) == [(i, j) for i in range(10) for j in range(20, 25)]


# Made-up pages.
STORY = "A long enough paragraph of text that tells a story in plain words, and goes on for a while."
PAGES = [
    ("<nav><a>Home</a></nav><article><h1>Title</h1><p>One &amp; <b>t</b>wo.<p>x<aside>ad</aside></article><footer>f</footer>", "Title One & two. x"),
    ("<div class='menu'><a href=1>Home</a></div><div><p>A long enough paragraph of text that tells a story in plain words.</p><p>So.</p></div>"
     "<div id=comments><p>I liked this story very much, thanks for writing it down.</p></div>", "A long enough paragraph of text that tells a story in plain words. So."),
    *((f"<{tag}><div class=menu><a href=1>Home</a></div><p>{STORY}</p><p>{STORY}</p><div class=sidebar><p>Short note on the side.</p></div></{tag.split()[0]}>",
       f"{STORY} {STORY}") for tag in ("form id=aspnetForm", "div class='layout sidebar-right'", "div class=menu-open")),
    (f"<div class=menu-open><article><p>{STORY}</p></article></div><aside><p>{STORY}</p><p>{STORY}</p></aside>", STORY),
    (f"<article><p>{STORY}</p></article><div class=related><article><p>Another story in a few words.</p></article></div>", STORY),
    (f"<div><p>{STORY}</p></div><div id=comments><p>{STORY}</p><p>{STORY}</p></div>", STORY),
    ("<script>var a = '<p>';</script><style>p{}</style>", ""), ("", ""), (None, ""),
]


@pytest.mark.parametrize(("html", "text"), PAGES)
def test_main_text(html, text):
    assert pages.main_text(html, pages.learn()) == text


def test_letterless_texts_go_whether_or_not_languages_are_named(spark):
    docs = documents(spark, [*ODD, "12 34", "\u00e9"])
    kept = [
        sorted(r["doc_id"] for r in corpus_pipeline.keep_identified(spark, d, "").collect())
        for d in (docs, docs.withColumn("lang", F.lit(None).cast("string")))
    ]
    assert kept == [[4, 5, 6, 7, 9]] * 2


def test_documents_that_no_language_claims_go(spark, monkeypatch):
    texts = [" ".join([stem + str(i % 7)] * 30) for i in range(60) for stem in (("the", "die", "les")[i % 3],)] + ["the1 die1 les1", "the2 the3 the4"]
    rows = [(i, t, ("en", "de", "fr")[i % 3] if i < 60 else None, "a", 0, 7, 9) for i, t in enumerate(texts)]
    model = language.train(spark.createDataFrame(rows, DOCS), "text", "lang", "doc_id")
    scores = language.classify(texts[-2:], model)[1]
    monkeypatch.setattr(corpus_pipeline, "LEAST_SCORE", (scores[0] + scores[1]) / 2)
    kept = {r["doc_id"] for r in corpus_pipeline.keep_identified(spark, spark.createDataFrame(rows, DOCS), "").collect()}
    assert scores[0] < scores[1] and kept >= set(range(60)) | {61} and 60 not in kept


def test_copies_of_a_row_are_reduced_to_one(spark):
    docs = documents(spark, [prose(1, 50), prose(2, 50)])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs.union(docs).union(docs), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1]


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    item = prose(500, 40)
    texts = [*ODD, prose(6, 200), prose(7, 100) + " " + item, prose(8, 150)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = documents(spark, texts), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path)).checkpoint()
        assert out.columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        kept.append(sorted({r["doc_id"] for r in out.collect()}))
        docs = out
    assert kept[:3] == [[4, 5, 6, 7, 8, 9, 10], [4, 5, 7, 8, 9, 10], [4, 5, 7, 8, 10]]
