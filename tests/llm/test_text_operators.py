"""Corpus operators against plain computations, on small rows made up for the tests.

Every table has nulls, empty texts, repeated rows, one long text and a column with a clashing name.
"""

import base64
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import known_languages
from eyeledger.llm.archives import CHUNK, base32, read_archives, write_archives
from eyeledger.llm.components import components
from eyeledger.llm.elias_fano import EliasFano, encode
from eyeledger.llm.fingerprints import SAMPLES, compare_with_edits, count_similar, fingerprints, similar_pairs
from eyeledger.llm.language import fit, identify
from eyeledger.llm.mixing import mix, mixed_documents
from eyeledger.llm.near_duplicates import group_near_duplicates
from eyeledger.llm.packing import assign, pack
from eyeledger.llm.quality import PIECE, add_text_rules, judge, ngrams
from eyeledger.llm.sharding import shard_rows
from eyeledger.llm.token_counts import count_tokens
from eyeledger.llm.token_files import TokenReader, read_token_files, write_token_files
from eyeledger.session import run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)] + ["the", "Of", "ÉTÉ", "don't", "end.", "a,b", "日本", "▁x"]
    texts = [" ".join(draw.choice(words, draw.integers(1, 200))) for _ in range(60)]
    texts += [None, "", " ", "\n\n a \t b\n", "one", "<|endoftext|> x  y <s>", "same line\nsame line\n \nsame line", " ".join(draw.choice(words, 30_000))]
    texts += [texts[0], texts[0] + " tail", texts[1].upper()]
    found = [(3 * i - 50, t, (None, "a", "b", "c")[i % 4], "x") for i, t in enumerate(texts)]
    return found + found[:1]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_places_every_id_once_without_waste(table, empty, rows):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    pieces = pack(table, tokenizer("byte_bpe_50k.json"), pool=40).collect()
    texts, found, sequences = dict((r[0], r[1] or "") for r in rows), defaultdict(dict), defaultdict(list)
    for p in pieces:
        found[p["doc_id"]][p["start"]] = p["ids"]
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc, text in texts.items():
        ids = np.array([*model.encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(found[doc][s] for s in sorted(found[doc])) == ids
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 1024
    assert sum(p["length"] for p in pieces) > 1024 * (len(sequences) - 5)
    assert pack(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_packing_balances_cost():
    lengths = [400] * 8 + [100] * 8
    costs = Counter()
    for _, _, size, sequence, _ in assign(lengths, 1024, 1.0):
        costs[sequence] += size + size * size
    assert max(costs.values()) <= 2 * min(costs.values())


def test_token_counts_equal_the_library(table, empty, rows):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    got = Counter(map(tuple, count_tokens(table, model=tokenizer("piece_bpe_32k.model"), table_size=50).collect()))
    want = [(d, len((t or "").encode()), n := len(model.encode(t or "")), n > 4096) for d, t, *_ in rows]
    assert got == Counter(want)
    assert count_tokens(empty, tokenizer("piece_bpe_32k.model")).count() == 0


def test_elias_fano_round_trip():
    draw = np.random.default_rng(1)
    for values in ([], [7], [-5, -5, 0], np.sort(draw.integers(-(1 << 62), 1 << 62, 2000)), np.cumsum(draw.integers(0, 9, 3000))):
        code = EliasFano(encode(np.array(values, np.int64)))
        assert code.values().tolist() == list(values) == [code[i] for i in range(len(code))]


def test_token_files_round_trip(spark, table, empty, rows):
    from tokenizers import Tokenizer

    name = tokenizer("word_bpe_49k.json")
    files = write_token_files(table, name, run_folder(spark, "test-tokens"))
    model, at, want = Tokenizer.from_file(name), 0, []
    for doc, text in sorted(((r[0], r[1] or "") for r in rows), key=lambda r: r[0]):
        ids = [*model.encode(text, add_special_tokens=False).ids, 1]
        want.append((doc, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, read_token_files(spark, files).collect())) == want
    first = files.orderBy("range").first()
    assert zlib.crc32(TokenReader(first["path"]).document(0).astype("<u4").tobytes()) == want[0][3]
    assert read_token_files(spark, write_token_files(empty, name, run_folder(spark, "test-tokens"))).count() == 0


def test_archives_round_trip(spark):
    long = "é" * CHUNK + "end"
    pages = [(1, "http://a/ b", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "c", None), (4, "d", ""), (5, "e", long), (6, "f", long), (7, "g", "WARC/1.1\r\n\r\n"), (7, "g", "WARC/1.1\r\n\r\n"), (None, "h", "only")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    chunks = read_archives(spark, write_archives(table, run_folder(spark, "test-archives"))).collect()
    import hashlib

    def digest(text):
        return base32(hashlib.sha1(text.encode()).digest())

    kinds = {1: None, 2: "1", 3: None, 4: "3", 5: None, 6: "5", 7: None, None: None}
    want = Counter((str(i), "revisit" if kinds[i] else "response", kinds[i], len((h or "").encode()), digest(h or "")) for i, _, h in pages)
    assert Counter((r["page_id"], r["record_type"], r["refers_to"], r["bytes_so_far"], r["digest_so_far"]) for r in chunks if r["is_last"]) == want
    assert b"".join(r["data"] for r in chunks if r["page_id"] == "5").decode() == long
    assert read_archives(spark, write_archives(table.limit(0), run_folder(spark, "test-archives"))).count() == 0


def test_shards_keep_rows_and_only_the_new_one_takes(table, empty, rows):
    got = shard_rows(table, "doc_id", [1.0, 2.0, 1.0], 1.0).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(r[0] for r in rows)
    assert all(r["grown_shard"] in (r["shard"], 3) for r in got)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_rows(empty, "doc_id", [1.0]).count() == 0


def test_shards_follow_their_weights(spark):
    shares = {r["shard"]: r["count"] / 20_000 for r in shard_rows(spark.range(20_000), "id", [1.0, 3.0]).groupBy("shard").count().collect()}
    assert abs(shares[1] - 0.75) < 0.02


def test_mixture_meets_each_budget(table, empty, rows):
    got = mix(table).collect()
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    # Plain rounds: share by weight, stop at three times the size, share the excess again.
    weight, target, open_, left = {s: 1 + i % 3 for i, s in enumerate(order)}, {}, set(order), sum(sizes.values())
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > 3 * sizes[s]}
        if not full:
            target |= {s: unit * weight[s] for s in open_}
            break
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_ -= full
    taken = Counter()
    for r in got:
        taken[r["source"]] += r["taken"]
        assert r["size"] == len(WORD.findall(r["text"] or "")) and 0 <= r["taken"] <= 3 * r["size"]
        assert r["source_size"] == sizes[r["source"]] and abs(r["target"] - target[r["source"]]) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in order)
    mixed = mixed_documents(table)
    assert mixed.columns == table.columns and sum(len(WORD.findall(r["text"])) for r in mixed.collect()) == sum(taken.values())
    assert mix(empty).count() == 0


def test_text_rules_equal_a_plain_count(table, rows):
    def plain(text):
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        again = {i + n for i, w in enumerate(windows) if w in often for n in range(3)}
        symbols = sum(c in "#*$%&|<>" for c in text)
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), len(words) < 50 or 2 * len(again) > len(words)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter(map(tuple, add_text_rules(table).select(names).collect())) == Counter((r[0], *plain(r[1] or "")) for r in rows)


def test_quality_keeps_texts_like_trusted_ones(spark, empty):
    draw = np.random.default_rng(2)
    words = ["alder", "birch", "cedar", "maple", "willow", "hazel", "rowan", "aspen", "linden", "elm"] + [f"tree{c}" for c in "abcdefghijklmnop"]
    texts = [" ".join(w + ("$$$" if i % 5 == 0 else "") for w in draw.choice(words, 120)) for i in range(100)] + [None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(50) if i % 5], "doc_id long")
    assert {r["doc_id"] for r in judge(table, trusted).where("kept").collect()} == {i for i in range(100) if i % 5}
    assert judge(empty, trusted).count() == 0


def test_quality_reads_whole_words(spark):
    draw = np.random.default_rng(6)
    words = ["alder", "birch", "cedar", "maple", "willow", "hazel", "rowan", "aspen", "linden"] + [f"tree{c}" for c in "abcdefghijklmnop"]
    # Junk made up for the test: symbols before or inside each word, never at its end.
    spoilt = [lambda w: w, lambda w: "$$$" + w, lambda w: w[:2] + "###" + w[2:], lambda w: w, lambda w: w]
    texts = [" ".join(spoilt[i % 5](w) for w in draw.choice(words, 120)) for i in range(200)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    good = {i for i in range(200) if i % 5 not in (1, 2)}
    trusted = spark.createDataFrame([(i,) for i in good if i < 100], "doc_id long")
    assert {r["doc_id"] for r in judge(table, trusted).where("kept").collect()} == good


def test_ngrams_of_pieces_are_those_of_whole_texts(spark):
    texts = [None, "", *["aé\n日𝄞 b"[i % 7 :] + "xyz0123456789" * 4 for i in range(7)], "abcdefg hij" * 9]
    texts += [("q w\të😀" * 20)[:n] for n in range(1, 3 * PIECE + 3)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = Counter(map(tuple, ngrams(table, doc_id=F.col("doc_id")).collect()))
    assert got == Counter((d, t[i : i + 3]) for d, t in enumerate(texts) if t for i in range(len(t) - 2))


def test_near_duplicates_equal_all_pairs(table, empty, rows):
    texts = dict((r[0], r[1] or "") for r in rows)

    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()

    sets, group = {d: shingles(t) for d, t in texts.items()}, {d: d for d in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {tuple(r) for r in group_near_duplicates(table, words=2).collect()}
    assert got == {(d, len(sets[d]), group[d], group[d] == d) for d in texts}
    assert group_near_duplicates(empty).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_language_of_held_out_texts(spark):
    draw = np.random.default_rng(3)
    sounds = {"aa": ["ba", "na", "ko"], "bb": ["str", "ick", "elt"]}
    rows = [(i, " ".join("".join(draw.choice(sounds[lang], 3)) for _ in range(20)), lang) for i in range(60) for lang in sounds]
    model = fit(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"))
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 !?", None)]
    got = identify(spark.createDataFrame(rows[60:] + odd, "doc_id long, text string, lang string"), model).collect()
    assert all(r["lang_pred"] == ("und" if r["doc_id"] >= 900 else r["lang"]) and 0 <= r["score"] <= 1 for r in got)


def test_language_sample_takes_each_text_once(spark):
    rows = [(f"{w} {i} {w}", w[:1]) for i in range(30) for w in ("alpha", "beta")]
    once = fit(spark.createDataFrame(rows, "text string, lang string"), per_language=20)
    copied = fit(spark.createDataFrame(rows * 7, "text string, lang string"), per_language=20)
    assert once.languages == copied.languages and np.array_equal(once.weights, copied.weights)


def test_language_stage_keeps_learned_languages_only(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = docs.where("doc_id % 3 = 0 AND n_chars >= 100").withColumn("lang", F.lit(None).cast("string"))
    draw = np.random.default_rng(7)
    # Foreign and random texts made up for the test.
    foreign = [
        "Новый магазин открылся в центре города и работает каждый день",
        "新店已经在市中心开业，每天营业，欢迎光临",
        "Το νέο κατάστημα άνοιξε στο κέντρο της πόλης",
        "Nowy salon został otwarty w centrum miasta i jest czynny codziennie od rana do wieczora",
        base64.b64encode(draw.bytes(600)).decode(),
        " ".join("".join(draw.choice(list("qwertyuiopasdfghjklzxcvbnm"), 6)) for _ in range(80)),
    ]
    odd = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(foreign)], "doc_id long, text string")
    table = docs.where("doc_id % 3 > 0").unionByName(held_out).unionByName(odd, allowMissingColumns=True)
    kept = known_languages(spark, table, sf001)
    assert kept.where("doc_id < 0").count() == 0
    assert kept.where("doc_id % 3 = 0").count() >= 0.99 * held_out.count()


def test_fingerprints_follow_edits(table, empty, rows):
    draw = np.random.default_rng(4)
    text = "".join(draw.choice(list("abcdefgh "), 4000))
    near, far, same = text[:2000] + "x" + text[2000:], "".join(draw.choice(list("abcdefgh "), 4000)), text
    prints = fingerprints([text, near, far, same, ""])
    alike = [(prints[0] == p).mean() for p in prints]
    assert alike[3] == 1 and alike[1] > 0.7 > 0.4 > alike[2] and not prints[4].any()
    got = compare_with_edits(table)
    assert got.count() == len(rows) and got.where(F.length("fingerprint") == 2 * SAMPLES).count() == len(rows)
    texts = sorted({r[0]: r[1] or "" for r in rows}.items())
    edited = {}
    for (doc, own), (_, later) in zip(texts, texts[1:] + texts[:1]):
        edited[doc] = own[: len(own) - len(own) // 2] + later[: len(own) // 2]
    import hashlib

    wanted = {d: hashlib.sha256(t.encode()).hexdigest() for d, t in edited.items() if d != rows[0][0]}
    assert {r["doc_id"]: r["edited_sha256"] for r in got.collect() if r["doc_id"] in wanted} == wanted
    assert compare_with_edits(empty).count() == 0


def test_similar_fingerprints_are_counted_against_all_rows(spark, empty):
    draw = np.random.default_rng(3)
    texts = []
    for _ in range(60):
        text = "".join(draw.choice(list("abcdefghij klmnop"), 400))
        for changes in (0, 0, 2, 5, 9, 14):
            letters = list(text)
            for at in draw.integers(0, len(text), changes):
                letters[at] = "z"
            texts.append("".join(letters))
    texts += ["", "", "a", "b"]
    prints = fingerprints(texts)
    table = spark.createDataFrame([(i, p.tobytes().hex()) for i, p in enumerate(prints)] + [(None, None), (2, None)], "doc_id long, fingerprint string")
    found = count_similar(table, "doc_id % 2 = 0", run_folder(spark, "test-prints")).collect()
    assert len(found) == len(texts) + 2
    counted = {r["doc_id"]: r["n_similar"] for r in found if r["fingerprint"]}
    exact = [int(((prints == p).mean(axis=1) >= 0.8).sum()) - 1 for p in prints]
    assert all(counted[i] is None for i in range(1, len(texts), 2))
    asked = range(0, len(texts), 2)
    assert all(counted[i] <= exact[i] for i in asked)
    assert sum(counted[i] for i in asked) >= 0.9 * sum(exact[i] for i in asked) > 100
    assert counted[360] == 1
    assert count_similar(compare_with_edits(empty), "doc_id = 1", run_folder(spark, "test-prints")).count() == 0


def test_like_fingerprints_meet_once(spark):
    draw = np.random.default_rng(9)
    base = draw.integers(1, 200, SAMPLES)
    near = [base.copy() for _ in range(60)]
    for n, print_ in enumerate(near):
        print_[draw.choice(SAMPLES, n // 2, replace=False)] = 200 + n % 50
    rows = [(i, bytes(p.astype(np.uint8).tolist()), 1, i % 3 == 0) for i, p in enumerate(near) if i != 1]
    pairs = similar_pairs(spark.createDataFrame(rows, "key long, print binary, n long, asked boolean"), 0.8, 12, 7).collect()
    found = [(bytes(r["own"]), bytes(r["print"])) for r in pairs]
    alike = {(a, b) for _, a, _, asked in rows if asked for _, b, _, _ in rows if sum(x == y for x, y in zip(a, b)) >= 0.8 * SAMPLES}
    assert len(found) == len(set(found)) and set(found) <= alike and len(found) >= 0.9 * len(alike) > 100
