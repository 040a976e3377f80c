"""Corpus operators against brute force, exact round trips and odd rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotflow.llm import (bpe, chat_windows, groups, language_id, minhash, packing, quality_rules, queries, resharding, simple8b,
                           site_style, vantage_trees)
from depotflow.llm.shingles import shingle_set
from depotflow.llm.tokens import default_vocabulary

WORDS = "the river bends slowly past old mills where quiet herons wait for silver fish under low bridges".split()
# Made up for the test: columns that carry the names of what the operators compute.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, size string, class string, kept int"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", "."]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Texts that are null, empty, blank, very long, repeated, or hold control strings."""
    texts = [None, "", " \n\t ", "one", "Ein Wort. <|endoftext|> it's 12 é\x1cΣΑΣ", prose(1, 30_000), "aaaa aaaaaaa"]
    texts += [prose(i, 80) for i in range(20)] + [prose(3, 80)] * 5 + [prose(4, 80) + " more"]
    rows = [(i, t, "en", "s", 0, 1, "x", "y", 2) for i, t in enumerate(texts)]
    rows += [rows[10], (None, prose(99, 60), None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_vocabulary())


def ids_of(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4")


def in_order(rows):
    return sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))


def test_token_files_give_back_all_ids_in_order(spark, docs, empty, tokenizer, scratch):
    simple8b.write_token_ids(docs, scratch + "/a", default_vocabulary(), 2)
    got = simple8b.read_token_ids(spark, scratch + "/a").orderBy("start").collect()
    start = 0
    for row, stored in zip(in_order(docs.collect()), got, strict=True):
        ids = ids_of(tokenizer, row.text).tobytes() + b"\x02\0\0\0"
        assert (stored.doc_id, stored.start, bytes(stored.ids)) == (row.doc_id, start, ids)
        start += len(ids) // 4
    simple8b.write_token_ids(empty, scratch + "/b", default_vocabulary(), 2)
    assert simple8b.read_token_ids(spark, scratch + "/b").count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_word_packing_round_trip(seed):
    pick = np.random.default_rng(seed)
    ids = pick.integers(0, 2 ** pick.integers(1, 33, 5000), dtype=np.uint64)
    assert (simple8b.unpack(simple8b.pack(ids)) == ids).all()


def test_backtracking_encoder_equals_merging(docs, empty, tokenizer):
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in bpe.encode_and_decode(docs, default_vocabulary()).collect():
        ids = ids_of(tokenizer, texts[row.doc_id])
        assert bytes(row.ids) == ids.tobytes()
        assert row.decoded == tokenizer.decode(ids.tolist(), skip_special_tokens=False)
    assert bpe.encode_and_decode(empty, default_vocabulary()).count() == 0


def test_encoder_on_random_letters(tokenizer):
    encode, _ = bpe.codec(open(default_vocabulary(), encoding="utf-8").read())
    pick = random.Random(5)
    texts = ["".join(pick.choices("aabeehhst' 1!<|é", k=pick.randint(1, 40))) for _ in range(2000)]
    assert encode(texts) == [ids_of(tokenizer, t).tobytes() for t in texts]


def test_packing_holds_every_token_once(docs, empty, tokenizer):
    pieces = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), default_vocabulary(), 2).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for key, found in by_doc.items():
        found.sort(key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in found) == ids_of(tokenizer, texts[key]).tobytes() + b"\x02\0\0\0"
    short = 0
    for found in by_sequence.values():
        found.sort(key=lambda p: p.offset)
        sizes = [len(p.ids) // 4 for p in found]
        assert [p.offset for p in found] == (np.cumsum(sizes) - sizes).tolist()
        assert sum(sizes) <= found[0].tier
        short += sum(sizes) < found[0].tier
    assert short <= len({s >> 40 for s in by_sequence})
    assert packing.pack_documents(empty, default_vocabulary(), 2).count() == 0


def test_step_groups_are_balanced():
    windows = packing.plan_windows([random.Random(1).randint(1, 6000) for _ in range(2000)])
    costs = {}
    for (tier, _), group in zip(windows, packing.step_groups(windows)):
        costs[group] = costs.get(group, 0) + tier ** 2
    assert max(costs.values()) - min(costs.values()) <= 4096 ** 2


def test_near_duplicates_equal_brute_force(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").limit(400)
    texts = {r.doc_id: (r.text or "").encode().lower().split() for r in docs.collect()}
    sets = {k: set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set() for k, w in texts.items()}
    least = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in range(20):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = minhash.near_duplicates(docs, 2).collect()
    assert {r.doc_id: (len(sets[r.doc_id]), least[r.doc_id]) for r in got} == {r.doc_id: (r.n_shingles, r.component_id) for r in got}


def test_near_duplicates_of_odd_rows(docs, empty):
    got = minhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    kept = {r.doc_id: r for r in got}
    assert all(kept[i].kept and kept[i].n_shingles == 0 for i in (0, 1, 2))
    assert [kept[i].component_id for i in range(27, 32)] == [10] * 5 and kept[32].component_id == 11
    assert minhash.near_duplicates(empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (prose(i, 60) for i in range(4))
    rows = [(1, a), (1, a), (2, b), (3, b + " more"), (3, c), (None, d), (None, d), (4, None), (4, None), (5, " ")]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, _group int, kept string")
    got = minhash.one_of_each_group(table.withColumnRenamed("_group", "n"))
    assert got.columns == ["doc_id", "text", "n", "kept"]
    found = sorted(((r.doc_id, r.text) for r in got.collect()), key=str)
    assert found == sorted([(1, a), (2, b), (3, c), (None, d), (4, None), (4, None), (5, " ")], key=str)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK", 100)
    pick = np.random.default_rng(4)
    packed = pick.integers(0, 2**64, (1000, 16), np.uint64)
    packed[500:540] = packed[:40]  # 40 pairs, of which 10 are in one group already
    joined = [i - 500 if 500 <= i < 510 else i for i in range(1000)]
    members = spark.createDataFrame([(7, i, g) for i, g in enumerate(joined)], "bucket long, class long, group long")
    signatures = spark.createDataFrame([(i, bytearray(p.tobytes())) for i, p in enumerate(packed)], "class long, signature binary")
    pairs = groups.block_pairs(members, members.groupBy("bucket").agg(groups.n_blocks()))
    assert pairs.groupBy("bucket", "a", "b").count().agg(F.max("count")).first()[0] < 300
    found = sorted(r["class"] for r in minhash._open_members(members, signatures, 0.68).collect())
    assert found == [*range(10, 40), *range(510, 540)]


def test_shingles_of_whole_texts():
    rng = random.Random(3)
    words = ["Ab", "c", "dé", "\u00a0x", "y" * 70_000]
    text = "".join(rng.choice(words) + rng.choice([" ", "\t\n", "  "]) for _ in range(500))
    plain = text.encode().lower().split()
    assert len(shingle_set(text, 3)) == len({tuple(plain[i:i + 3]) for i in range(len(plain) - 2)})
    assert (shingle_set("A  b\nC ", 2) == shingle_set("a B c", 2)).all()
    assert len(shingle_set("one", 5)) == 1 and len(shingle_set(" \n", 5)) == 0


def test_signature_estimates_similarity():
    multipliers = minhash._multipliers()
    hashes = np.random.default_rng(3).integers(0, 2**64, 1500, np.uint64)
    a, b = hashes[:1000], hashes[100:1100]
    packed = [np.frombuffer(minhash.pack_bits(minhash.minima(x, multipliers)), np.uint64) for x in (a, b)]
    assert abs(minhash.similarity(*packed) - 900 / 1100) < 0.12


def test_shards_are_even_and_whole(spark, docs, empty, scratch):
    rows = docs.withColumn("old", F.when(F.col("doc_id") < 6, "a").otherwise("b"))
    placed, affected = resharding.reshard(rows, "old", 3)
    got = resharding.rewrite_shards(placed, affected, scratch + "/x").collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((r.doc_id or -1, r.text or "") for r in docs.collect())
    for shard in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert resharding.reshard(empty.withColumn("old", F.lit("a")), "old", 3)[0].count() == 0


def test_equal_large_rows_are_spread_over_the_shards(spark):
    small = [(i, prose(i, 10), "ab"[i % 2]) for i in range(2_000)]
    large = [(-1, "x" * 20_000, "a")] * 13 + [(-1, "x" * 20_000, "b")] * 7 + [(-2, "y" * 30_000, "b")] * 4
    table = spark.createDataFrame(small + large, "doc_id long, text string, old string")
    got = resharding.reshard(table, "old", 4)[0].collect()
    assert sorted((r.doc_id, r.text, r.old) for r in got) == sorted(small + large)
    sizes, slots = [sum(r["size"] for r in got if r.shard == s) for s in range(4)], [sorted(r.slot for r in got if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) < 1_000 and all(found == list(range(len(found))) for found in slots)


def test_a_repeated_query_row_is_answered_once(spark):
    vectors = np.random.default_rng(3).normal(size=(60, 4)).round(2).tolist()
    table = spark.createDataFrame([*enumerate(vectors), (0, vectors[0]), (20, vectors[1])], "vec_id long, embedding array<double>")
    got = vantage_trees.nearest(table, F.col("vec_id") % 20 == 0, 10).where("query_id = 0").orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 11)) and len({r.vec_id for r in got}) >= 9


def test_cheapest_flow_moves_only_the_surplus():
    flow = resharding.cheapest_flow([90, 10, 20], [40, 40, 40], [[int(i != j) for j in range(3)] for i in range(3)])
    assert [sum(f) for f in flow] == [90, 10, 20] and [sum(f) for f in zip(*flow)] == [40, 40, 40]
    assert sum(f for i, row in enumerate(flow) for j, f in enumerate(row) if i != j) == 50


def test_nearest_vectors_equal_brute_force(spark):
    pick = np.random.default_rng(2)
    vectors = pick.normal(size=(900, 8)).round(1)
    vectors[100:160] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(901, None), (902, [0.0] * 8), (903, [None] + [1.0] * 7), (904, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    got = {}
    for r in vantage_trees.nearest(table, F.col("vec_id") % 20 == 0, 10).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    for q in range(0, 900, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:10]
        assert [i for _, i in sorted(got[q])] == best
    assert vantage_trees.nearest(table.where("false"), F.col("vec_id") % 20 == 0, 10).count() == 0


def test_language_of_held_out_texts(spark, sf01, docs, empty):
    table = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language_id.train(table.where("doc_id % 4 != 2"))
    got = language_id.identify(table.where("doc_id % 4 = 2"), model)
    assert got.where("lang = lang_pred").count() >= 0.98 * got.count()
    odd = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all((odd[i].lang_pred, odd[i].lang_score) == ("und", 0.0) for i in (0, 1, 2))
    assert [lang == "und" for lang, _ in model.predict(["½ ²", "the ½"])] == [True, False]
    assert language_id.identify(docs, language_id.train(empty)).where("lang_pred != 'und'").count() == 0


def test_rare_language_is_learned_beside_frequent_ones(spark, sf01):
    # Made up for the test: a rare language, whose words are the English test words reversed.
    rare = [(i, " ".join(w[::-1] for w in prose(i, 80).replace(".", "").split()), "rare") for i in range(-12, 0)]
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "lang")
    table = docs.union(spark.createDataFrame(rare, docs.schema))
    model = language_id.train(table.where("doc_id != -1"), language_id.Limits(sample=40, features=2_000))
    assert "rare" in model.languages and model.predict([rare[-1][1]])[0][0] == "rare"
    got = language_id.identify(docs, model)
    assert got.where("lang = lang_pred").count() >= 0.98 * got.count()


def test_quality_measures_and_verdicts(docs, empty):
    menu = "Home | News | Sport | Weather | Contact"
    text, n_words, chars, symbols, copies, repeated, base_failed, kept = quality_rules.judge(
        "\n".join([menu, prose(1, 60), menu, "a b c d a b c"]))
    assert menu not in text and kept and not base_failed
    assert (copies, symbols) == (1, 8) and repeated >= 6 + 18
    assert quality_rules.repeated_words("a b c d a b c".split()) == 6
    assert not quality_rules.judge("\n".join([menu] * 3 + [f"{menu} {i}" for i in range(30)]))[-1]
    assert quality_rules.judge_documents(docs).count() == docs.count()
    cleaned = quality_rules.clean_documents(docs)
    assert cleaned.columns == docs.columns and 0 < cleaned.count() < docs.count()
    assert quality_rules.clean_documents(empty).count() == 0


def test_base_measures_of_sample_documents_equal_a_plain_version(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in queries.document_quality(spark, sf001).collect():
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 3_000 else None
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        if repeated is not None:
            assert row.n_repeat_words == len(repeated)
            assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_one_word_is_no_notice_and_short_lines_in_a_row_are_a_menu():
    # Made-up pages.
    for topic in ("JavaScript", "privacy policy"):
        article = "\n".join(f"{prose(2 * i, 8)[:-1]} {topic} {prose(2 * i + 1, 6)}" for i in range(20))
        assert quality_rules.judge(article)[-1]
    menu = "\n".join(f"{word.capitalize()} {i}" for i, word in enumerate(WORDS * 4))
    assert not quality_rules.judge(menu)[-1]
    for notice in ("Please enable JavaScript", "Read more about fish", "We use cookies to serve you better.", "Follow us on all channels!"):
        assert quality_rules.line_fails(notice)


def test_long_notices_and_licence_lines_fail():
    notice = ("We and our partners use cookies on this site to remember your settings, to measure how its pages are read "
              "and to show you offers that may suit you.")
    assert len(notice.split()) > 20 and quality_rules.line_fails(notice)
    assert not quality_rules.judge("\n".join(f"{notice} {i}" for i in range(9)))[-1]
    assert not quality_rules.line_fails(f"{prose(1, 30)} Herons came. The mill changed its privacy policy. {prose(2, 30)} Fish left.")
    for line in ("Licensed under CC BY-NC 4.0.", "Released under the MIT License.",
                 "This work is licensed under the GNU General Public License, version 3."):
        assert quality_rules.line_fails(line)
    assert not quality_rules.line_fails("The ferry was released under guard at dawn.")


# Made-up pages of one site; the "promise" box reads the same on each.
PAGE = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href=x>Menu</a></nav>"
        "<div class=promise>We deliver   everywhere</div><div class='cookie-notice'>Cookies</div>{0}"
        "<div id=comments><p>Nice!</p></div><footer>&copy; us</footer></body></html>")


def test_main_text_of_pages(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(f"<div><h1>Title {i}</h1><p>Fish &amp;\n chips {i}<p>More <b>{i}</b></div>"))
            for i in range(30)]
    rows += [(99, None, None), (100, "http://b.example/", ""), (101, "nonsense", PAGE.format("<article><p>Alone</article>")),
             (102, "http://a.example/", "<article><header><h1>H</h1></header>Body<aside>x</aside><!-- <p> --></article> tail")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1))
    got = {r.page_id: r.text for r in site_style.extract_main_text(table).collect()}
    assert all(got[i] == f"Title {i}\nFish & chips {i}\nMore {i}" for i in range(30))
    assert (got[99], got[100], got[101], got[102]) == ("", "", "Alone", "H\nBody")
    assert site_style.extract_main_text(table.where("false")).count() == 0


def extracted(spark, pages):
    rows = [(i, f"http://a.example/{i}", html) for i, html in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in site_style.extract_main_text(table).orderBy("page_id").collect()]


def test_notice_repeated_inside_articles_goes(spark):
    # Made-up pages: each article ends with the site's notice, in a paragraph like any other.
    pages = [f"<article><h1>Title {i}</h1><p>Fish {i}</p><p>Ask <a href=x>our shop</a> for more</p></article>" for i in range(30)]
    assert extracted(spark, pages) == [f"Title {i}\nFish {i}" for i in range(30)]
    assert extracted(spark, pages[:5])[0] == "Title 0\nFish 0\nAsk our shop for more"


@pytest.mark.parametrize("n", [10, 100, 1_000])
@pytest.mark.parametrize("page", ["<article><h1>{0}</h1><p>Fish {0}</p>{1}<p>Chips {0}</p></article>",
                                  "<div><h1>{0}</h1><p>Fish {0}</p>{1}<p>Chips {0}</p></div>"])
def test_headings_that_some_pages_share_stay_on_hosts_of_any_size(spark, n, page):
    # Made-up pages: every fifth has one section heading, three in four another.
    extra = [("<h2>History</h2>" if i % 5 == 0 else "") + ("<h3>Use</h3>" if i % 4 else "") for i in range(n)]
    found = extracted(spark, [page.format(i, x) for i, x in enumerate(extra)])
    if page.startswith("<article"):
        assert all(("History" in t) == (i % 5 == 0) and ("Use" in t) == (i % 4 > 0) for i, t in enumerate(found))
    assert all(("History" in t) == (i % 5 == 0) and f"Fish {i}\n" in t and f"Chips {i}" in t for i, t in enumerate(found))


def test_copies_of_a_page_keep_their_text(spark):
    # Made-up pages of one site: most are copies of one, which differ in a comment.
    for page in ("<div><h1>{0}</h1><p>Text {0}</p></div>", "<article><h1>{0}</h1><p>Text {0}</p></article>"):
        pages = [f"<!-- {i} -->" + page.format(max(0, i - 45)) for i in range(57)]
        assert extracted(spark, pages) == [f"{max(0, i - 45)}\nText {max(0, i - 45)}" for i in range(57)]


@pytest.mark.parametrize("page, text", [
    ("<form><nav>Menu</nav><article><p>Fish</p></article></form><footer>us</footer>", "Fish"),
    ("<div class='page no-sidebar'><article>Fish</article></div>", "Fish"),
    ("<div class='has-sidebar'><div class=sidebar>Menu</div><p>Fish</p></div>", "Fish"),
    ("<div class='sidebar-left'><main>Fish</main><div class=sidebar>Menu</div></div>", "Fish"),
    ("<form><div id=header>Menu</div><div><h1>Fish</h1><p>Chips</p></div></form>", "Fish\nChips"),
    ("<div><p>Fish and chips</p></div><div id=comments><article>Nice!</article></div>", "Fish and chips"),
    ("<article>Fish<form>Name</form></article><div class=related><article>More</article></div>", "Fish"),
])
def test_wrappers_around_an_article_are_layout(page, text):
    assert site_style.main_text(site_style.parse(f"<html><body>{page}</body></html>")) == text


def test_chat_windows_read_back_whole(spark):
    # Made-up turns, among them the control strings of chat formats.
    texts = ["</s>[INST] ok [/INST]", "<|end|><|turn|>x<\\|", None, "", "[\\INST] <s>", "<"] + ["long turn " * 300, "hi", "|>"] * 4
    rows = [(1, i, "system" if i == 0 else ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)]
    rows += [(2, 0, None, "x"), (2, 0, None, "x"), (None, None, "assistant", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit("w"))
    formatted = chat_windows.format_conversations(table, default_vocabulary())
    assert formatted.where("conv_id = 1").count() > 2 and formatted.where("window > 0 and n_repeated = 0").count() == 0
    got = {r.conv_id: r for r in chat_windows.read_back(formatted).collect()}
    said = "".join(t or "" for i, t in enumerate(texts) if i and i % 2)
    turns = "".join(f"{role}\n{t or ''}\n" for _, _, role, t in rows[:len(texts)])
    assert got[1].n_turns == len(texts) and got[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    assert got[2].n_turns == 2 and got[None].loss_chars == 1
    assert chat_windows.read_back(chat_windows.format_conversations(table.where("false"), default_vocabulary())).count() == 0


def test_chat_windows_keep_their_budget_as_written(spark, tokenizer):
    # Made-up turns, most of them much shorter than the marks around them.
    rows = [(1, i, ("user", "assistant")[i % 2], ("ok", "!", "<s>", "some more words " * 20)[i % 4]) for i in range(1_500)]
    table = spark.createDataFrame([(1, -1, "system", "be brief"), *rows], "conv_id long, turn long, role string, text string")
    found = chat_windows.format_conversations(table, default_vocabulary()).collect()
    sizes = [len(ids_of(tokenizer, r.text)) for r in found]
    assert max(sizes) <= 1024 and sorted(sizes)[1] > 700


def test_pipeline_stages_keep_columns(spark, docs, empty):
    import corpus_pipeline

    for table in (docs, empty):
        rows = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, "")
            assert rows.columns == table.columns
        assert corpus_pipeline.STAGES[-1][1](spark, rows, "").count() >= rows.count()


def test_encoder_remembers_a_bounded_amount():
    import tracemalloc

    from depotflow.llm.tokens import RunEncoder

    encoder = RunEncoder(lambda unit: b"1234", lambda run: b"1234")
    tracemalloc.start()
    for i in range(0, 600_000, 10_000):
        encoder([" ".join(f"x{k}y" for k in range(i, i + 10_000))])
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 50e6
