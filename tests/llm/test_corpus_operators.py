"""Corpus operators against brute force, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentwise.llm import byte_bpe, language_filters, line_rules, packing, page_text, quality_model, queries
from rentwise.llm import repeated_spans, similar_texts, token_store, vector_search
from rentwise.workspace import materialize

_random = random.Random(3)
_WORDS = ["rent", "house", "Été", "the", "of", "straße", "a", "big,", "12", "don't", "日本", "garden", "near", "x1", " y"]


def _sentence(count: int) -> str:
    return " ".join(_random.choice(_WORDS) + str(_random.randrange(40)) for _ in range(count))


_BASE = _sentence(120)
#: Null, empty, blank, short and very long texts, exact and near copies, shared passages, a repeated row.
TEXTS = [
    None, "", " \n\t ", "one", "two words", _BASE, _BASE, _BASE + " end", "Start " + _BASE[:400] + " " + _sentence(30),
    _sentence(60) + "\n" + _BASE[100:300] + "\n" + _sentence(5), "é" * 70, "é" * 71, "<|endoftext|> a\x1cb\r\n  c", _sentence(9000),
    "A! " * 80, _BASE.replace("the", "THE"),
]
ROWS = [(i, t) for i, t in enumerate(TEXTS)] + [(5, _BASE)]


@pytest.fixture(scope="module")
def documents(spark):
    # The extra columns have names that the operators use themselves.
    rows = spark.createDataFrame(ROWS, "doc_id long, text string")
    return rows.select("*", F.lit(1).alias("part"), F.lit("z").alias("mark"), F.lit(2.0).alias("score"))


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_repeated_strings_are_cut(documents):
    first: dict[bytes, int] = {}
    for doc_id, text in sorted(ROWS, key=lambda r: r[0]):
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], doc_id)
    expected = []
    for doc_id, text in ROWS:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < doc_id:
                gone[i : i + 50] = b"\1" * 50
        expected.append((doc_id, bytes(b for b, g in zip(data, gone) if not g)))
    found = repeated_spans.remove_repeats(documents).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == sorted(expected)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_texts_are_grouped(documents, width, percent):
    sets = {}
    for doc_id, text in ROWS:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = similar_texts.group_similar(documents, width=width, percent=percent).collect()
    assert len(found) == len(ROWS)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}


def test_all_links_of_a_group_are_found(spark):
    words = [f"w{i}" for i in range(200)]
    texts = {i: " ".join(words[: 200 - 6 * i]) for i in range(9)} | {9: " ".join(words), 10: "", 11: None}
    sets = {i: {tuple(t.split()[j : j + 5]) for j in range(len(t.split()) - 4)} for i, t in texts.items() if t}
    expected = {
        (a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }
    members, links = similar_texts.link_similar(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    set_of = {r.doc_id: r.set_id for r in members.collect()}
    linked = [(r.a, r.b) for r in links.collect()]
    assert len(set_of) == len(texts) and len(linked) == len(set(linked)) and all(a < b for a, b in linked)
    found = {
        (a, b) for a in sets for b in sets
        if a < b and (set_of[a] == set_of[b] or tuple(sorted((set_of[a], set_of[b]))) in linked)
    }
    assert found == expected and len(expected) > len(sets)


def test_only_sets_in_possible_pairs_are_written_in_full(spark, monkeypatch):
    shared = " ".join(f"s{i}" for i in range(500))
    texts = {i: " ".join(f"w{i}-{j}" for j in range(2000)) + " " + shared for i in range(20)}
    texts[20] = texts[7] + " end"
    written = []

    def recorded(table, purpose):
        written.append(materialize(table, purpose))
        return written[-1]

    monkeypatch.setattr(similar_texts, "materialize", recorded)
    found = similar_texts.group_similar(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: 7 if i == 20 else i for i in texts}
    full = [table.select("set_id") for table in written if "shingles" in table.columns]
    assert sum(table.distinct().count() for table in full) == 2


def _shuffled_rows(plan) -> list[int]:
    """Rows that each exchange below an executed plan node wrote."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _shuffled_rows(plan.plan())
    own = [plan.metrics().apply("shuffleRecordsWritten").value()] if kind == "ShuffleExchangeExec" else []
    children = plan.children()
    return own + [n for i in range(children.size()) for n in _shuffled_rows(children.apply(i))]


def test_texts_in_no_possible_pair_are_not_shuffled(spark, monkeypatch):
    texts = {i: " ".join(f"w{i}-{j}" for j in range(40)) for i in range(2000)}
    texts[2000] = texts[7] + " end"
    moved = []

    def recorded(table, purpose):
        if purpose == "compared-sets":
            table.collect()
            moved.extend(_shuffled_rows(table._jdf.queryExecution().executedPlan()))
        return materialize(table, purpose)

    monkeypatch.setattr(similar_texts, "materialize", recorded)
    # Tables of any size are joined as large ones are.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = similar_texts.group_similar(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
        assert {r.doc_id: r.component_id for r in found.collect()} == {i: 7 if i == 2000 else i for i in texts}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert moved and max(moved) < 20


def test_byte_ids_equal_the_library_and_decode(documents, tokenizers):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    coder = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.decode(byte_bpe.encode(documents, ranks), ranks).collect()
    expected = []
    for doc_id, text in ROWS:
        ids = coder.encode_ordinary(text or "")
        spelled = hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        expected.append((doc_id, len(ids), spelled, (text or "").encode()))
    assert sorted((r.doc_id, r.n_tokens, r.ids_sha256, bytes(r.decoded)) for r in found) == sorted(expected)


def test_stored_and_packed_ids_equal_the_library(spark, documents, tokenizers, scratch):
    from tokenizers import Tokenizer

    file, path = os.path.join(tokenizers, "word_bpe_49k.json"), os.path.join(scratch, "tokens")
    library = Tokenizer.from_file(file)
    token_store.write_tokens(documents, path, file, end_id=1, shard_tokens=500)
    expected, start = [], 0
    for doc_id, text in sorted(ROWS, key=lambda r: (r[0], r[1] or "")):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc_id, start, ids.tobytes()))
        start += len(ids)
    found = token_store.read_tokens(spark, path).collect()
    assert sorted((r.doc_id, r.start, bytes(r.ids)) for r in found) == expected
    for shard in spark.read.parquet(path).collect():
        whole = token_store.read_stretch(shard.asDict(), 0, shard.n_tokens)
        assert np.array_equal(token_store.read_stretch(shard.asDict(), 7, 90), whole[7:97])

    packed = packing.pack(packing.cut_pieces(documents, file, end_id=0, capacity=256), capacity=256).toPandas()
    assert packed["length"].sum() == start
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert list(rows["offset"]) == list(rows["length"].cumsum() - rows["length"]) and rows["length"].sum() <= 256
    assert packed["sequence_id"].nunique() >= packing.fewest_bins(packed["length"].to_numpy(), 256)
    last = packed[packed["doc_id"] == 3].iloc[0]
    ids = np.array([*library.encode("one", add_special_tokens=False).ids, 0], "<u4")
    assert last["ids_crc32"] == zlib.crc32(ids.tobytes())


def test_sequences_hold_the_ids_of_all_documents(documents, tokenizers):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    found: dict[int, list] = {}
    for row in packing.pack_sequences(documents, file, end_id=0, capacity=256).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == sum(p.length for p in row.pieces) <= 256
        for p in row.pieces:
            found.setdefault(p.doc_id, []).append((p.start, ids[p.offset : p.offset + p.length].tolist()))
    for doc_id, text in dict(ROWS).items():
        whole = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        times = sum(i == doc_id for i, _ in ROWS)
        pieces = [(at, whole[at : at + 256]) for at in range(0, len(whole), 256)]
        assert sorted(found[doc_id]) == sorted(pieces * times)


def test_lower_bound_never_exceeds_a_packing():
    random_sizes = np.random.default_rng(5)
    for _ in range(200):
        sizes = random_sizes.integers(1, 101, random_sizes.integers(1, 40))
        assert packing.fewest_bins(sizes, 100) <= packing.best_fit(sizes, 100)[0].max() + 1


def test_line_rules_count_as_stated(documents):
    found = {r.doc_id: r for r in line_rules.clean_lines(documents).collect()}
    for doc_id, text in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(words) < 999 else set()
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert found[5].kept and not found[14].kept


def test_a_verdict_does_not_depend_on_the_next_text(spark):
    # Together the first two texts hold a phrase that neither has; the third has it after half of another.
    texts = [_sentence(30) + " click ", "here " + _sentence(30), "licensed under ", "the click here " + _sentence(30)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    together = {r.doc_id: r.clean_text for r in line_rules.clean_lines(rows).collect()}
    assert together == {0: texts[0], 1: texts[1], 2: texts[2], 3: ""}


def test_failed_lines_are_removed_from_the_digested_text(spark, scratch):
    text = "The house has a garden\nHome | Rent | Buy | Help\nIt is near the lake"
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    kept = "The house has a garden\nIt is near the lake"
    assert queries.clean_lines(spark, scratch).first().clean_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_languages_are_told_apart(spark, documents):
    rows = [(i, lang, " ".join(_random.choice(words) for _ in range(30))) for i, (lang, words) in enumerate(
        [("en", ["the", "house", "with", "garden"]), ("de", ["das", "haus", "mit", "straße"])] * 20
    )]
    labelled = spark.createDataFrame(rows + [(99, None, "x"), (98, "en", None)], "doc_id long, lang string, text string")
    filters = language_filters.learn_filters(labelled)
    texts = spark.createDataFrame([(1, "The garden"), (2, "STRASSE mit haus"), (3, None), (4, "12 !"), (5, "")], "id long, text string")
    found = {r.id: r.lang_pred for r in language_filters.identify_languages(texts, filters).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    nothing = language_filters.learn_filters(labelled.where("false"))
    assert {r.lang_pred for r in language_filters.identify_languages(texts, nothing).collect()} == {"und"}


def test_quality_is_learned_from_documents(spark, documents):
    rows = [(i, _sentence(90) if i % 2 else "BUY! NOW! " * 50, i % 2) for i in range(80)]
    known = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.learn_quality(known, known.where("doc_id < 60"))
    held_out = quality_model.score_quality(known.where("doc_id >= 60").select("quality", "text"), model).collect()
    assert all((r.score >= 0.5) == (r.quality == 1) for r in held_out)
    odd = quality_model.score_quality(documents.select("doc_id", "text"), model).collect()
    assert len(odd) == len(ROWS) and all(0 <= r.score <= 1 for r in odd)


def test_nearest_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 8)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (400, [0.0] * 8), (500, [float("nan")] * 8), (600, [None] * 8), (7, rows[7][1])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest(frame, F.col("id") % 100 == 0).toPandas()
    exact = vectors.astype(float)
    for query, hits in found.groupby("query_id"):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        assert list(hits.sort_values("rank")["vec_id"]) == list(np.lexsort((np.arange(300), distance))[:10])
    assert vector_search.nearest(frame.where("false"), F.col("id") % 100 == 0).count() == 0


def test_page_text_leaves_out_the_template(spark):
    def page(title: str, story: str) -> str:
        return (
            "<html><head><title>t</title></head><body><div>Our site</div><nav><a>Menu</a></nav><div id=story>"
            f"<h1>{title}</h1><p>{story}<p>More &amp; <b>more</b></div><div class='x comments'><p>Nice!</p></div>"
            "<form>Mail <input></form><script>var a='</p>'</script><div>All about us</div><footer>c</footer></body></html>"
        )

    rows = [(i, f"http://a.example.com/{i}", page(f"Title {i}", f"Story  {i}\n goes on")) for i in range(4)]
    rows += [(7, None, "<p>Alone"), (8, "http://b.example.com", None), (9, "x", "")]
    found = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2].split("\n")[:2] == ["Title 2", "Story 2 goes on"]
    assert not any(x in found[2] for x in ("Our site", "Menu", "Nice", "Mail", "about us", "var"))
    assert (found[7], found[8], found[9]) == ("Alone", "", "")


def test_deep_pages_long_tables_and_stray_quotes(spark):
    # Made-up pages: 10,000 nested elements, tables of 5,000 uneven rows, and names that only contain a menu word.
    def table(i: int) -> str:
        rows = (f"<tr>{'<td><b>x</b><p>a</p></td>' * (r % 7 % 3)}<td>{i} {r}</td></tr>" for r in range(5000))
        return f"<div>Rent and buy</div><table>{''.join(rows)}</table>"

    pages = [f"{'<div>' * 10000}Deep story {i}{'</div>' * 10000}<div>Rent and buy</div>" for i in range(4)]
    pages += [table(i) for i in range(4)]
    names = ["content-area no-sidebar", "post social-science", 'x"']
    pages += [f'<div class="{name}"><p class="y"">One</p></div><div class="sidebar-left">Two</div>' for name in names]
    rows = [(i, f"http://e{i // 4}.example.com/{i}", p) for i, p in enumerate(pages)]
    start = time.time()
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert [texts[i] for i in range(4)] == [f"Deep story {i}" for i in range(4)]
    assert all(f"{i - 4} 4999" in texts[i] and "Rent and buy" not in texts[i] for i in range(4, 8))
    assert [texts[i] for i in range(8, 11)] == ["One"] * 3
    assert time.time() - start < 60


def test_every_layout_of_a_host_has_its_template(spark):
    # Made-up pages: a large layout and a small one with a menu of its own.
    rows = [(i, f"<table><tr><td>Offers</td></tr></table><div><p>Offer {i} of many</p></div>") for i in range(40)]
    rows += [
        (i, f"<div>Forum rules and help</div><ul><li>Topic {i} is about this</li></ul><div>All forum topics</div>")
        for i in range(40, 44)
    ]
    pages = spark.createDataFrame([(i, f"http://c.example.com/{i}", h) for i, h in rows], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_pages(pages).collect()}
    assert found == {i: f"Offer {i} of many" if i < 40 else f"Topic {i} is about this" for i, _ in rows}


def test_template_blocks_around_and_in_a_story_are_left_out(spark):
    # Made-up pages whose date and template stand in plain elements around a short story.
    legal = "All offers are subject to change and this notice stands on each of our pages. " * 6

    def page(i: int) -> str:
        return (
            f"<body><div>Home Rent Buy</div><div>Day {i}</div><div><h1>House {i}</h1><p>It has {i} rooms and a garden</p>"
            f"<div>Tell a friend</div></div><div>{legal}</div></body>"
        )

    rows = [(i, f"http://d.example.com/{i}", page(i % 9)) for i in range(12)]
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"House {i % 9}\nIt has {i % 9} rooms and a garden" for i in range(12)}


def test_empty_tables_give_empty_results(spark, documents, tokenizers, scratch):
    nothing = documents.where("false")
    file, path = os.path.join(tokenizers, "word_bpe_49k.json"), os.path.join(scratch, "none")
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    token_store.write_tokens(nothing, path, file, end_id=1)
    for result in (
        repeated_spans.remove_repeats(nothing),
        similar_texts.group_similar(nothing),
        byte_bpe.decode(byte_bpe.encode(nothing, ranks), ranks),
        token_store.read_tokens(spark, path),
        packing.pack(packing.cut_pieces(nothing, file, end_id=0, capacity=256), capacity=256),
        packing.pack_sequences(nothing, file, end_id=0, capacity=256),
        line_rules.clean_lines(nothing),
        page_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert result.count() == 0
