"""The text operators against brute force, exact round trips and held-out rows, on rows made up here."""

import gzip
import json
import math
import os
import re
import time
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wikistale.llm import leaks, licences, packing, ppm, quality, token_files, toxicity, warc, wrappers

SCHEMA = "doc_id long, text string, lang string, source string"
RNG = np.random.default_rng(3)
VOCABULARY = [f"{a}{b}{c}" for a in ("ba", "ke", "lo") for b in ("mi", "nu", "pra") for c in ("s", "t", "re", "")]


def prose(n):
    return " ".join(RNG.choice(VOCABULARY, n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \t\n", "One", prose(9000), "İ <|endoftext|> \x00 §", *[prose(int(n)) for n in RNG.integers(20, 300, 60)]]
    rows = [(k, t, "en", f"s{k % 3}") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (None, "no id", None, None)], SCHEMA).withColumn("row", F.lit("x"))


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


load = cache(Tokenizer.from_file)


@cache
def ids_of(tokenizer, text):
    return np.array([*load(tokenizer).encode(text or "", add_special_tokens=False).ids, 2], "<u4")


def test_token_files_round_trip(spark, docs, tokenizer, scratch):
    token_files.write_token_files(docs, f"{scratch}/ids", tokenizer, 2)
    found = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    assert len(found) == docs.count()
    assert [r.doc_id or -1 for r in found] == sorted(r.doc_id or -1 for r in found)
    texts, at = {r.doc_id: r.text for r in docs.collect()}, 0
    for r in found:
        ids = ids_of(tokenizer, texts[r.doc_id])
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes())) and r.ids == ids.tolist()
        at += len(ids)
    files = {r.file: r for r in spark.read.parquet(f"{scratch}/ids/shards").collect()}
    single = [token_files.Shard(f"{scratch}/ids", name).find(4) for name in files]
    assert [s.tolist() for s in single if s is not None] == [ids_of(tokenizer, texts[4]).tolist()]


@pytest.mark.parametrize("proportions", [None, {"s0": 0.7, "s1": 0.3}, {"s2": 1.0}])
def test_packing_places_every_token_once(docs, tokenizer, proportions):
    pieces = packing.pack(docs, tokenizer, 2, window=256, proportions=proportions).collect()
    places = sorted((p.sequence_id * 256 + p.offset, p.length) for p in pieces)
    assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    assert all(p.offset + p.length <= 256 for p in pieces)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert sum(p.length for p in pieces) == sum(len(ids_of(tokenizer, r.text)) for r in docs.collect())
    for p in pieces:
        ids = ids_of(tokenizer, texts[p.doc_id])
        assert p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    first = Counter()
    for p in pieces:
        if p.sequence_id < 5:
            first[p.source] += p.length / (5 * 256)
    for source, share in (proportions or {}).items():
        assert abs(first[source] - share) < 0.01


def test_packing_keeps_the_proportion_of_a_small_source(spark, tokenizer):
    rows = [(k, prose(300), "en", "large") for k in range(60)] + [(99, prose(8), "en", "small")]
    pieces = packing.pack(spark.createDataFrame(rows, SCHEMA), tokenizer, 2, window=256, proportions={"large": 0.5, "small": 0.5})
    assert {p.sequence_id for p in pieces.where("doc_id = 99").collect()} == {0}


def test_language_model_is_proper_and_base_score_exact(spark, docs):
    scores = ppm.score(docs, F.col("doc_id") % 5 != 0).collect()
    words = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()) + ["\n"] for r in docs.collect() if r.doc_id != 5}
    training = [r for r in docs.collect() if r.doc_id is not None and r.doc_id % 5]
    counts = Counter(w for r in training for w in re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()) + ["\n"])
    total = sum(counts.values())
    for r in scores:
        if r.doc_id in words:
            base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words[r.doc_id])
            assert math.isclose(r.base_score, base, abs_tol=1e-6) and r.n_known == sum(w in counts for w in words[r.doc_id])
    held = [r for r in scores if r.doc_id and r.doc_id % 5 == 0 and r.n_tokens > 20]
    # Word frequencies are all there is to know about words drawn at random; the byte model comes close.
    assert sum(r.score for r in held) > 1.05 * sum(r.base_score for r in held)


def test_probabilities_of_all_next_bytes_sum_to_at_most_one(spark):
    texts = spark.createDataFrame([(k, prose(50)) for k in range(20)], "doc_id long, text string")
    counts = ppm.gather(texts).where("kind = 0").toArrow()
    keys, n = counts.column("key").to_numpy().view(np.uint64), counts.column("n").to_numpy()
    trie = ppm.Trie(keys, n, keys & np.uint64((1 << 24) - 1), n)
    for context in (b"\x0b" * 6, b"bamis ", b"zzzzzz", b"zzzzba", b" kenup"):
        keys = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert 0.9 < (10.0 ** trie.log_probabilities(keys)).sum() < 1.0001


def test_rare_contexts_count_like_frequent_ones(spark, docs, monkeypatch):
    counts = ppm.gather(docs.where("doc_id % 5 != 0")).where("kind = 0").toArrow()
    keys, n = counts.column("key").to_numpy().view(np.uint64), counts.column("n").to_numpy()
    trie = ppm.Trie(keys, n, keys & np.uint64((1 << 24) - 1), n)
    texts = {r.doc_id: ppm.normal((r.text or "").encode()) for r in docs.collect()}
    for entries in (1 << 20, 50):
        monkeypatch.setattr(ppm, "ENTRIES", entries)
        for r in ppm.score(docs, F.col("doc_id") % 5 != 0).collect():
            expected = trie.log_probabilities(ppm.contexts([texts[r.doc_id]])[0]).sum(dtype=float)
            assert math.isclose(r.score, expected, rel_tol=1e-4)


def test_toxicity_on_held_out_rows(spark):
    # The made-up insult stands for toxic words.
    rows = [(k, prose(80) + (" grumblor " * 3 + prose(20) if k % 6 == 0 else ""), int(k % 6 == 0)) for k in range(600)]
    df = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, toxic int")
    known = df.where("doc_id % 7 < 4")
    model = toxicity.train(df.drop("toxic"), known.select("doc_id", "toxic"), F.col("doc_id") < 400)
    scored = toxicity.with_score(df, model).where("doc_id >= 400").collect()
    assert all((r.toxicity >= toxicity.THRESHOLD) == bool(r.toxic) for r in scored)
    none = toxicity.train(df.limit(0), known.select("doc_id", "toxic").limit(0))
    assert toxicity.with_score(df, none).where("toxicity > 0.01").count() == 0


def test_leaks_match_plain_search(spark):
    items = [(k, prose(int(n))) for k, n in enumerate(RNG.integers(12, 60, 30))] + [(99, "too short"), (100, None)]
    docs = [(k, f"{prose(40)} {items[k][1].upper() if k % 2 else items[k][1]}! {prose(30)}") for k in range(20)]
    docs += [(50, None), (51, ""), (52, prose(400))]
    found = leaks.with_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    got = {(r.doc_id, r.item_id, r.start) for r in found.select("doc_id", F.inline("leaks")).collect()}
    assert got == {(k, k, 40) for k in range(20)}


def test_leaks_in_texts_shorter_than_the_item():
    words = prose(38).split()
    item = " ".join(words).encode()
    index = leaks.Items([7], [item])
    for cut, found in ((words[:-3], True), (words[2:], True), (words[:20], False)):
        hashes, _ = leaks.shingles([" ".join(cut).encode()])
        got = index.find(hashes, index.known.find(hashes) >= 0)
        assert [(g["item_id"], g["start"]) for g in got] == ([(7, 0)] if found else [])


def test_main_text_by_wrapper(spark):
    # Made-up pages of one host: the notice is constant, and links and comments stand beside the article.
    page = (
        "<html><title>t</title><script>var a='<p>';</script><body><div class=top>{0}</div><div><p>Read our terms today</p>"
        "<div><h1>Head &amp; {1}</h1><p>First<br>line&nbsp;{2}<p>Second <b>{2}</b></div><ul><li><a href=x>more {3}</a></ul>"
        "</div><section id='comments'><p>nice {4}</p></section></body>"
    )
    rows = [(k, "https://a.example.org/x", page.format("", *[prose(6) for _ in range(4)])) for k in range(12)]
    rows += [(20, None, None), (21, "https://b.example.org", ""), (22, None, "<p>alone</p><form>send</form>")]
    out = wrappers.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for r in out:
        if r.page_id < 12:
            head, line = re.search(r"&amp; (.*?)</h1>.*?nbsp;(.*?)<p>", r.html).groups()
            assert r.main_text == f"Head & {head}\nFirst line {line}\nSecond {line}"
    assert {r.page_id: r.main_text for r in out if r.page_id >= 20} == {20: "", 21: "", 22: "alone"}


def main_texts(spark, pages):
    rows = [(k, "https://h.example.org/", html) for k, html in enumerate(pages)]
    found = wrappers.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.main_text for r in found.orderBy("page_id").collect()]


def test_articles_keep_their_common_headings_and_lists(spark):
    # Made-up pages: every article has the same subheadings and a list; in one of them the list is full of links.
    pages, wanted = [], []
    for k in range(12):
        a, b, c, d = (prose(8) for _ in range(4))
        item = f"<a href=x>{c}</a>" if k == 3 else c
        body = f"<h1>{a}</h1><h2>Background</h2><p>{b}</p><ul><li>{item}<li>{item}</ul><h2>See also</h2><p>{d}</p>"
        menu = "".join(f"<li><a href=y>{prose(1)} page</a>" for _ in range(5))
        pages.append(f"<div><p>Made by hand</p><ol>{menu}</ol></div><div class=body>{body}</div><div><h2>More</h2><p>Made by hand</p></div>")
        wanted.append("\n".join([a, "Background", b, c, c, "See also", d]))
    assert main_texts(spark, pages) == wanted


def test_deep_pages_and_long_lists_of_terms(spark):
    deep = "<div>" * 10_000 + "<p>at the bottom</p>" + "</div>" * 10_000 + "<p>after it</p>"
    assert main_texts(spark, [deep] * 2) == ["at the bottom\nafter it"] * 2
    terms = [wrappers.parse("<dl>" + "".join(f"<dt>{prose(1)}<dd>{prose(4)}" for _ in range(1000)) + "</dl>") for _ in range(2)]
    start = time.process_time()
    wrappers.match(*terms, [])
    assert time.process_time() - start < 1


def test_warc_responses_of_any_kind():
    html = "<p>naïve</p>" + "<div>" * 5000 + "deep"

    def plain(body, *http):
        block = "\r\n".join(["HTTP/1.1 200 OK", *http]).encode() + b"\r\n\r\n" + body
        about, conversion = warc.derivatives(warc.build_record("response", "<urn:x>", [], block))
        return json.loads(warc.split_head(about["record"])[2])["not_decoded"], warc.split_head(conversion["record"])[2].decode().strip()

    whole, kind = (None, "naïve\ndeep"), "Content-Type: text/html"
    for charset in ("undefined", "no-such", "utf-8", "idna"):
        assert plain(html.encode(), f"{kind}; charset={charset}") == whole
    raw = zlib.compressobj(wbits=-15)
    raw = raw.compress(html.encode()) + raw.flush()
    assert plain(raw, kind, "Content-Encoding: deflate") == plain(zlib.compress(html.encode()), kind, "Content-Encoding: deflate") == whole
    assert plain(gzip.compress(raw), kind, "Content-Encoding: deflate, gzip") == whole
    assert plain(b"\x0b\x02\x80", kind, "Content-Encoding: br") == ("br", "")


def test_warc_derivatives_refer_to_their_response(spark):
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<p>caf\xe9</p><script>x</script>"
    fields = [("WARC-Target-URI", "http://e.example/"), ("WARC-Date", "2026-01-01T00:00:00Z"), ("WARC-Block-Digest", "sha1:ABC")]
    records = [warc.build_record("response", "<urn:uuid:1>", fields, body), warc.build_record("request", "<urn:uuid:2>", [], b"GET")]
    df = spark.createDataFrame([(1, r) for r in [*records, None, b"", b"junk"]], "page_id long, record binary")
    got = {r.type: r for r in warc.derive(df).collect()}
    assert set(got) == {"metadata", "conversion"} and {r.refers_to for r in got.values()} == {"<urn:uuid:1>"}
    _, headers, rest = warc.split_head(got["conversion"].record)
    assert rest == "café\r\n\r\n".encode() and dict(headers)["WARC-Block-Digest"] == warc.digest("café".encode())
    about = json.loads(warc.split_head(got["metadata"].record)[2].decode().strip())
    assert about["block_digest"] == "sha1:ABC" and dict(about["warc"])["WARC-Date"] == "2026-01-01T00:00:00Z"
    assert warc.write_warc(warc.derive(df), f"{os.environ.get('TMPDIR', '/tmp')}/warc-{os.urandom(6).hex()}").agg(F.sum("records")).first()[0] == 2


def test_warc_bodies_of_several_members_and_repeated_headers():
    page = gzip.compress(b"<p>one</p>") + gzip.compress(b"<p>two</p>")
    fields = [("WARC-Concurrent-To", "<urn:uuid:2>"), ("WARC-Concurrent-To", "<urn:uuid:3>")]
    for padding in (b"", b"\0\0"):
        body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: gzip\r\n\r\n" + page + padding
        about, plain = (warc.split_head(r["record"])[2] for r in warc.derivatives(warc.build_record("response", "<urn:uuid:1>", fields, body)))
        assert plain == b"one\ntwo\r\n\r\n"
        assert [v for k, v in json.loads(about)["warc"] if k == "WARC-Concurrent-To"] == ["<urn:uuid:2>", "<urn:uuid:3>"]


def test_licences(spark):
    mit = licences.LICENCES[0][2]
    rows = [
        (1, "The MIT License\n\nCopyright (c) 1999 Someone Ltd.\nAll rights reserved.\n\n" + mit.upper()),
        (2, mit.replace("sublicense", "sub-licence").replace(" ", "\n")),
        (3, mit + " And more."),
        (4, None),
        (5, "..."),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("licence", F.lit("old"))
    got = {r.doc_id: r.licence for r in licences.identify(df, licences.known_licences(spark)).collect()}
    assert got == {1: "MIT", 2: "MIT", 3: None, 4: None, 5: None}


def test_a_licence_below_an_article_is_no_licence(spark):
    mit = licences.LICENCES[0][2]
    articles = {1: "Статья о языке.\nЕщё строка\n© 2020 Автор\n" + mit, 2: "An article.\n© 2020 Author\n" + mit, 3: "\n(c) 2020 Автор\n" + mit}
    docs = spark.createDataFrame(list(articles.items()), "doc_id long, text string")
    known = licences.known_licences(spark).persist()
    assert {r.doc_id: r.licence for r in licences.identify(docs, known).collect()} == {1: None, 2: None, 3: "MIT"}
    times = []
    for line in ("An ordinary line of a text", "Обычная строка текста, и не", "«— … » „ “ · ( ( ( ( — —"):
        long = spark.createDataFrame([(1, f"{line}\n" * 20_000)], "doc_id long, text string")
        start = time.monotonic()
        licences.identify(long, known).collect()
        times.append(time.monotonic() - start)
    assert max(times) < 5 * min(times) + 5


def test_long_licences(spark):
    text = {name: text for name, _, text in licences.whole_texts()}
    gpl, end = text["GPL-2.0"], "END OF TERMS AND CONDITIONS"
    rows = {
        "Apache-2.0": text["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Someone").replace("http:", "https:"),
        "GPL-2.0": gpl[: gpl.index(end)].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "675 Mass Ave, Cambridge, MA 02139"),
        "GPL-3.0": text["GPL-3.0"][: text["GPL-3.0"].index(end)] + end,
        "Zlib": "The zlib License\n\nCopyright (c) 2020 Someone\n\n" + text["Zlib"],
        **{name: text[name].upper() for name in ("LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "BSD-3-Clause")},
    }
    df = spark.createDataFrame([*rows.items(), (None, gpl[:-200])], "name string, text string")
    found = licences.identify(df, licences.known_licences(spark)).collect()
    assert len(found) == 10 and all(r.licence == r.name for r in found)


def test_quality_counts_match_brute_force(docs):
    odd = docs.sparkSession.createDataFrame(
        [(900, "a b c d e f g a b c d e q r s t u v w", "en", "s0"), (901, "x y\nx y\n \nz # $$\x85", None, None)], SCHEMA
    )
    for r in quality.judge(docs.drop("row").union(odd).withColumn("kept", F.lit(1)), ("doc_id", "text")).collect():
        text = r.row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
        )


def test_outliers_are_those_of_a_plain_search(spark):
    """Distances and verdicts from estimates made here with numpy, for made-up groups of uneven size."""
    names = list(quality.FEATURES)
    floors = np.array(list(quality.FEATURES.values())) ** 2
    groups = {"a": RNG.normal(size=(900, 5)), "b": RNG.normal(size=(120, 5)) * 3 + 2, "same": np.ones((150, 5))}
    groups["a"][:40] += 9  # outliers
    rows = [(g, *map(float, v)) for g, some in groups.items() for v in some]
    table = spark.createDataFrame(rows, ", ".join(["group string", *(f"{n} double" for n in names)])).persist()
    found = quality._with_distance(table, quality.robust_estimates(table)).collect()
    for g, some in groups.items():
        best = None
        for _ in range(60):  # the smallest determinant over many starts
            near = some[RNG.choice(len(some), 30, replace=False)]
            for _ in range(15):
                centre, spread = near.mean(0), 1.4 * np.cov(near.T, bias=True) + np.diag(floors)
                away = np.einsum("ni,ij,nj->n", some - centre, np.linalg.inv(spread), some - centre)
                near = some[away <= np.quantile(away, quality.SHARE)]
            if best is None or np.linalg.det(spread) < best[0]:
                best = np.linalg.det(spread), away
        distance = np.array([r.distance for r in found if r.group == g])
        assert ((distance > quality.CUTOFF) == (best[1] > quality.CUTOFF)).mean() > 0.995
        assert np.allclose(np.median(distance), np.median(best[1]), rtol=0.1, atol=1e-6)
    assert sum(r.distance > quality.CUTOFF for r in found if r.group == "a") >= 40


def test_empty_tables(spark, tokenizer, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.pack(none, tokenizer, 2).count() == 0
    assert ppm.score(none, F.lit(True)).count() == 0
    assert quality.judge(none).count() == 0
    token_files.write_token_files(none, f"{scratch}/none", tokenizer, 2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
