"""The corpus operators against brute force, round trips and held-out pages; all texts, secrets and pages are made up for the tests."""

import gzip
import hashlib
import io
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skylane.llm import components, line_dedup, minhash, mixing, packing, page_layouts, page_text, quality, queries, secrets, sharding, vectors, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard_id string, n_tokens string, row string"


def docs(spark, texts, lang="en", source="s"):
    """Rows of ``documents`` with columns whose names clash with added ones."""
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "x", "y", "z") for i, t in enumerate(texts)], DOCS)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def test_shards_fit_and_hold_every_row(spark):
    rng = random.Random(1)
    rows = docs(spark, [prose(rng, rng.randint(0, 60)) for _ in range(300)] + [None, "", "long " * 2000])
    out = sharding.shard(rows, 3000)
    assert out.count() == 303 and {"shard_id", "shard_id_"} <= set(out.columns)
    found = out.groupBy("shard_id_").agg(F.count("*").alias("n"), F.max("shard_rows").alias("rows"), F.max("shard_bytes").alias("bytes")).collect()
    assert all(r["n"] == r["rows"] and (r["bytes"] <= 3000 or r["n"] == 1) for r in found)
    ids = sorted(r["shard_id_"] for r in found)
    assert not any(b.startswith(a) for a, b in zip(ids, ids[1:]))


def test_a_heavy_key_is_spread(spark):
    same = docs(spark, ["word " * 20] * 200).withColumn("doc_id", F.lit(7).cast("long"))
    assert same.transform(lambda d: sharding.shard(d, 2000)).agg(F.max("shard_bytes"), F.count("*")).first()[0] <= 2000
    assert sharding.shard(same.limit(0), 2000).count() == 0


def test_boundaries_minimise_padding():
    rng = random.Random(2)
    for _ in range(30):
        histogram = [(n, rng.randint(1, 9)) for n in rng.sample(range(40), 7)]
        k = rng.randint(1, 4)
        cost = lambda cuts: sum(c * (min(b for b in cuts if b >= n) - n) for n, c in histogram)
        top = max(n for n, _ in histogram)
        best = min(cost({top, *cuts}) for cuts in itertools.combinations([n for n, _ in histogram], k - 1))
        found = packing.optimal_boundaries(histogram, k)
        assert len(found) <= k and cost(found) == best


def test_batches_keep_the_budget(spark):
    rng = random.Random(3)
    rows = docs(spark, [prose(rng, rng.randint(0, 90)) for _ in range(200)] + [None, "w " * 500])
    out = packing.pack(rows, token_budget=300, n_buckets=4)
    assert out.count() == 202
    for r in out.groupBy("batch_id").agg(F.sum("padded_tokens").alias("t"), F.count("*").alias("n"), F.min(F.col("padded_tokens") - F.col("n_tokens_")).alias("pad")).collect():
        assert (r["t"] <= 300 or r["n"] == 1) and r["pad"] >= 0


def test_article_blocks_of_unseen_pages():
    model, right, total = page_text.train(600, 6), 0, 0
    for html, labels in page_layouts.training_pages(200, seed=1234):
        blocks = page_text.page_blocks(html)
        assert len(blocks) == len(labels)
        if blocks:
            found = model.predict([page_text._features(blocks, {})])[0]
            right, total = right + (found == np.array(labels, bool)).sum(), total + len(labels)
    assert right / total > 0.98


def test_page_text_decodes_and_joins(spark):
    html = "<html><body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>A &amp; B</h1><p>One\n two<b>three</b></p><script>x<p>y</p></script><p>Four</article><footer>&copy; me</footer>"
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_text.main_text(pages).collect()}
    assert got == {1: ("A & B One twothree Four", 23), 2: ("", 0), 3: ("", 0)}


def test_untidy_pages():
    html = "<p title=it's>One</p><p>Two's</p><p>a < b</p><textarea>x<p></textarea><P class=\"a>b\">Three</p><script>'<p>no</p>"
    assert [b.text for b in page_text.page_blocks(html)] == ["One", "Two's", "a < b", "Three"]
    for part in ("<a ", "<a x=", "<script ", "<p title='", "<!--", "</"):  # seconds, not hours
        assert len(page_text.page_blocks(part * 100_000)) <= 1
    assert [b.text for b in page_text.page_blocks("<div>" * 5_000 + "deep")] == ["deep"]


def test_long_pages_are_read_in_parts(monkeypatch):
    model = page_text.train(200, 3)
    blocks = page_text.page_blocks("".join(html for html, _ in page_layouts.training_pages(30, seed=5)))
    whole = model.predict([page_text._features(blocks, {})])[0]
    monkeypatch.setattr(page_text, "PART", 37)
    assert (model.label_long(blocks, {}) == whole).all() and 0 < whole.sum() < len(whole)


def test_empty_pages_table(spark):
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string"), page_text.BlockLabeller()).count() == 0


def test_columns_named_like_helpers(spark):
    names = ["cell", "buckets", "heavy_hash", "drop_lines", "drop_doc_id", "own", "v", "gap", "fit", "statistics", "row", "n"]
    rows = docs(spark, ["one two three four five six"] * 2 + ["x " * 60]).drop("row").withColumns({c: F.lit(c) for c in names})
    for out in (sharding.shard(rows, 100), line_dedup.drop_repeated_lines(rows), quality.judge(rows)):
        assert out.count() == 3 and tuple(out.select(*names).distinct().first()) == tuple(names)


def test_text_statistics():
    assert quality.text_statistics(None) == (0, 0, 0, 0, 0)
    assert quality.text_statistics("a b c\na b c\n\n#x y\u00a0é") == (8, 11, 1, 1, 6)


def test_outliers_go_and_ordinary_documents_stay(spark):
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(60, 200)) for _ in range(300)] + [" ".join(w + "###" for w in prose(rng, 80).split()) for _ in range(20)] + [None, "short"]
    out = {r["doc_id"]: r["kept"] for r in quality.judge(docs(spark, texts).withColumn("lang", F.lit(None).cast("string"))).collect()}
    assert all(out[i] for i in range(300)) and not any(out[i] for i in range(300, 322))


def test_repeats_alone_make_an_outlier(spark):
    rng = random.Random(8)
    texts = [prose(rng, rng.randint(60, 200)) for _ in range(300)]
    words = f"{prose(rng, 55)} " + " ".join([prose(rng, 15)] * 3)
    short = [f"line{i}" for i in range(8)]
    lines = "\n".join(f"{prose(rng, 20)}\n{line}" for line in short * 2)
    assert quality.text_statistics(words)[3:] == (0, 45) and quality.text_statistics(lines)[3:] == (8, 0)
    out = {r["doc_id"]: r for r in quality.judge(docs(spark, [*texts, words, lines])).collect()}
    assert all(out[i]["kept"] for i in range(300))
    assert not any(out[i]["kept"] or out[i]["base_failed"] for i in (300, 301))


def test_small_groups_lean_on_wider_ones(spark):
    rng = random.Random(9)
    marked = lambda: " ".join(w + "###" for w in prose(rng, 80).split())
    # Symbols are usual in one large source; a source of one such document is judged by all documents, mostly plain ones.
    texts = [(prose(rng, 80), "plain") for _ in range(1000)] + [(marked(), "code") for _ in range(200)] + [(marked(), "new"), (prose(rng, 80), "other")]
    rows = spark.createDataFrame([(i, t, "en", source) for i, (t, source) in enumerate(texts)], "doc_id long, text string, lang string, source string")
    gone = {r["doc_id"] for r in quality.judge(rows).where("NOT kept").collect()}
    assert gone == {1200}


def test_archive_round_trip(spark, scratch_dir):
    long = "<p>é WARC/1.1\r\n\r\n" + "x" * 100
    rows = [(5, "http://a/ b", long), (2, "u", long), (9, None, long), (3, "u", "tiny"), (4, "u", "tiny"), (6, "u", None)]
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/warc")
    found = warc.captures(warc.read_records(spark, f"{scratch_dir}/warc")).collect()
    page = lambda records: int(records[0]["fields"]["page-id"]) if records else None
    got = {page(r["metadata"]): (r["response"]["type"], page(r["first"]), r["response"]["payload"], r["response"]["payload_digest"], len(r["requests"])) for r in found}
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    assert got == {i: ("revisit" if i in (5, 9) else "response", 2 if i in (5, 9) else None, None if i in (5, 9) else t or "", digest(t), 1) for i, _, t in rows}


def test_archived_pages_without_an_id(spark, scratch_dir):
    rows = [(None, "u", "x" * 100), (3, "u", "x" * 100), (4, "u", "y")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    got = {(r["page_id"], r["record_type"], r["refers_to"]) for r in queries.archived_pages(spark, scratch_dir).collect()}
    assert got == {(None, "response", None), (3, "revisit", None), (4, "response", None)}


def test_cut_archive_is_an_error():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 10\r\n\r\nabc"
    with pytest.raises(ValueError):
        list(warc.parse(io.BytesIO(gzip.decompress(gzip.compress(record))), True))


def test_secret_patterns_and_field():
    text = "Token: 'ab' api_key=abcdef1 AKIA" + "Z9" * 8 + " " + "0a" * 12 + " paſſword=abcdefgh"
    assert [(k, text[s:e]) for s, e, k in secrets.pattern_spans(text)] == [("assign", "api_key=abcdef1"), ("access", "AKIA" + "Z9" * 8), ("hex", "0a" * 12)]
    field, rng, found, wrong, missed = secrets.train(800), random.Random(5), 0, 0, 0
    for _ in range(500):
        words, tags = secrets.made_up_sentence(rng, 24)
        got = field.tag(words, 3.0)
        found += sum(tags[i] > 0 for i in got)
        wrong += sum(tags[i] == 0 for i in got)
        missed += sum(t > 0 and i not in got for i, t in enumerate(tags))
    assert wrong <= 0.02 * found and missed <= 0.15 * found


def test_learned_secrets_keep_what_no_pattern_covers():
    class Tags:
        def tag(self, words, margin):
            return {1: secrets.BEGIN, 2: secrets.INSIDE, 3: secrets.INSIDE, 4: secrets.INSIDE}

    text = 'key "Qx7 Lm2 ' + "0a" * 12 + " Zt9, end"  # made up for the test
    base, spans = secrets.all_spans(text, Tags(), 3.0)
    assert [text[s:e] for s, e, _ in base] == ["0a" * 12]
    assert [(text[s:e], kind) for s, e, kind in spans] == [("Qx7 Lm2", "learned"), ("0a" * 12, "hex"), ("Zt9", "learned")]


def test_secrets_of_documents(spark):
    # Credentials made up for the test; the first has a character outside the basic plane before it.
    texts = ["\U0001F511 password=hunter22 and token: 'ab'", "AKIA" + "Z9" * 8 + " " + "0a" * 12, None, "", "plain words only"]
    field = secrets.train(300)
    rows = {r["doc_id"]: r for r in secrets.find_secrets(docs(spark, texts), field).collect()}
    digest = lambda spans: hashlib.sha256(spans.encode()).hexdigest()
    assert [tuple(rows[i])[1:5] for i in range(5)] == [
        (1, 0, 0, digest("assign:2:19")), (0, 1, 1, digest("access:0:20,hex:21:45")), (0, 0, 0, digest("")), (0, 0, 0, digest("")), (0, 0, 0, digest("")),
    ]
    assert rows[0]["spans"].startswith("assign:2:19") and rows[1]["spans"] == "access:0:20,hex:21:45" and rows[2]["spans"] == rows[3]["spans"] == ""
    assert secrets.find_secrets(docs(spark, texts).limit(0), field).count() == 0


def test_mixture_meets_its_targets(spark):
    rng = random.Random(6)
    kinds = ["good", "junk", "vile"]
    texts = [" ".join(rng.choice((kinds[i % 3], "the", "a", "of")) for _ in range(50)) for i in range(300)] + [None]
    labels = spark.createDataFrame([(i, int(i % 3 != 1), int(i % 3 == 2)) for i in range(150)], "doc_id long, quality int, toxic int")
    out = mixing.mixture_rates(docs(spark, texts), labels)
    sums = out.agg(*[F.sum(F.col("n_tokens_") * F.col("rate") * F.col("posterior")[k]) for k in range(3)]).first()
    assert out.count() == 301 and out.agg(F.min("rate")).first()[0] >= 0
    assert [s / sum(sums) for s in sums] == pytest.approx(list(mixing.TARGETS.values()), abs=0.005)
    assert mixing.mixture_rates(docs(spark, texts), labels.limit(0)).agg(F.max("rate")).first()[0] == 1


def _one_word_apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def test_line_dedup_against_brute_force(spark):
    rng = random.Random(7)
    lines = [" ".join(rng.choices("abc", k=rng.randint(3, 7))) for _ in range(300)]
    texts = ["\n".join(lines[i : i + 5] + ["", " "]) for i in range(0, 300, 5)] + [None, ""]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs(spark, texts), min_words=5).collect()}
    seen, want = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            words = line.split()
            if not words or not any(words == w or min(len(words), len(w)) >= 5 and _one_word_apart(words, w) for w in seen):
                kept.append(line)
            if words:
                seen.append(words)
        want[i] = None if text is None else "\n".join(kept)
    assert got == want


def test_short_lines_but_for_one_word(spark):
    texts = ["we met at the station\nsee you at noon", "we met at this station\nsee you at ten"]
    got = line_dedup.drop_repeated_lines(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [texts[0], "see you at ten"]


def test_line_dedup_of_very_long_lines(spark):
    words = [str(i % 1000) for i in range(600_000)]
    texts = [" ".join(words), " ".join([*words[:-5], "x", *words[-4:]])]
    got = line_dedup.drop_repeated_lines(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r["n_dropped_lines"] for r in got] == [0, 1]


def _shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_in_a_large_group_of_varied_copies(spark):
    """Copies with more or fewer changed words, cut or not: some similar to the original, some only to each other, some to none."""
    rng = np.random.default_rng(5)
    original = [f"w{k}" for k in rng.integers(0, 400, 160)]
    texts = []
    for k in range(150):
        words = list(original[: rng.integers(110, 161)] if k % 3 == 0 else original)
        for at in rng.integers(0, len(words), rng.integers(0, 14)):
            words[at] = f"v{rng.integers(0, 6)}"
        texts.append(" ".join(words))
    sets = [_shingles(t) for t in texts]
    want = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and want[a] != want[b]:
                low, high = sorted((want[a], want[b]))
                want = [low if w == high else w for w in want]
    assert 3 < len(set(want)) < 120
    got = {r["doc_id"]: r["component_id"] for r in minhash.near_duplicates(docs(spark, texts)).collect()}
    assert [got[k] for k in range(len(texts))] == want


def test_near_duplicates_against_brute_force(spark):
    rng, texts = random.Random(8), [None, "", "one two", "One  TWO", " "]
    for _ in range(15):
        base = prose(rng, rng.choice((6, 30, 200))).split()
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 60))):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in minhash.near_duplicates(docs(spark, texts)).collect()}
    assert got == {i: (len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))}


def test_components_of_chains_rings_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 12)]
    ring = [(20, 25), (25, 21), (21, 30), (30, 20)]
    star = [(40, i) for i in range(41, 45)]
    odd = [(50, 50), (None, 51), (41, 40)]
    found = components.components(spark.createDataFrame(chain + ring + star + odd, "a long, b long")).collect()
    want = {i: 1 for i in range(1, 13)} | {i: 20 for i in (20, 21, 25, 30)} | {i: 40 for i in range(40, 45)}
    assert len(found) == len(want) and dict(map(tuple, found)) == want


def test_vectors_against_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(9)
    bases = rng.standard_normal((8, 16))
    rows = [(i, (bases[i % 8] + rng.standard_normal(16) * 0.08).tolist(), int(i % 2)) for i in range(120)]
    rows += [(200 + i, rows[0][1], 0) for i in range(5)]
    odd = [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] + [1.0] * 15, 0), (303, [None] + [1.0] * 15, 0), (304, rows[0][1], None), (305, [], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    units = np.array([r[1] for r in rows]) / np.linalg.norm([r[1] for r in rows], axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    links = (units @ units.T >= vectors.MIN_COSINE) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    got = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(df).collect()}
    found = sum(got[r[0]]["n_links"] for r in rows)
    assert len(got) == len(rows) + len(odd) and 0.97 * links.sum() <= found <= links.sum()
    assert all(got[r[0]]["n_links"] == 0 and got[r[0]]["kept"] for r in odd)


def test_empty_tables(spark):
    none = docs(spark, ["x"]).limit(0)
    assert minhash.near_duplicates(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert packing.pack(none).count() == 0
    assert quality.judge(none).count() == 0
    labels = spark.createDataFrame([(7, 1, 0), (8, 0, 0)], "doc_id long, quality int, toxic int")
    assert mixing.mixture_rates(none, labels).count() == 0
    assert [r["rate"] for r in mixing.mixture_rates(docs(spark, ["without a label"]), labels).collect()] == [1.0]
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
