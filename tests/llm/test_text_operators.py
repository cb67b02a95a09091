"""Spelling variants, fill-in-the-middle and personal data against plain versions; all texts and personal data are made up for the tests."""

import hashlib
import itertools
import random
import re
import zlib

from pyspark.sql import functions as F

from skylane.llm import fill_in_middle, personal_data, queries, spelling

DOCS = "doc_id long, text string, n string, made string, personal string, word string"


def docs(spark, rows):
    """Documents with columns whose names clash with added ones."""
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in rows], DOCS)


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def _variants(rows, min_length, min_count):
    counts = {}
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] = counts.get(run, 0) + 1
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_spelling_variants_against_brute_force(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abÄé", k=rng.randint(3, 8))) for _ in range(250)] + ["Straße", "STRASSE", "strasse", "KelvinK", "x" * 3000, "x" * 2999]
    rows = [(i, " ".join(rng.choices(words, k=40)) + rng.choice((".", "1", "\n"))) for i in range(60)] + [(60, None), (61, ""), (62, "1 2"), (63, "a"), (63, "a")]
    rows += [(70, " ".join(words[-2:] * 3))]
    for shortest in (5, 1):
        got = spelling.spelling_variants(docs(spark, rows), min_length=shortest)
        assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        assert {tuple(r) for r in got.collect()} == _variants(rows, shortest, 3)


def test_no_words(spark):
    assert spelling.spelling_variants(docs(spark, [(1, None), (2, "one two")])).count() == 0
    assert spelling.spelling_variants(docs(spark, [(1, "x")]).limit(0)).count() == 0


def _example(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_against_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "BATCH_BYTES", 500)
    rng = random.Random(2)
    parts = ["word", "é", " ", " ", "\n\t", "😀x", "<P", ">", "<", "M>", "\x1c", "\x00"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 60)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, " "), (303, "a <P> b"), (304, "<<M>>"), (None, "no id here"), (5, rows[5][1]), (306, "long é " * 5000)]
    made = fill_in_middle.fill_in_middle(docs(spark, rows))
    assert made.columns == ["doc_id", "text", "n", "made", "personal", "word", "n_", "form", "prefix_chars", "middle_chars", "output"]
    got = made.withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["n_"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == _example(r["doc_id"], r["text"])
        assert r["back"] == (r["text"] or "")
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs(spark, rows[:1]).limit(0)).count() == 0


EXACT = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
)


def _is_exact(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and doubled % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_in_exact_formats(spark, scratch_dir):
    rng = random.Random(3)
    parts = ["a.b", "@", "x-y", ".", "com", "_", " ", "12", "255", "1.2.3.4", "+", "(", ")", "-", "4111 1111 1111 1111", "4111111111111112", "é😀", "\n", "0"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 40)))) for i in range(500)] + [(600, None), (601, ""), (602, "a@b.c@d.e"), (603, "a@b.com_x@y.org"), (604, "0001.2.3.4 256.1.1.1")]
    rows += [(605, rows[0][1]), (0, rows[0][1]), (606, "x@" + ".y" * 20_000), (607, "9" * 30_000), (608, "a" * 30_000)]
    docs(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    got = queries.personal_spans(spark, scratch_dir).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        text = texts[r["doc_id"]] or ""
        want = [(kind, m.start(), m.end()) for kind, pattern in EXACT for m in re.finditer(pattern, text) if _is_exact(kind, m[0])]
        listed = [f"{k}:{a}:{b}" for k, a, b in want]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest(), text
        assert [r[f"n_{kind}"] for kind, _ in EXACT] == [sum(k == kind for k, _, _ in want) for kind, _ in EXACT]
        assert r["spans"].split(",")[: len(listed)] == (listed or r["spans"].split(",")[:0])


def test_learned_personal_data(spark):
    model = personal_data.train(spark)
    score = personal_data._chosen(personal_data.made_up_spans(spark, 1_000, seed=99), model, ["key"])
    found = score.groupBy("key.personal").count().collect()
    found = {r["personal"]: r["count"] for r in found}
    there = personal_data.made_up_spans(spark, 1_000, seed=99).where("key.personal").select("key").distinct().count()
    assert found[True] >= 0.9 * there and found.get(False, 0) <= 0.03 * found[True]

    rows = [(1, "Ask Ann, phone ###-201-3344, or jo(at)mail.example; order 1234567890 is late".replace("###", "555")), (2, "mail a@b.example, mobile 555 201 3344"), (3, None)]
    out = personal_data.find_personal_data(docs(spark, rows), model)
    assert out.columns[-1] == "personal_"
    got = {r["doc_id"]: r["t"] for r in out.select("doc_id", personal_data.redacted(F.col("text"), F.col("personal_")).alias("t")).collect()}
    assert got == {1: "Ask Ann, phone <number>, or <spelled>; order 1234567890 is late", 2: "mail <email>, mobile <number>", 3: None}


def test_personal_data_of_empty_tables(spark):
    model = personal_data.train(spark, 400)
    assert personal_data.find_personal_data(docs(spark, [(1, "x")]).limit(0), model).count() == 0
    assert [r["personal_"] for r in personal_data.find_personal_data(docs(spark, list(itertools.repeat((1, "x"), 2))), model).collect()] == [[], []]
