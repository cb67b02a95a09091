"""Personal data in texts: generators propose spans, boosted trees choose among them.

Patterns find everything that might be an address, a number of a person or a card. Spans in an exact format are
always reported. Of the others, trees trained on made-up sentences weigh format and context,
and only those above a threshold, calibrated on sentences kept out of the training, are added.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylane.llm.common import broadcast_if_few, free_name, staged

EXACT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*EXACT_KINDS, "number", "spelled")
# Kind proposed, pattern, and a sign without which a text has no match. Repetitions never give back what they took, so
# time grows with the text's length alone.
GENERATORS = (
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    ("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "."),
    ("card", r"[0-9](?:[\x20-]?[0-9]){6,}+", ""),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
    ("number", r"\([0-9]{2,5}\)[\x20-]?[0-9](?:[\x20.-]?[0-9]){4,}+", "("),
    ("spelled", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)*+", "at"),
)
CONTEXT = 32
# Words before a number that tell what it is.
WORDS = {
    "call": "phone|tel|mobile|cell|call|fax|ring|dial|text|telefon|handy|anruf|móvil|llamar|portable|appel",
    "person": "ssn|social security|passport|id card|identity|licence|license|patient|member|ausweis|steuer|dni|pasaporte|sécu|insurance",
    "bank": "card|visa|credit|debit|account|iban|konto|cuenta|tarjeta|compte|carte",
    "thing": "isbn|version|order|item|part|model|build|invoice|ticket|page|serial|sku|article|row|total|population|budget|price|hash|commit|id =",
}


def _luhn(digits: Column) -> Column:
    """Whether a number of at most 19 digits ends in its right check digit."""
    from_right = F.reverse(digits)

    def add(total: Column, k: Column) -> Column:
        d = F.substring(from_right, k, F.lit(1)).cast("int")
        return total + F.when(k % 2 == 1, d).when(d > 4, d * 2 - 9).otherwise(d * 2)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def _exact(kind: Column, value: Column, digits: Column) -> Column:
    """Whether a proposed span has its kind's full format."""
    n = F.char_length(digits)
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", value.rlike(r"\A0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}\z"))
        .when(kind == "card", F.when(n.between(16, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", n.between(8, 15))
        .otherwise(False)
    )


def proposals(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, kind, start, end, exact, value, before, after`` of every span that a generator finds in ``text``.

    ``keys`` tell the rows of ``texts`` apart. Places count code points from 0, ends exclusive. A text splits into the
    parts between matches; their lengths, summed up, give the places.
    """
    text, none = F.col("text"), F.array().cast("array<string>")
    has = lambda sign: F.contains(text, F.lit(sign)) if sign else F.lit(True)
    found = texts.select(*keys, "text", *[F.when(has(sign), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(none).alias(f"found_{kind}") for kind, pattern, sign in GENERATORS])
    found = found.where(" OR ".join(f"size(found_{kind}) > 0" for kind, _, _ in GENERATORS))
    parts = found.select(*keys, *[F.col(f"found_{k}") for k, _, _ in GENERATORS], *[F.when(F.size(f"found_{k}") > 0, F.split("text", p, -1)).alias(f"parts_{k}") for k, p, _ in GENERATORS])

    def listed(kind: str) -> Column:
        values, between = F.col(f"found_{kind}"), F.col(f"parts_{kind}")
        together = F.arrays_zip(values.alias("value"), F.slice(between, 1, F.size(values)).alias("gap"), F.slice(between, 2, F.size(values)).alias("next"))
        rows = F.transform(
            together,
            lambda z, i: F.struct(
                F.lit(kind).alias("kind"), i.alias("i"), z["value"].alias("value"), F.char_length(z["gap"]).alias("gap"), F.right(z["gap"], F.lit(CONTEXT)).alias("before"), F.left(z["next"], F.lit(CONTEXT)).alias("after")
            ),
        )
        return F.when(between.isNotNull(), rows).otherwise(F.array().cast("array<struct<kind:string,i:int,value:string,gap:int,before:string,after:string>>"))

    rows = parts.select(*keys, F.explode(F.concat(*[listed(kind) for kind, _, _ in GENERATORS])).alias("p")).select(*keys, "p.*")
    so_far = Window.partitionBy(*keys, "kind").orderBy("i")
    length = F.char_length("value")
    rows = rows.withColumn("end", F.sum(F.col("gap") + length).over(so_far).cast("int"))
    return rows.select(*keys, "kind", (F.col("end") - length).alias("start"), "end", _exact(F.col("kind"), F.col("value"), F.regexp_replace("value", "[^0-9]", "")).alias("exact"), "value", "before", "after")


def _features(spans: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numbers that describe each span's format and context, and their names."""
    value, before, after = F.col("value"), F.lower("before"), F.lower("after")
    groups = F.split(F.regexp_replace(value, "^[^0-9]+|[^0-9]+$", ""), "[^0-9]+")
    columns = {f"is_{kind}": F.col("kind") == kind for kind in KINDS} | {
        "length": F.char_length(value),
        "digits": F.char_length(F.regexp_replace(value, "[^0-9]", "")),
        "groups": F.size(groups),
        "first": F.char_length(groups[0]),
        "last": F.char_length(F.element_at(groups, -1)),
        "spaces": F.char_length(F.regexp_replace(value, "[^ ]", "")),
        "dashes": F.char_length(F.regexp_replace(value, "[^-]", "")),
        "dots": F.char_length(F.regexp_replace(value, "[^.]", "")),
        "zero": value.startswith("0"),
        "joined": before.rlike(r"[\p{L}0-9_=/#\"'$€.-]$") | after.rlike(r"^[\p{L}0-9_=/\"'€%]"),
    }
    columns |= {f"near_{name}": before.rlike(rf"(?<!\p{{L}})({words})\P{{L}}*(\p{{L}}{{1,6}}\P{{L}}*)?$") for name, words in WORDS.items()}
    return spans.withColumns({f"x_{name}": c.cast("double") for name, c in columns.items()}), [f"x_{name}" for name in columns]


# Made-up sentences, each with one span that isn't in an exact format; # stands for a digit. None holds real data.
PERSONAL = (
    "Call me: ### ### ####", "phone ###-###-####.", "Tel. (0##) ### ## ##", "my mobile is 0### #######, thanks", "Fax: ###-####-###", "Telefon 0##-########", "reach us by phone at (###) ###-####",
    "please ring ### ####### today", "mi móvil ### ### ###", "SSN ###-##-####", "social security number: ### ## ####", "passport no ########", "patient number ###-###-###", "Ausweis Nr. #########",
    "credit card #### #### #### ###", "account ##########", "Konto ########", "write to jo##.doe (at) mail##.example", "mail ann##[at]post.example now", "contact x##(at)host(dot)example", "the number (0###) #### ### is hers", "dial (##) ####-####",
)
HARMLESS = (
    "isbn ###-#-##-######-#", "version #######", "order ##########", "the total was ######### units", "in the years 19##-20## and later", "item ###-###-####", "build ####.##.##.####", "part ########## fits", "invoice ####-######", "commit #######", "id = ##########",
    "population ########", "between ## ## ## ## ## and more", "the code a########", "see page ### ### ###", "model ###-####-###", "a budget of #########", "ticket #######", "hash = \"#########", "numbers ################ in a row", "row ####-##-## ##", "the sum ### ### ###", "we met (at)noon",
    "version #.#.###.####", "then ########### times", "lines ####### and more", "##-##-#### ##", "x=########,", "it had ####-#### of them", "serial ### ### ####",
)


@dataclass
class SpanModel:
    trees: GBTClassificationModel
    threshold: float


def made_up_spans(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """``key, personal`` and the proposals of ``n`` made-up sentences."""
    draw = lambda *salt: F.pmod(F.xxhash64(F.lit(seed), "id", *salt), F.lit(1 << 30))
    patterns = F.array(*[F.lit(p) for p in PERSONAL + HARMLESS])
    rows = spark.range(n).select("id", draw(F.lit("pattern")).alias("k")).select("id", (F.col("k") % len(PERSONAL + HARMLESS)).cast("int").alias("k"))
    rows = rows.select("id", "k", F.split(F.get(patterns, F.col("k")), "").alias("signs"))
    filled = F.array_join(F.transform("signs", lambda c, i: F.when(c == "#", (draw(i) % 10).cast("string")).otherwise(c)), "")
    some = F.array(*[F.lit(w) for w in ("So", "Then, as before,", "And", "Note:", "Hier", "Ici", "", "They said that")])
    lead = F.get(some, (draw(F.lit("lead")) % 8).cast("int"))
    texts = rows.select(F.struct("id", (F.col("k") < len(PERSONAL)).alias("personal")).alias("key"), F.concat(lead, F.lit(" "), filled, F.lit(" and so on.")).alias("text"))
    return proposals(texts, ["key"]).where("NOT exact")


def train(spark: SparkSession, n_sentences: int = 3_000, precision: float = 0.98, seed: int = 12) -> SpanModel:
    """Boosted trees fitted on three quarters of ``n_sentences`` made-up sentences; the rest sets the threshold.

    That is the lowest score, in steps of 0.01 from 0.5, above which at least ``precision`` of the spans kept out are personal.
    """
    spans, names = _features(made_up_spans(spark, n_sentences, seed))
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(spans)
    rows = staged(rows.select("key.id", F.col("key.personal").cast("double").alias("label"), "features").coalesce(1), "personal-data-training")
    trees = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.5, seed=seed).fit(rows.where("id % 4 != 0"))
    score = F.floor(vector_to_array("probability")[1] * 100).cast("int")
    steps = trees.transform(rows.where("id % 4 = 0")).groupBy(score.alias("score")).agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("score")).collect()
    threshold, right, n = 1.0, 0.0, 0
    for step in steps:  # at most 101 rows
        right, n = right + step["right"], n + step["n"]
        if step["score"] >= 50 and right >= precision * n:
            threshold = step["score"] / 100
    return SpanModel(trees, threshold)


def _chosen(spans: DataFrame, model: SpanModel, keys: Sequence[str]) -> DataFrame:
    """Of spans that aren't exact, those that the trees take for personal; overlapping ones become one."""
    rows, names = _features(spans.where("NOT exact"))
    scored = model.trees.transform(VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    taken = scored.where(vector_to_array("probability")[1] >= model.threshold).select(*keys, "start", "end", (F.col("kind") == "spelled").alias("spelled"))
    before = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    parted = taken.withColumn("new", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int")).withColumn("place", F.sum("new").over(before))
    merged = parted.groupBy(*keys, "place").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("spelled").alias("spelled"))
    return merged.select(*keys, F.when(F.col("spelled"), "spelled").otherwise("number").alias("kind"), "start", "end", F.lit(False).alias("exact"))


SPAN = "struct<rank:int,start:int,end:int,kind:string>"


def _uncovered(learned: Column, exact: Column) -> Column:
    """The parts of ``learned`` spans that no exact one covers, where a few code points are left."""

    def cut(span: Column) -> Column:
        over = F.array_sort(F.transform(F.filter(exact, lambda e: (e["start"] < span["end"]) & (span["start"] < e["end"])), lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end"))))
        part = lambda i: F.struct(span["rank"].alias("rank"), F.when(i == 0, span["start"]).otherwise(F.get(over, i - 1)["end"]).alias("start"), F.coalesce(F.get(over, i)["start"], span["end"]).alias("end"), span["kind"].alias("kind"))
        return F.filter(F.transform(F.sequence(F.lit(0), F.size(over)), part), lambda p: p["end"] - p["start"] >= 6)

    return F.flatten(F.transform(learned, cut))


def find_personal_data(docs: DataFrame, model: SpanModel | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) of ``docs`` (with ``text``) and ``personal``, the spans of personal data.

    Each span has ``rank, start, end, kind``; they are sorted by kind in the order of KINDS, then by place (code points, end exclusive).
    Exact formats (EXACT_KINDS) are always among them; ``number`` and ``spelled`` are those that the trees add. Null and
    empty texts have none. Equal texts are looked at once, however many rows hold them. A column named ``personal`` keeps its name, and the
    added one gets an underscore.
    """
    model = model or train(docs.sparkSession)
    keep, out = list(keep or docs.columns), free_name(docs, "personal")
    h1, h2 = F.xxhash64("text"), F.xxhash64(F.lit(1), "text")
    texts = docs.where("text IS NOT NULL").select(h1.alias("h1"), h2.alias("h2"), F.monotonically_increasing_id().alias("row"), "text")
    spans = staged(proposals(texts, ["h1", "h2", "row"]).where("exact OR length(regexp_replace(value, '[^0-9]', '')) >= 7 OR kind = 'spelled'"), "personal-data-proposals")
    first = spans.groupBy("h1", "h2").agg(F.min("row").alias("row"))
    spans = staged(spans.join(first, ["h1", "h2", "row"], "left_semi"), "personal-data-spans")
    both = spans.where("exact").select("h1", "h2", "kind", "start", "end", "exact").unionByName(_chosen(spans, model, ["h1", "h2"]))
    rank = F.array_position(F.lit(list(KINDS)), F.col("kind")).cast("int")
    span = F.struct(rank.alias("rank"), "start", "end", "kind")
    lists = both.groupBy("h1", "h2").agg(F.collect_list(F.when(F.col("exact"), span)).alias("exact"), F.collect_list(F.when(~F.col("exact"), span)).alias("learned"))
    lists = staged(lists.select("h1", "h2", F.array_sort(F.concat("exact", _uncovered(F.col("learned"), F.col("exact")))).alias("spans")), "personal-data")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), h1.alias("h1"), h2.alias("h2"))
    few = lists.agg(F.coalesce(F.sum(F.size("spans") + 5), F.lit(0))).first()[0] <= 1_000_000
    found = rows.join(F.broadcast(lists) if few else lists, ["h1", "h2"], "left")
    return found.select("row.*", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias(out))


def redacted(text: Column, personal: Column) -> Column:
    """``text`` with each span of ``personal`` replaced by its kind in angle brackets; of overlapping spans the first stays visible as such."""
    spans = F.array_sort(F.transform(personal, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def put(so_far: Column, s: Column) -> Column:
        between = F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"])
        mark = F.when(s["start"] >= so_far["at"], F.concat(between, F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.concat(so_far["done"], mark).alias("done"), F.greatest(so_far["at"], s["end"]).alias("at"))

    return F.aggregate(spans, start, put, lambda end: F.concat(end["done"], F.substring(text, end["at"] + 1, F.char_length(text))))
