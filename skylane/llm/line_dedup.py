"""Dropping lines that an earlier line repeats, exactly or but for one word.

Every line stands for its sequence of words. Two lines are one word apart if one word was inserted, removed or
replaced in place; a word that moved is no such edit. Taking that word out of each leaves equal sequences. So each line emits, as hashed keys, itself and
all its variants with one word removed; equal keys meet, the actual words are compared,
and the earliest line stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylane.llm.common import broadcast_if_few, free_name, staged

SPACE = " \t\n\x0b\f\r"
# Shorter lines are often one word apart by chance.
MIN_WORDS = 5


def _words(line: Column) -> Column:
    return F.split(F.btrim(line, F.lit(SPACE)), r"[\x20\x09-\x0D]+")


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, words`` of every line with a word; line numbers count from 0."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.btrim("line", F.lit(SPACE)) != "").select("doc_id", "line_no", _words(F.col("line")).alias("words"))


def _halves(words: Column, n: Column) -> Column:
    """Hashes of the halves that a one-word edit leaves alone, for partners as long or one word longer or shorter."""
    keys = []
    for length in (n, n - 1):
        half = F.floor(length / 2).cast("int")
        keys += [F.xxhash64(F.lit("head"), length, F.slice(words, 1, half)), F.xxhash64(F.lit("tail"), length, F.slice(words, n - (length - half) + 1, length - half))]
    return F.array(*keys)


def _at(word: Column, position: Column) -> Column:
    return F.xxhash64(word, position)


def _hashes(words: Column) -> dict[str, Column]:
    """Hash of the whole line, and of the line with each word counted one position earlier."""
    total = lambda shift: F.aggregate(F.transform(words, lambda w, i: _at(w, i + shift)), F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))
    return {"whole": total(1), "shifted": total(0)}


def _variants(lines: DataFrame) -> DataFrame:
    """``at, removed, variant``: each line's hash with the word at ``removed`` taken out, and whole (removed = 0).

    The hash is the exclusive or of one number per word and position, which no line is too long for;
    running ones give that of every variant in one pass, later words counting one position earlier.
    """
    words = lines.select("at", "shifted", F.posexplode("words").alias("i", "word"))
    running = Window.partitionBy("at").orderBy("i")
    own, earlier = _at(F.col("word"), F.col("i") + 1), _at(F.col("word"), F.col("i"))
    variant = F.bit_xor(own).over(running).bitwiseXOR(own).bitwiseXOR(F.col("shifted")).bitwiseXOR(F.bit_xor(earlier).over(running))
    removed = words.select("at", (F.col("i") + 1).alias("removed"), variant.alias("variant"))
    return removed.unionByName(lines.select("at", F.lit(0).alias("removed"), F.col("whole").alias("variant")))


def _without(words: Column, removed: Column) -> Column:
    """The words but the one at ``removed``; all of them for 0."""
    rest = F.concat(F.slice(words, 1, F.greatest(removed - 1, F.lit(0))), F.slice(words, removed + 1, F.size(words)))
    return F.when(removed == 0, words).otherwise(rest)


def near_repeats(lines: DataFrame) -> DataFrame:
    """``at`` of each line that is one word apart from an earlier one, for distinct lines ``at, words, whole, shifted``.

    Only the earliest line of a key is compared: all lines with the same word position removed are
    one word apart from each other, and one text at most is a key's whole line. So
    the number of pairs grows with the keys, however many lines share one.
    """
    variants = staged(_variants(lines), "line-variants")
    whole, cut = variants.where("removed = 0"), variants.where("removed > 0")
    by_place = cut.groupBy("variant", "removed").agg(F.min("at").alias("earlier"), F.count(F.lit(1)).alias("n")).where("n > 1")
    by_variant = cut.groupBy("variant").agg(F.min(F.struct("at", "removed")).alias("first"))
    pairs = (
        cut.join(by_place, ["variant", "removed"]).select("at", "removed", "earlier", F.col("removed").alias("earlier_removed"))
        .unionByName(whole.join(by_variant, "variant").select("at", "removed", F.col("first.at").alias("earlier"), F.col("first.removed").alias("earlier_removed")))
        .unionByName(
            cut.join(whole.select("variant", F.col("at").alias("earlier")), "variant").select("at", "removed", "earlier", F.lit(0).alias("earlier_removed"))
        )
        .where("earlier < at")
        .dropDuplicates(["at", "earlier"])
    )
    texts = lines.select(F.col("at").alias("earlier"), F.col("words").alias("earlier_words"))
    return (
        pairs.join(lines.select("at", "words"), "at")
        .join(texts, "earlier")
        .where(_without(F.col("words"), F.col("removed")) == _without(F.col("earlier_words"), F.col("earlier_removed")))
        .select("at")
        .distinct()
    )


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, dropped``: the sorted numbers of the lines that an earlier line repeats."""
    words, n = F.col("words"), F.size("words")
    lines = staged(
        _lines(docs).select(
            F.struct("doc_id", "line_no").alias("at"),
            F.xxhash64(words).alias("h1"),
            F.hash(words).alias("h2"),
            F.when(n >= min_words, _halves(words, n)).alias("halves"),
        ),
        "lines",
    )
    firsts = staged(lines.groupBy("h1", "h2").agg(F.min(F.struct("at", "halves")).alias("first"), F.count(F.lit(1)).alias("n")).select("h1", "h2", "first.*", "n"), "line-firsts")
    # A line has a partner one word away only if another line shares an untouched half with it.
    halves = firsts.where("halves IS NOT NULL").select("at", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    likely = broadcast_if_few(staged(halves.join(shared, "half", "left_semi").select("at").distinct(), "line-candidates"))
    texts = _lines(docs).select(F.struct("doc_id", "line_no").alias("at"), "words").join(likely, "at", "left_semi")
    near = near_repeats(staged(texts.dropDuplicates(["at"]).withColumns(_hashes(words)), "line-texts"))
    leaving = firsts.join(near.withColumn("near", F.lit(True)), "at", "left").where("near OR n > 1")
    drops = lines.join(leaving.select("h1", "h2", F.col("at").alias("first"), "near"), ["h1", "h2"]).where("near OR at != first")
    return drops.groupBy("at.doc_id").agg(F.array_sort(F.collect_set("at.line_no")).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``, and the count ``n_dropped_lines``.

    A line goes if an earlier one (by doc_id, then line number) has the same words, or if both have at
    least ``min_words`` words and are one word inserted, removed or replaced apart; whether
    that earlier line itself stays doesn't matter. White space between words is ignored, and lines
    without words always stay. Null and empty texts stay as they are. Rows with the same doc_id are
    copies of one document and lose the same lines; rows with a null doc_id are one document too.
    A column named ``n_dropped_lines`` is replaced.
    """
    drops = staged(repeated_lines(docs.select("doc_id", "text"), min_words), "line-drops")
    few = drops.agg(F.coalesce(F.sum(F.size("dropped") + 10), F.lit(0))).first()[0] <= 10_000_000
    owner, numbers = free_name(docs, "drop_doc_id"), free_name(docs, "drop_lines")
    drops = drops.select(F.col("doc_id").alias(owner), F.col("dropped").alias(numbers))
    joined = docs.join(F.broadcast(drops) if few else drops, docs["doc_id"].eqNullSafe(F.col(owner)), "left")
    lines, dropped = F.split(docs["text"], "\n"), F.col(numbers)
    # The lines between two dropped ones are copied as a slice.
    kept = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.size(dropped)),
            lambda k: F.slice(
                lines,
                F.when(k == 0, 0).otherwise(F.get(dropped, k - 1) + 1) + 1,
                F.coalesce(F.get(dropped, k), F.size(lines)) - F.when(k == 0, 0).otherwise(F.get(dropped, k - 1) + 1),
            ),
        )
    )
    text = F.when(dropped.isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias("text") if c == "text" else docs[c] for c in docs.columns if c != "n_dropped_lines"]
    return joined.select(*columns, F.coalesce(F.size(dropped), F.lit(0)).alias("n_dropped_lines"))
