"""Removing lines that recur across texts, with varying fields allowed.

Lines are sorted into a tree of fixed depth, as log parsers do: by number of words, then by their
leading words. A leaf has a template of the words that most of its lines have at a position. Lines
that differ from it are grouped again, by those of their words that are most frequent in the leaf at
their position; each group has a template of its own. Lines that match a template found in many
texts are boilerplate. Lines of open fields alone are data and stay.

Texts that share most of their lines are variants of one text. Together they count about once, so that
what only they have in common isn't taken for boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.llm.saved import saved
from closepass.sources.tables import read_table

#: Leading words that lead to a leaf.
DEPTH = 3
#: Share of a line's words that must equal the template's.
LIKENESS = 0.7
#: Differing texts a template must occur in to be dropped.
LEAST_TEXTS = 10

OPEN = "<*>"
_SPACE = r"\x20\x09-\x0D"


def with_open_fields(line: Column) -> Column:
    """A line without outer white space, and with words that hold a digit made open fields."""
    with_digit = rf"(?<![^{_SPACE}])[^{_SPACE}0-9]*+[0-9][^{_SPACE}]*+"
    bare = F.btrim(line, F.lit(" \t\x0b\f\r"))
    return F.when(bare.rlike("[0-9]"), F.regexp_replace(bare, with_digit, OPEN)).otherwise(bare)


def text_lines(texts: DataFrame) -> DataFrame:
    """Lines that have a word, with their place in the text and their leaf.

    One space stands between the words of a line, so the spaces tell their number."""
    spaced = F.translate("line", "\t\x0b\f\r", "    ")
    return (
        texts.select("id_key", "text_key", F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .select("id_key", "text_key", "place", with_open_fields(F.col("line")).alias("line"))
        .filter("line != ''")
        .withColumn("line", F.when(F.contains(spaced, F.lit("  ")), F.regexp_replace(spaced, " {2,}", " ")).otherwise(spaced))
        .withColumn("leaf", F.xxhash64(F.length("line") - F.length(F.translate("line", " ", "")), F.substring_index("line", " ", DEPTH)))
        .withColumn("kind", F.xxhash64("line"))
    )


def matched_lines(kinds: DataFrame, least_texts: int, likeness: float) -> DataFrame:
    """The template that each kind of line matches: `leaf, kind, matched`.

    `kinds` holds `leaf, kind, n, words`. Templates here may still be too rare to be boilerplate."""
    per_word = saved(
        kinds.select("leaf", "n", F.posexplode("words").alias("at", "word")).groupBy("leaf", "at", "word").agg(F.sum("n").alias("n")),
        "words-of-leaves",
    )
    per_place = (
        per_word.groupBy("leaf", "at")
        .agg(F.max(F.struct("n", "word")).alias("top"), F.sum("n").alias("total"))
        .select("leaf", F.struct("at", F.when(2 * F.col("top.n") > F.col("total"), F.col("top.word")).alias("word")).alias("field"))
    )
    templates = per_place.groupBy("leaf").agg(F.sort_array(F.collect_list("field")).getField("word").alias("template"))
    equal = F.size(F.filter(F.zip_with("words", "template", lambda a, b: a == b), lambda same: same))
    judged = saved(
        kinds.filter(F.exists("words", lambda word: word != OPEN))
        .join(templates, "leaf")
        .select("leaf", "kind", "words", (equal >= likeness * F.size("words")).alias("by_leaf")),
        "judged-lines",
    )
    # Enough words of a line to be alike, the most frequent first: lines of one template have these in common.
    enough = F.ceil(likeness * F.col("n_words")).cast("int")
    grouped = (
        judged.filter("not by_leaf")
        .select("leaf", "kind", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word"))
        .join(per_word.filter(F.col("n") >= least_texts), ["leaf", "at", "word"])
        .groupBy("leaf", "kind", "n_words")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("rank"), "at", "word"))).alias("frequent"))
        .filter(F.size("frequent") >= enough)
        .select("leaf", "kind", F.slice("frequent", 1, enough).alias("shared"))
        .select("leaf", "kind", F.xxhash64("leaf", "shared.at", "shared.word").alias("matched"))
    )
    return judged.filter("by_leaf").select("leaf", "kind", F.col("leaf").alias("matched")).unionByName(grouped)


def recurring_lines(texts: DataFrame, least_texts: int, likeness: float) -> DataFrame:
    """Places of the recurring lines of each text: `id_key, text_key, places` (ascending).

    Copies of a text count once: they're not what makes a line boilerplate. Of a text that shares more
    than half of its lines with n texts, each counts as one n-th.
    """
    lines = saved(text_lines(texts), "lines")
    held = saved(lines.select("text_key", "leaf", "kind").distinct(), "lines-of-texts")
    holders = saved(held.groupBy("leaf", "kind").agg(F.count("*").alias("n_texts")), "texts-of-lines")
    leaves = saved(holders.groupBy("leaf").agg(F.sum("n_texts").alias("n")).filter(F.col("n") >= least_texts).select("leaf"), "leaves")
    # Equal lines fold into one row before their words are looked at.
    kinds = saved(
        lines.join(leaves, "leaf")
        .groupBy("leaf", "kind")
        .agg(F.count("*").alias("n"), F.first("line").alias("line"))
        .select("leaf", "kind", "n", F.split("line", " ").alias("words")),
        "line-kinds",
    )
    alike = saved(matched_lines(kinds, least_texts, likeness), "alike-lines")
    found = saved(held.join(alike, ["leaf", "kind"]).select("matched", "text_key").distinct(), "found-templates")
    frequent = saved(found.groupBy("matched").agg(F.count("*").alias("n_alike")).filter(F.col("n_alike") >= least_texts), "frequent-templates")
    shared = saved(
        holders.filter("n_texts > 1")
        .join(alike.join(frequent, "matched"), ["leaf", "kind"], "full")
        .select("leaf", "kind", F.greatest("n_texts", "n_alike").alias("n_texts")),
        "shared-lines",
    )
    variants = (
        held.join(shared, ["leaf", "kind"], "left")
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_list(F.coalesce("n_texts", F.lit(1))), False).alias("n_texts"))
        .select("text_key", F.get("n_texts", F.floor(F.size("n_texts") / 2).cast("int")).alias("variants"))
    )
    common = (
        found.join(frequent, "matched")
        .join(variants, "text_key")
        .groupBy("matched")
        .agg(F.sum(1 / F.col("variants")).alias("n"))
        .filter(F.col("n") > least_texts - 1e-6)
        .select("matched")
    )
    return (
        lines.join(saved(alike.join(common, "matched").select("leaf", "kind"), "common-lines"), ["leaf", "kind"])
        .groupBy("id_key", "text_key")
        .agg(F.array_sort(F.collect_set("place")).alias("places"))
    )


def without_lines(text: Column, places: Column) -> Column:
    """The text without the lines at the given ascending places: what lies between them, joined."""
    lines = F.split(text, "\n")
    cuts = F.concat(F.array(F.lit(-1)), places, F.array(F.size(lines)))
    between = F.transform(
        F.sequence(F.lit(0), F.size(places)),
        lambda k: F.slice(lines, F.get(cuts, k) + 2, F.get(cuts, k + 1) - F.get(cuts, k) - 1),
    )
    return F.array_join(F.flatten(between), "\n")


def drop_recurring_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_texts: int = LEAST_TEXTS,
    likeness: float = LIKENESS,
) -> DataFrame:
    """`docs` with its recurring lines removed from the text column; same rows and columns.

    A text of recurring lines alone becomes empty. What only variants of one text share stays, as a matter
    for near-duplicate removal. Null and empty texts, blank lines and the order of lines stay as they are.
    """
    keys = [F.xxhash64(id_column).alias("id_key"), F.xxhash64(text_column).alias("text_key")]
    places = recurring_lines(docs.select(*keys, F.col(text_column).alias("text")), least_texts, likeness).select(
        F.struct("id_key", "text_key").alias("key"), "places"
    )
    text = docs[text_column]
    cleaned = without_lines(text, places["places"])
    return docs.join(places, F.struct(*keys) == places["key"], "left").select(
        *[
            (F.when(places["places"].isNull(), text).otherwise(cleaned).alias(c) if c == text_column else docs[c])
            for c in docs.columns
        ]
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without lines that recur across documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.length("text").alias("chars_before"), "text")
    return drop_recurring_lines(docs)
