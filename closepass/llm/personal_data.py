"""Finding personal data in texts.

Spans with a fixed form (e-mail and IP addresses, card and phone numbers) are always reported.
So are card and phone numbers within a longer run of
digits that as a whole is neither. Wider patterns propose further spans, which may overlap. Boosted trees judge these by their format
and by the words around them; they are trained on proposals that a fixed form or an assignment
such as `key = "..."` confirms. A threshold, set on held-out proposals, selects what to report. Every proposal counts in one or
the other.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.llm.saved import saved
from closepass.sources.tables import read_table

#: Share of held-out proposals above the threshold that must be confirmed.
PRECISION = 0.9

# The patterns start only where a run of their characters starts, or where the last match ended,
# and extend character by character. So they take linear time and little stack on any text.
_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
FORMS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?=\.{_LABEL})[A-Za-z0-9.-]+?(?<={_LABEL})(?!\.?{_LABEL})",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?=[\x20-]?[0-9])[0-9\x20-]+?(?<=[0-9])(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSALS = {
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{20,}+",
    "number": r"(?<![0-9A-Za-z.])[+(]?[0-9][0-9\x20().-]{5,}[0-9](?![0-9A-Za-z])",
}
#: Usual ways to write a card number, and the longest start of a run that can be a phone number.
PARTS = {
    "part": r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5}|\+(?:[0-9][\x20().-]*+){8,14}[0-9])(?![0-9])",
}
PATTERNS = FORMS | PROPOSALS | PARTS
KINDS = list(PATTERNS)

#: Words near a span that speak for personal data.
CUES = "token|key|secret|passw|pwd|card|phone|tel|mobile|fax|mail|address|account|iban"
_ASSIGNED = rf"(?i)(?:{CUES})[a-z_]*\s{{0,3}}[=:]\s{{0,3}}[\"']?$"

FEATURES = {
    "length": lambda s, before: F.length(s),
    "digits": lambda s, before: F.length(F.regexp_replace(s, "[^0-9]", "")) / F.length(s),
    "capitals": lambda s, before: F.length(F.regexp_replace(s, "[^A-Z]", "")) / F.length(s),
    "separators": lambda s, before: F.length(F.regexp_replace(s, "[A-Za-z0-9]", "")),
    "hexadecimal": lambda s, before: s.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$").cast("int"),
    "plus": lambda s, before: s.startswith("+").cast("int"),
    "bracket": lambda s, before: F.contains(s, F.lit("(")).cast("int"),
    "cue": lambda s, before: before.rlike(f"(?i)(?:{CUES})").cast("int"),
    "assigned": lambda s, before: before.rlike("[=:]\\s{0,3}[\"']?$").cast("int"),
    "sentence": lambda s, before: before.rlike("[a-z,.] $").cast("int"),
}


#: What a text must hold for a pattern to match at all; most texts are spared most patterns.
NEEDS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": "[+]", "secret": "[0-9]", "number": "[0-9]", "part": "[0-9]"}


def find_all(text: Column, kind: str) -> Column:
    """All matches of a kind's pattern, left to right."""
    pattern = PATTERNS[kind]
    return F.when(text.rlike(NEEDS[kind]), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array())


def placed(text: Column, found: Column, kind: str) -> Column:
    """Matches as `start, rank, end, value` in code points; the pieces between them give places."""
    gaps = F.transform(F.split(text, PATTERNS[kind], -1), lambda gap: F.length(gap))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>")
    steps = F.zip_with(found, gaps, lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # The last gap has no match after it.
    listed = F.aggregate(
        F.filter(steps, lambda s: s["value"].isNotNull()),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        add,
        lambda state: state["spans"],
    )
    return F.when(F.size(found) > 0, listed).otherwise(empty)


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit: from the right, every second digit
    counts double, less 9 above 9."""

    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + worth(i))
    return total % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of a form is the real thing."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "part":
        return value.startswith("+") | is_valid("card", value)
    return F.lit(True)


def fixed_forms(kind: str) -> Column:
    """The valid matches of a form; what fails its check is not tried again from elsewhere."""
    return F.filter(placed(F.col("text"), F.col(f"found_{kind}"), kind), lambda s: is_valid(kind, s["value"]))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["rank"] == KINDS.index(kind))).cast("long")


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _within(a: Column, b: Column) -> Column:
    return (a["start"] >= b["start"]) & (a["end"] <= b["end"])


def candidate_spans(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per text its `base` spans, valid `parts` of other runs, and `proposed` spans with the characters before them."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    base = F.concat(*[fixed_forms(kind) for kind in FORMS])
    proposed = F.concat(*[placed(F.col("text"), F.col(f"found_{kind}"), kind) for kind in PROPOSALS])
    return (
        docs.select(F.col(id_column).alias("id"), text.alias("text"))
        .select(
            "id",
            F.xxhash64("id").alias("id_key"),
            F.xxhash64("text").alias("text_key"),
            "text",
            *[find_all(F.col("text"), kind).alias(f"found_{kind}") for kind in KINDS],
        )
        .withColumn("base", F.array_sort(base))
        .withColumn("parts", F.filter(fixed_forms("part"), lambda s: ~F.exists("base", lambda b: _within(s, b))))
        .withColumn(
            "proposed",
            F.transform(
                proposed,
                lambda s: F.struct(
                    s.alias("span"),
                    F.substring(F.col("text"), F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24))).alias("before"),
                    (F.exists("base", lambda b: _overlap(s, b)) | F.exists("parts", lambda b: _overlap(s, b))).alias("known"),
                    F.exists("base", lambda b: _within(s, b)).alias("covered"),
                ),
            ),
        )
        .select("id", "id_key", "text_key", "base", "parts", "proposed")
    )


def lessons(rows: DataFrame) -> DataFrame:
    """All proposals as the trees learn from them: equal ones of a part (`held_out` or not) are one row with their
    number as `weight`."""
    held_out = F.pmod(F.xxhash64("id_key", "text_key", "span.start"), F.lit(3)) == 0
    return rows.groupBy(held_out.alias("held_out"), "label", *FEATURES).agg(F.count("*").cast("double").alias("weight"))


def judged_spans(found: DataFrame) -> DataFrame:
    """Proposals that the trees accept: `id_key, text_key, span`, without those inside a base span."""
    rows = found.select("id_key", "text_key", F.explode("proposed").alias("p")).select(
        "id_key",
        "text_key",
        "p.span",
        (F.col("p.known") | F.col("p.before").rlike(_ASSIGNED)).cast("double").alias("label"),
        "p.covered",
        *[feature(F.col("p.span.value"), F.col("p.before")).cast("double").alias(name) for name, feature in FEATURES.items()],
    )
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    learned = vectors.transform(saved(lessons(rows), "proposals"))
    n, confirmed = learned.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("label"))).first()
    if not confirmed or confirmed == n:
        # Nothing to tell apart: what assignments confirm is reported, the rest isn't.
        return rows.filter("label = 1 and not covered").select("id_key", "text_key", "span")
    trees = GBTClassifier(maxIter=8, maxDepth=3, seed=1, weightCol="weight").fit(learned.filter("not held_out"))
    score = F.floor(100 * vector_to_array("probability")[1])
    scores = trees.transform(learned.filter("held_out")).groupBy(score.alias("score")).agg(
        F.sum(F.col("weight") * F.col("label")).alias("right"), F.sum("weight").alias("n")
    )
    threshold = precise_threshold([tuple(r) for r in scores.collect()])
    return trees.transform(vectors.transform(rows)).filter((score >= threshold) & ~F.col("covered")).select("id_key", "text_key", "span")


def precise_threshold(scores: list[tuple[int, float, float]]) -> int:
    """Lowest score (0 to 100) from which on enough proposals are right; 101 if there's none."""
    best, right, total = 101, 0.0, 0
    for score, more_right, more in sorted(scores, reverse=True):
        right, total = right + more_right, total + more
        if right >= PRECISION * total:
            best = score
    return best


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data of each text: `id, base` (of fixed form) and `spans` (all), arrays of
    `start, rank, end, value` in code points, sorted; `rank` is the place in `KINDS`.

    A span that reaches beyond one of fixed form stands beside it. Null texts count as empty. A row per row of `docs`; repeated rows and null ids get their
    spans like any other. Other columns are ignored.
    """
    found = saved(candidate_spans(docs, id_column, text_column), "personal-data")
    more = judged_spans(found).groupBy("id_key", "text_key").agg(F.collect_set("span").alias("more"))
    further = F.concat("parts", F.coalesce("more", F.array().cast(found.schema["parts"].dataType)))
    added = F.filter(
        further,
        lambda s: ~F.exists(further, lambda o: _overlap(s, o) & (o["end"] - o["start"] > s["end"] - s["start"])),
    )
    return found.join(more, ["id_key", "text_key"], "left").select(
        "id", "base", F.array_sort(F.concat("base", added)).alias("spans")
    )


def span_list(spans: Column) -> Column:
    """`kind:start:end` of each span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        *[count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in FORMS],
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )
