"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight; within a source, the
smallest keys come first (Efraimidis and Spirakis). A source whose target exceeds its size
gives whole epochs, then the documents of smallest keys up to the words still wanted. A document
larger than the words still missing at its turn is passed over, and later ones that fit are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closepass.llm.saved import saved
from closepass.llm.words import word_count
from closepass.sources.tables import read_table

#: A source's target is at most this many times its size.
MOST_EPOCHS = 3
#: Documents that one task puts in order.
BLOCK_ROWS = 20_000


def quality_weight(text: Column) -> Column:
    """Between 0.5 and 1: falls with the share of symbols that prose seldom has."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>{}=_~^\\", ""))
    return F.coalesce(1 - F.least(F.lit(0.5), 2 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(0.5))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share the sum of all sizes among sources: `source, source_size` and `target`.

    Sources by code point, null last, weigh 1, 2, 3 and again from 1. None gets more than
    `MOST_EPOCHS` times its size; what it can't take goes to the others by weight. So a target
    is the smaller of that cap and weight times one common level. Going through the sources
    by cap per weight, the level is what remains over the weights that remain, as soon as that is
    below the next source's cap. The table has a row per source, which one task can order.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("cap_per_weight", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
        .withColumn("cap", MOST_EPOCHS * F.col("source_size"))
        .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
        .withColumn("rest", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
        .withColumn("level", F.col("rest") / F.sum("weight").over(onward))
        .withColumn("level", F.first(F.when(F.col("level") <= F.col("cap_per_weight"), F.col("level")), True).over(whole))
        .withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")))
        .select("source", "source_size", "n_docs", "target")
    )


def levels_of_block(missing: Column, level: Column, documents: Column, block: Column) -> Column:
    """Goes through a block's documents (`place, size`, in order) and takes each that fits.

    Returns `missing` after the block and `levels`: from each `block, place` on, documents of at most
    `level` words are taken. A level ends at the first document that it admits but that doesn't fit."""

    def level_from(block: Column, place: Column, level: Column) -> Column:
        return F.array(F.struct(block.cast("int").alias("block"), place.cast("int").alias("place"), level.cast("double").alias("level")))

    def step(state: Column, document: Column) -> Column:
        fits = document["size"] <= state["missing"]
        ends = ~fits & (document["size"] <= state["level"])
        return F.struct(
            F.when(fits, state["missing"] - document["size"]).otherwise(state["missing"]).alias("missing"),
            F.when(ends, state["missing"]).otherwise(state["level"]).alias("level"),
            F.when(ends, F.concat(state["levels"], level_from(block, document["place"], state["missing"])))
            .otherwise(state["levels"])
            .alias("levels"),
        )

    none = F.array().cast("array<struct<block:int,place:int,level:double>>")
    start = F.struct(missing.cast("double").alias("missing"), level.cast("double").alias("level"), none.alias("levels"))
    return F.aggregate(
        documents,
        start,
        step,
        lambda end: F.struct(
            end["missing"].alias("missing"), F.concat(end["levels"], level_from(block + 1, F.lit(0), end["missing"])).alias("levels")
        ),
    )


def admitted_sizes(placed: DataFrame, targets: DataFrame) -> DataFrame:
    """Up to which size documents are taken, by place in the order: `of_source, block, place, level`.

    Blocks that fit as a whole are only added up. Each round goes through the next block of every source
    that holds a document too large for the words still missing, until all that's left fits or nothing does.
    """
    sizes = saved(placed.groupBy("source", "block", "size").agg(F.count("*").alias("n")), "sizes-of-blocks")
    state = targets.select("of_source", F.lit(0).alias("from_block"), F.col("wanted").cast("double").alias("missing"))
    levels = state.select("of_source", F.lit(0).alias("block"), F.lit(0).alias("place"), F.col("missing").alias("level"))
    so_far = Window.partitionBy("of_source").orderBy("block")
    while True:
        fitting = (F.col("block") >= F.col("from_block")) & (F.col("size") <= F.col("missing"))
        full = saved(
            sizes.join(state, F.col("source").eqNullSafe(F.col("of_source")) & fitting)
            .groupBy("of_source", "missing", "block")
            .agg(F.sum(F.col("size") * F.col("n")).alias("words"))
            .withColumn("upto", F.sum("words").over(so_far))
            .filter(F.col("upto") > F.col("missing"))
            .groupBy("of_source", F.col("missing").alias("level"))
            .agg(F.min(F.struct("block", (F.col("missing") - F.col("upto") + F.col("words")).alias("missing"))).alias("next"))
            .select("of_source", "level", F.col("next.block").alias("in_block"), "next.missing"),
            "full-blocks",
        )
        if full.isEmpty():
            return levels
        in_block = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("in_block")) & (F.col("size") <= F.col("level"))
        passed = saved(
            placed.select("source", "block", "place", "size")
            .join(full, in_block)
            .groupBy("of_source", "in_block", "level", "missing")
            .agg(F.array_sort(F.collect_list(F.struct("place", "size"))).alias("documents"))
            .select("of_source", "in_block", levels_of_block(F.col("missing"), F.col("level"), F.col("documents"), F.col("in_block")).alias("end")),
            "passed-blocks",
        )
        levels = levels.unionByName(passed.select("of_source", F.inline("end.levels")))
        state = passed.select("of_source", (F.col("in_block") + 1).alias("from_block"), "end.missing")


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document: `id, source, size, source_size, target, copies`.

    Sizes are in words; `size * copies` summed over a source comes near its target. Documents
    are taken whole, in the order of keys, as far as they fit. One whose size is closest to the words still
    missing joins last if that helps. Keys depend on ids only, so reruns agree. Null and empty
    texts have size 0; rows with a null source form a source; rows with equal ids draw equal
    keys and are taken or left one by one. Other columns are ignored.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column), 11) + 0.5) / float(1 << 53)
    sized = saved(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            word_count(F.col(text_column)).alias("size"),
            (-F.log(uniform) / quality_weight(F.col(text_column))).alias("key"),
        ),
        "sized-documents",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = saved(
        source_targets(sizes)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("wanted", F.col("target") - F.col("epochs") * F.col("source_size")),
        "targets",
    ).withColumnRenamed("source", "of_source")

    # Blocks in the order of keys: keys of documents of weight 1 spread evenly over them.
    blocks = F.ceil(F.col("n_docs") / BLOCK_ROWS)
    keyed = sized.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).withColumn(
        "block", F.floor((1 - F.exp(-F.col("key"))) * blocks).cast("int")
    )
    in_block = Window.partitionBy("of_source", "block").orderBy("key", "id", "size")
    ordered = saved(
        keyed.withColumn("place", F.row_number().over(in_block)).select(
            "id", "source", "size", "source_size", "target", "epochs", "wanted", "block", "place"
        ),
        "ordered-documents",
    )
    levels = (
        admitted_sizes(ordered, targets)
        .groupBy("of_source")
        .agg(F.array_sort(F.collect_list(F.struct("block", "place", "level"))).alias("levels"))
    )
    begun = F.filter("levels", lambda l: (l["block"] < F.col("block")) | ((l["block"] == F.col("block")) & (l["place"] <= F.col("place"))))
    placed = saved(
        ordered.join(levels, F.col("source").eqNullSafe(F.col("of_source")))
        # Empty documents fit anywhere, but not into a source that whole epochs have filled.
        .withColumn("fits", (F.col("size") <= F.element_at(begun, -1)["level"]) & ((F.col("wanted") > 0) | (F.col("epochs") == 0)))
        .drop("of_source", "levels"),
        "placed-documents",
    )
    got = placed.groupBy("source").agg(F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0)).alias("got"))
    # Where taking may stop in favour of a closing document: where a level ended, and after the last document.
    after_all = F.struct(F.lit(2**31 - 1).alias("block"), F.lit(0).alias("place"), (F.col("wanted") - F.col("got")).alias("level"))
    stops = (
        levels.join(targets.select(F.col("of_source").alias("t"), "wanted"), F.col("of_source").eqNullSafe(F.col("t")))
        .join(got, F.col("of_source").eqNullSafe(F.col("source")))
        .select("of_source", (F.col("wanted") - F.col("got")).alias("missing"), F.concat(F.slice("levels", 2, 2**31 - 1), F.array(after_all)).alias("stops"))
    )
    # A document can close the mix at a stop before which it isn't taken. Of equally near ones, the latest stop counts.
    free = F.filter("stops", lambda l: ~F.col("fits") | (l["block"] < F.col("block")) | ((l["block"] == F.col("block")) & (l["place"] <= F.col("place"))))
    nearest = F.array_min(
        F.transform(free, lambda l: F.struct(F.abs(F.col("size") - l["level"]).alias("off"), (-l["block"]).alias("b"), (-l["place"]).alias("p")))
    )
    closing = (
        placed.join(stops, F.col("source").eqNullSafe(F.col("of_source")))
        .select("of_source", "missing", "block", "place", nearest.alias("stop"))
        .filter("stop.off < missing")
        .groupBy("of_source")
        .agg(F.min(F.struct("stop", "block", "place")).alias("last"))
    )
    at = F.struct("block", "place")
    stop = F.struct(-F.col("last.stop.b"), -F.col("last.stop.p"))
    closes = at == F.struct("last.block", "last.place")
    taken = F.when(F.col("last").isNull(), F.col("fits")).otherwise((F.col("fits") & (at < stop)) | closes)
    return placed.join(closing, F.col("source").eqNullSafe(F.col("of_source")), "left").select(
        "id", "source", "size", "source_size", "target", (F.col("epochs") + taken.cast("long")).alias("copies")
    )


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """The rows of `docs` as often as the mix takes them, with all their columns."""
    taken = mix_sources(docs, id_column, source_column, text_column).filter("copies > 0")
    times = taken.groupBy(F.col("id").alias("_taken_id")).agg(F.max("copies").cast("int").alias("_copies"))
    return (
        docs.join(times, docs[id_column].eqNullSafe(times["_taken_id"]))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*[docs[c] for c in docs.columns])
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document by a mix of all sources."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
    )
