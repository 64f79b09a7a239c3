"""Mixing sources to target weights by pivotal dependent rounding, in DataFrame operations only.

A source that is to contribute 1.3 times its words should repeat each document
1.3 times on average. One copy of each is certain; the 0.3 is a fractional
copy. Two documents with fractional copies are paired and words move from one
to the other, in a random direction that keeps both expectations, until one of
them has a whole copy or none. The other goes on to the next pair. Every move
keeps the source's words, and the last open document is rounded, so the
total misses its target by half a document at most, however the dice fall.

The pairs form a tree: groups of about ``GROUP_ROWS`` documents are folded side
by side, their one open document each meets in groups of the next level, and
so on up to one group per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landgrid.llm.storage import stored
from landgrid.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2.0
GROUP_ROWS = 64
SEED = 11

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``source``, its number, size and target, from rows of ``source`` and ``size``.

    Sources in code point order, null last, take the weights in turn. Targets
    are proportional to the weights and add up to ``share`` of all words, but
    none is above ``most`` times its source; what a capped source leaves goes
    to the others by weight. So a target is the lesser of its cap and a common
    level times its weight, and the level follows from running sums over the
    sources ordered by the level at which each is full.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    table = table.withColumn("number", F.row_number().over(everything) - 1).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int")).cast("double"))
    table = table.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    before, whole = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    past = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0.0))
    level = (F.sum("source_size").over(whole) * F.lit(float(share)) - past("cap")) / (F.sum("weight").over(whole) - past("weight"))
    table = table.withColumn("level", level)
    # The first source that its share does not fill sets the level for all after it.
    table = table.withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "number", "level"))).over(whole)["level"])
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return table.select("source", "number", "source_size", "n_rows", target.alias("target"))


def _dice(*columns) -> Column:
    """A number in [0, 1) that depends on the columns alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _pair(state: Column, new: Column) -> Column:
    """Settle one of two documents with fractional copies, and keep the other one open."""
    old = state["open"]
    changed = lambda doc, part: F.struct(doc["dice"].alias("dice"), doc["id"].alias("id"), doc["size"].alias("size"), part.alias("part"))
    settled = lambda doc, copy: F.struct(doc["id"].alias("id"), doc["size"].alias("size"), F.lit(copy).alias("copy"))
    result = lambda done, still: F.struct(still.alias("open"), F.concat(state["done"], F.array(done)).alias("done"))

    def move(flow: Column) -> Column:
        empty_old, fill_new = old["size"] * old["part"], new["size"] * (1 - new["part"])
        empty_new, fill_old = new["size"] * new["part"], old["size"] * (1 - old["part"])
        forth, back = flow["forth"], flow["back"]
        return (
            # A draw of its own: the order of the group already follows from the dice.
            F.when(_dice(F.lit(SEED + 3), old["dice"], new["dice"]) * (forth + back) < back,
                   F.when(empty_old <= fill_new, result(settled(old, 0), changed(new, new["part"] + forth / new["size"])))
                   .otherwise(result(settled(new, 1), changed(old, old["part"] - forth / old["size"]))))
            .otherwise(F.when(empty_new <= fill_old, result(settled(new, 0), changed(old, old["part"] + back / old["size"])))
                       .otherwise(result(settled(old, 1), changed(new, new["part"] - back / new["size"]))))
        )

    flow = F.struct(
        F.least(old["size"] * old["part"], new["size"] * (1 - new["part"])).alias("forth"),
        F.least(new["size"] * new["part"], old["size"] * (1 - old["part"])).alias("back"))
    return F.when(old.isNull(), F.struct(new.alias("open"), state["done"].alias("done"))).otherwise(_let(flow, move))


def mix_sources(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """``id``, ``size``, ``source_size``, ``target`` and ``copies`` of every row of ``sizes`` (``id``, ``source``, ``size``).

    The same rows give the same copies. Rows without words get no copies.
    Repeated ids are separate rows; a null id is an id like any other.
    """
    # Equal rows are numbered from their count, so that they spread over the rounding groups; the first has a null.
    equal = sizes.select("id", "source", F.col("size").cast("long")).groupBy("id", "source", "size").agg(F.count("*").alias("n"))
    dealt = equal.withColumn("base", F.explode(F.expr("sequence(0L, n - 1, 4096L)")))
    dealt = dealt.withColumn("turn", F.explode(F.expr("sequence(base, least(base + 4095, n - 1))")))
    sizes = stored(dealt.select("id", "source", "size", F.expr("nullif(turn, 0L)").alias("turn")), "sizes")
    targets = stored(source_targets(sizes, weights, share, most), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    groups = F.greatest(F.ceil(F.col("n_rows") / GROUP_ROWS), F.lit(1))
    rows = sizes.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "id", "size", "number", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part"),
        F.pmod(F.xxhash64(F.lit(SEED), "id", "size", "turn"), groups).alias("group"), "turn")

    fractional = (F.col("part") > 0) & (F.col("size") > 0)
    done = [rows.where(~fractional).select("id", "size", "number", F.lit(0).alias("copy"))]
    level = rows.where(fractional).select("number", "group", F.struct(
        _dice(F.lit(SEED + 1), "id", "size", "turn").alias("dice"), "id", F.col("size").cast("double").alias("size"), "part").alias("doc"))
    kind = level.schema["doc"].dataType.simpleString()
    start = F.struct(F.lit(None).cast(kind).alias("open"), F.array().cast(f"array<struct<id:{rows.schema['id'].dataType.simpleString()},size:double,copy:int>>").alias("done"))
    left = targets.agg(F.max("n_rows")).first()[0] or 0
    while True:
        last = left <= GROUP_ROWS
        folded = stored(
            level.groupBy("number", "group").agg(F.sort_array(F.collect_list("doc")).alias("docs"))
            .select("number", "group", F.aggregate("docs", start, _pair).alias("state")).select("number", "group", "state.*"), "rounding")
        done.append(folded.select("number", F.explode("done").alias("doc")).select("doc.id", F.col("doc.size").cast("long").alias("size"), "number", F.col("doc.copy").alias("copy")))
        # New dice for every level, or the order of a group would tell how its pairs end.
        again = F.struct(_dice(F.lit(SEED + 2), F.lit(left), "open.id", "open.size").alias("dice"), "open.id", "open.size", "open.part")
        level = folded.where("open is not null").select("number", F.floor(F.col("group") / GROUP_ROWS).alias("group"), again.alias("doc"))
        if last:
            break
        left = -(-left // GROUP_ROWS)
    done.append(level.select("doc.id", F.col("doc.size").cast("long").alias("size"), "number", (F.col("doc.part") >= 0.5).cast("int").alias("copy")))

    mixed = done[0]
    for part in done[1:]:
        mixed = mixed.unionByName(part)
    copies = F.when(F.col("size") > 0, F.floor(rate) + F.col("copy")).otherwise(0).cast("long")
    return mixed.join(targets.drop("source"), "number").select("id", "size", "source_size", "target", copies.alias("copies"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def take_mix(documents: DataFrame) -> DataFrame:
    """``documents`` with every row as often as the mix takes it; repeated rows count once and fare alike."""
    packed = documents.select(
        F.struct("*").alias("row"), F.xxhash64("doc_id", "source", "text").alias("id"), "source", word_count(F.col("text")).alias("size"))
    copies = mix_sources(packed.select("id", "source", "size").distinct()).where("copies > 0").select("id", "copies")
    return packed.select("row", "id").join(copies, "id").select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def run_source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    sizes = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size"))
    return mix_sources(sizes).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
