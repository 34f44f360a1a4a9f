"""Proposals for lot ids that the lot master does not know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.cleaning import clean_id


def shortened(text: Column) -> Column:
    """The text and what is left of it after deleting any one character."""
    cuts = F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1)))
    without = F.transform(cuts, lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.char_length(text))))
    return F.array_distinct(F.concat(F.array(text), without))


def within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """The pairs of texts that are equal or one inserted, deleted or replaced character apart.

    ``left`` and ``right`` have distinct texts in ``a`` and ``b``. Two such texts share one of their shortened forms,
    so they are joined on these and then compared; no text meets all others. The forms are some twenty times as many
    as the texts, which Spark's size estimate does not show, so they are merged and never sent to every task. Their
    hashes do for that: texts that share only a hash fail the comparison.
    """
    forms = lambda df, c: df.select(c, F.explode(shortened(F.col(c))).alias("form")).select(c, F.xxhash64("form").alias("form"))
    near = F.levenshtein("a", "b", 1)
    return forms(left, "a").hint("merge").join(forms(right, "b"), "form").select("a", "b", near.alias("edits")).where("edits >= 0").distinct()


def orphan_lot_matches(lines: DataFrame, boh: DataFrame, counts: DataFrame, lots: DataFrame) -> DataFrame:
    """For each lot id that is missing from the master, the master's ids that it may be a misspelling of.

    Ids are compared without outer spaces and in capitals. ``edits`` is 0 if they are then equal and 1 if one
    character is inserted, deleted or replaced. ``orphan_rows`` counts the rows with the unknown id in all three
    tables; ``same_sku_rows`` the order lines among them that name a product of the proposed lot, which speaks for it.
    """
    no_sku = F.lit(None).cast("string").alias("sku_id")
    used = lines.select("lot_id", "sku_id", F.lit(1).alias("is_line"))
    for table in (boh, counts):
        used = used.unionByName(table.select("lot_id", no_sku, F.lit(0).alias("is_line")))
    masters = lots.where("lot_id IS NOT NULL").select("lot_id", "sku_id").distinct()
    # Counted before anything is joined: a lot with a tenth of all lines is a few rows here.
    used = used.where("lot_id IS NOT NULL").groupBy("lot_id", "sku_id", "is_line").agg(F.count(F.lit(1)).alias("n"))
    orphans = used.join(masters.select("lot_id").distinct(), "lot_id", "left_anti")

    found = orphans.select("lot_id").distinct().select(F.col("lot_id").alias("orphan_lot_id"), clean_id("lot_id").alias("a"))
    known = masters.select("lot_id").distinct().select(F.col("lot_id").alias("master_lot_id"), clean_id("lot_id").alias("b"))
    spelt = within_one_edit(found.select("a").distinct(), known.select("b").distinct())
    pairs = found.join(spelt, "a").join(known, "b").select("orphan_lot_id", "master_lot_id", "edits")

    rows = orphans.groupBy(F.col("lot_id").alias("orphan_lot_id")).agg(F.sum("n").alias("orphan_rows"))
    by_sku = orphans.where("is_line = 1 AND sku_id IS NOT NULL").select(F.col("lot_id").alias("orphan_lot_id"), "sku_id", "n")
    agreeing = (
        pairs.join(masters.withColumnRenamed("lot_id", "master_lot_id"), "master_lot_id")
        .join(by_sku, ["orphan_lot_id", "sku_id"])
        .groupBy("orphan_lot_id", "master_lot_id")
        .agg(F.sum("n").alias("same_sku_rows"))
    )
    return (
        pairs.join(rows, "orphan_lot_id")
        .join(agreeing, ["orphan_lot_id", "master_lot_id"], "left")
        .select("orphan_lot_id", "master_lot_id", "edits", "orphan_rows", F.coalesce("same_sku_rows", F.lit(0)).alias("same_sku_rows"))
    )
