"""Pages to ordered records, and the record limit.

Record numbers are a running count over a run's kept pages.  A window over a
whole run would put every page of a long backfill into one task, so the count
is taken in two levels: page counts are summed per block of pages (partial
aggregation), a window runs over block sums per run (one row per block), and a
second window runs inside each block (at most ``block_pages`` rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.operators.pages import PAGE_KEY

BLOCK_PAGES = 1024


def page_offsets(kept: DataFrame, count: str = "n_records", block_pages: int = BLOCK_PAGES) -> DataFrame:
    """Add ``offset``: the records on earlier kept pages of the same run."""
    df = kept.withColumn("_block", F.floor(F.col("page_no") / F.lit(block_pages)))
    blocks = df.groupBy("run_id", "_block").agg(F.sum(count).alias("_block_records"))
    before_block = Window.partitionBy("run_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("run_id", "_block",
                           F.coalesce(F.sum("_block_records").over(before_block), F.lit(0)).alias("_block_offset"))
    before_page = Window.partitionBy("run_id", "_block").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_in_block", F.coalesce(F.sum(count).over(before_page), F.lit(0)))
    return (df.join(blocks, ["run_id", "_block"])
              .withColumn("offset", (F.col("_block_offset") + F.col("_in_block")).cast("bigint"))
              .drop("_block", "_block_offset", "_in_block"))


def explode_records(pages: DataFrame, numbered: DataFrame) -> DataFrame:
    """One row per record element of the numbered pages.

    ``pages`` carries ``records`` and ``kinds`` per (run_id, page_no);
    ``numbered`` carries ``offset`` (and optionally ``max_records`` to skip
    pages wholly past a limit).  The join is on the page key, which spreads
    evenly, and looks the light rows up by hash: records are not sorted for it.
    """
    heavy = pages.select(*PAGE_KEY, "records", "kinds")
    df = heavy.join(numbered.hint("shuffle_hash"), PAGE_KEY)
    df = df.select(*[c for c in df.columns if c != "records"],
                   F.posexplode("records").alias("pos", "record"))
    # kinds is null for arrays made only of objects
    kind = F.coalesce(F.try_element_at("kinds", F.col("pos") + 1), F.lit("object"))
    return (df.withColumn("record_no", F.col("offset") + F.col("pos"))
              .withColumn("json_kind", kind)
              .withColumn("is_object", F.col("json_kind") == "object")
              .withColumn("pos", F.col("pos").cast("int"))
              .drop("kinds", "offset"))


def with_run_facts(records: DataFrame, facts: DataFrame, places: int = 64) -> DataFrame:
    """Join ``facts``, one light row per run at most, to the records of the run.

    Each light row goes to ``places`` places and the records of a run are dealt
    over them by number, so a long run's text never meets in one task.
    """
    spread = facts.withColumn("_place", F.explode(F.sequence(F.lit(0), F.lit(places - 1))))
    return (records.withColumn("_place", F.pmod("record_no", F.lit(places)).cast("int"))
            .join(spread, ["run_id", "_place"]).drop("_place"))


def within_limit(records: DataFrame, limit: str = "max_records") -> DataFrame:
    """Keep the first ``limit`` records of each run (all when the limit is null)."""
    return records.where(F.col(limit).isNull() | (F.col("record_no") < F.col(limit)))
