"""Filter web captures with dated block lists, as the lists stood when each page was fetched.

List changes (an entry is added or removed on a day) become validity intervals. A capture is
looked up by its host and every parent domain, and is blocked if one of them was listed at fetch
time. Intervals of an entry do not overlap. Closed ones are cut at year ends and joined on entry and
year: a capture meets at most the few intervals of one year, however often an entry changed. An entry
has at most one open interval per category, which is joined on the entry alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port or trailing dot; null if there is none."""
    found = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.rtrim(F.lower(found), F.lit(".")), F.lit(""))


def domains(name: Column) -> Column:
    """A host and all its parent domains: a.b.c, b.c, c."""
    labels = F.split(name, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def validity(changes: DataFrame) -> DataFrame:
    """Turn changes (entry, category, listed, changed_at) into intervals, closed ones cut at year ends.

    Returns entry (in lower case), category, year, valid_from and valid_to (not included). Entries
    still listed have no year and no valid_to. Several changes of an entry at one time count as one,
    and listing wins. Rows with a null in entry, category, listed or changed_at are no changes.
    """
    once = changes.withColumn("entry", F.lower("entry")).dropna(subset=["entry", "category", "listed", "changed_at"]).groupBy("entry", "category", "changed_at").agg(F.max("listed").alias("listed"))
    in_time = Window.partitionBy("entry", "category").orderBy("changed_at")
    spans = (
        once.withColumn("was", F.lag("listed", 1, False).over(in_time))
        .where("listed != was")
        .withColumn("valid_to", F.lead("changed_at").over(in_time))
        .where("listed")
    )
    years = F.sequence(F.year("changed_at"), F.year("valid_to"))
    return spans.select(
        "entry",
        "category",
        F.explode_outer(years).alias("year"),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Say for every capture (page_id, url, fetched_at) which listings were in force.

    Returns one row per row of ``captures``: page_id, url, fetched_at, host, categories (sorted)
    and blocked. A capture without host or time is not blocked; repeated captures are judged each.
    """
    named = captures.select("page_id", "url", "fetched_at", host(F.col("url")).alias("host"))
    # Equal hosts fetched at one time share their verdict, so it is looked up once.
    wanted = named.select("host", "fetched_at").dropna().distinct()
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    looked_up = wanted.select("host", "fetched_at", F.year("fetched_at").alias("year"), F.explode(domains(F.col("host"))).alias("entry"))
    entries = validity(changes)
    closed = looked_up.join(entries.where("year is not null"), ["entry", "year"])
    still_open = looked_up.join(entries.where("year is null").drop("year"), "entry")
    listed = (
        closed.unionByName(still_open)
        .where(active)
        .groupBy("host", "fetched_at")
        .agg(F.array_sort(F.collect_set("category")).alias("categories"))
    )
    categories = F.coalesce("categories", F.array().cast("array<string>"))
    return named.join(listed, ["host", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", "host", categories.alias("categories"), (F.size(categories) > 0).alias("blocked")
    )
