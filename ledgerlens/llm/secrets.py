"""Finds credentials in texts and tells live-looking ones from widely copied examples.

Three patterns give the candidates. Each candidate value is hashed and counted over the whole corpus: in how many
repositories and at how many owners it occurs. A value that several owners share, or that one owner has in many
repositories, is an example copied around; any other random-looking value is reported as live. All steps are built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.workspace import Workspace

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group that holds the value, and the least length of the value.
PATTERNS = (("assign", ASSIGN, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]{32,}", 0, 32))
BASE_KINDS = tuple(kind for kind, *_ in PATTERNS)
KINDS = (*BASE_KINDS, "live", "example")
SPANS = "array<struct<kind: string, start: bigint, end: bigint, value: bigint, plain: boolean>>"


def match_spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of the pattern's matches; positions add up from the text between matches and the matches."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), matches.alias("match"), values.alias("value"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("found"))

    def add(seen: Column, part: Column) -> Column:
        begin = seen["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        value = part["value"]
        # words and placeholders have few digits, or no letters
        plain = (F.length(F.regexp_replace(value, "[^0-9]", "")) < 4) | ~value.rlike("[A-Za-z]")
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), F.xxhash64(value).alias("value"),
                        plain.alias("plain"))
        keep = F.length(value) >= least
        return F.struct(end.alias("at"), F.when(keep, F.array_append(seen["found"], span)).otherwise(seen["found"]).alias("found"))

    found = F.aggregate(parts, start, add, lambda seen: seen["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def find_secrets(documents: DataFrame, shared_by: int = 2, copied_to: int = 10, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source", repository_col: str = "doc_id", workspace: Workspace | None = None) -> DataFrame:
    """One row per document: doc_id and spans (kind, start, end; code points), sorted by start and then kind.

    Beside the kinds of PATTERNS, a span is also reported as `example` if at least `shared_by` owners or `copied_to`
    repositories have its value, and as `live` if fewer have it and it looks random. All null owners count as one owner, so
    there only the number of repositories tells. A null or empty text has no spans.
    """
    workspace = workspace or Workspace(documents.sparkSession, purpose="secrets")
    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
                            F.xxhash64(repository_col).alias("repository"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = F.concat(*(match_spans(F.col("text"), *pattern) for pattern in PATTERNS))
    found = workspace.stash(rows.select("doc_id", "owner", "repository", F.monotonically_increasing_id().alias("row"), spans.alias("found")), "candidates")

    values = found.filter(F.size("found") > 0).select("row", "owner", "repository", F.explode(F.array_distinct(F.col("found.value"))).alias("value"))
    per_owner = values.groupBy("value", "owner", "repository").agg(F.lit(1)).groupBy("value", "owner").agg(F.count("*").alias("n"))
    spread = per_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    shared = spread.filter((F.col("owners") >= shared_by) | (F.col("repositories") >= copied_to)).select("value")
    known = values.join(shared, "value").groupBy("row").agg(F.collect_set("value").alias("shared"))

    order = F.create_map(*(F.lit(x) for pair in zip(KINDS, range(len(KINDS))) for x in pair))

    def judged(span: Column) -> Column:
        return F.struct(F.when(F.array_contains("shared", span["value"]), "example").otherwise("live").alias("kind"),
                        span["start"].alias("start"), span["end"].alias("end"))

    base = F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    telling = F.filter("found", lambda s: ~s["plain"] | F.array_contains("shared", s["value"]))
    ranked = F.transform(F.array_distinct(F.concat(base, F.transform(telling, judged))),
                         lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("order"), s["end"].alias("end"), s["kind"].alias("kind")))
    joined = found.join(known, "row", "left").withColumn("shared", F.coalesce("shared", F.array().cast("array<bigint>")))
    return joined.select("doc_id", F.transform(F.array_sort(ranked), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
