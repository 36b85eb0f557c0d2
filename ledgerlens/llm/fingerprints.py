"""Document fingerprints from closed syncmers over words, in built-in SQL functions.

A text is read as a row of units: words, with very long ones (and text that has no blanks) cut at places that their own
characters choose. Of all stretches of four units,
those whose smallest unit hash lies at an edge are chosen. The choice depends on nothing outside the stretch, so an
edit disturbs only the stretches it touches and equal passages give equal anchors wherever they stand. The
fingerprint is the sorted sample of the smallest anchor hashes; likeness compares all anchors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FINGERPRINT_SIZE = 64
#: From here on lie most scripts that are written without blanks; in a long run each of their characters is a unit.
WIDE = r"\x{700}-\x{10FFFF}"
#: Every eighth character below ends a unit in a long run.
CLOSING = "".join(rf"\x{{{c:x}}}" for c in range(0x25, 0x700, 8))
UNIT = rf"(?<!\S)\S{{1,16}}(?!\S)|[{WIDE}]|(?=\S)[^\s{WIDE}{CLOSING}]*+[{CLOSING}]?+"


def let(value: Column, use) -> Column:
    """Evaluates `value` once and hands it to `use`."""
    return F.transform(F.array(value), use)[0]


def closed_syncmers(text: Column) -> Column:
    """Anchors of a text: an array of (anchor, position), the position counted in units from 0.

    A text of one to three units is one anchor; an empty or null text has none.
    """
    units = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0))

    def choose(h: Column) -> Column:
        def at(i: Column) -> Column:
            inner = F.least(F.get(h, i + 1), F.get(h, i + 2))
            edge = F.least(F.get(h, i), F.get(h, i + 3))
            anchor = F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2), F.get(h, i + 3))
            return F.when(edge <= inner, F.struct(anchor.alias("anchor"), i.alias("position")))

        whole = F.array(F.struct(F.xxhash64(h).alias("anchor"), F.lit(0).alias("position")))
        chosen = F.filter(F.transform(F.sequence(F.lit(0), F.size(h) - 4), at), lambda x: x.isNotNull())
        return F.when(F.size(h) >= 4, chosen).when(F.size(h) > 0, whole).otherwise(F.slice(whole, 1, 0))

    return let(F.transform(units, lambda w: F.xxhash64(w)), choose)


def distinct_anchors(text: Column) -> Column:
    """The distinct anchor hashes of a text, sorted."""
    return F.array_sort(F.array_distinct(F.transform(closed_syncmers(text), lambda a: a["anchor"])))


def to_text(hashes: Column) -> Column:
    """The smallest anchor hashes as text."""
    return F.array_join(F.transform(F.slice(hashes, 1, FINGERPRINT_SIZE), lambda h: F.lpad(F.hex(h), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of common anchors among all of two texts, 0 to 1; two texts without any are alike, one without and another are not."""
    sizes = F.size(a) + F.size(b)
    return F.when(sizes == 0, 1.0).otherwise(let(F.size(F.array_intersect(a, b)), lambda common: common / (sizes - common))).cast("double")


def with_next_row(rows: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Adds next_<column>: the value in the row with the next smaller id; the smallest id is followed by the largest.

    Rows are dealt into ranges of ids with equal row counts, and the first row of each range is also dealt to the range
    before it, so one shuffle is enough and no range has to see another. Null ids come last.
    """
    n = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx(id_col, [i / n for i in range(1, n)], 100 * n).alias("cuts")).first().cuts or []
    cuts = sorted(set(cuts))
    chunk = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col(id_col))) if cuts else F.lit(0)
    chunk = F.greatest(chunk, F.lit(0))
    heads = rows.groupBy(chunk.alias("chunk")).agg(F.max(id_col).alias("head")).orderBy(F.desc("chunk")).collect()  # one row per range
    before = [(after.head, row.chunk) for row, after in zip(heads, heads[1:] + heads[:1])]
    also = [F.when(F.col(id_col).eqNullSafe(F.lit(head)), F.lit(c)) for head, c in before]
    dealt = rows.withColumn("_also", F.coalesce(*also) if also else F.lit(None).cast("int")).withColumn("_own", chunk)
    places = F.array_compact(F.array(F.struct(F.col("_own").alias("chunk"), F.lit(0).alias("copy")),
                                     F.when(F.col("_also").isNotNull(), F.struct(F.col("_also").alias("chunk"), F.lit(1).alias("copy")))))
    dealt = dealt.withColumn("_place", F.explode(places)).drop("_also", "_own")
    order = Window.partitionBy("_place.chunk").orderBy("_place.copy", F.col(id_col).desc_nulls_last())
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return dealt.withColumns(following).filter("_place.copy = 0").drop("_place")


def fingerprint_edits(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    In the copy, the last third of the text is replaced by the beginning of the next document (descending id). Returns doc_id,
    n_chars, edited_text, fingerprint, edited_fingerprint, near_edited, near_next and anchors (all anchors of the text with
    their positions). A null text counts as empty.
    """
    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = with_next_row(rows.withColumn("hashes", distinct_anchors(F.col("text"))), "doc_id", ["text", "hashes"])
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited_text"), "hashes", "next_hashes",
                       closed_syncmers(F.col("text")).alias("anchors"))
    rows = rows.withColumn("edited_hashes", distinct_anchors(F.col("edited_text")))
    return rows.select("doc_id", "n_chars", "edited_text", to_text(F.col("hashes")).alias("fingerprint"),
                       to_text(F.col("edited_hashes")).alias("edited_fingerprint"),
                       likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
                       likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"), "anchors")
