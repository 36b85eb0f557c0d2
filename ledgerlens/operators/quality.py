"""Validation of landing batches: one verdict per row, an issue log and the clean rows.

Checks run per batch in table order (customers, devices, accounts, transactions, auth logs), and a row
stops at the first failing check:

missing            a required key is null, 0, or blank after stripping (customers' national_id)
format             a customer's stripped national_id is not exactly twelve decimal digits
duplicate          an earlier accepted row of the batch already holds the key
foreign_key        a foreign key names no accepted parent row of the same batch
parent_not_loaded  no row of the parent table in the batch got past the required checks
exists             the accepted row's key is already in the store

Row order within a batch (row_no) decides duplicates. A row that equals a rejected row of the same batch
in every column (row_no aside) is removed with it (verdict copy_of_rejected), as rows are matched by value.

All batches are decided together, parents first, and each as if the batches before it had been loaded one
after another. What a batch needs to know of the others and of the store is a few facts per key: since
when it is stored, and in which batches a row holding it was accepted and kept. Decisions are made on keys
alone: the store's parent keys are cut to those the batches name, child tables look their parents up in the small
tables of facts, and a table's full rows are read only where they are written out.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import is_missing_id, is_twelve_digits, strip_ws
from ledgerlens.schemas import BATCH_TABLES, TABLES, TableSpec
from ledgerlens.sources.workspace import Workspace

log = logging.getLogger(__name__)

MISSING = "missing"
FORMAT = "format"
DUPLICATE = "duplicate"
FOREIGN_KEY = "foreign_key"
PARENT_NOT_LOADED = "parent_not_loaded"
EXISTS = "exists"
FOREIGN_KEY_NOT_STORED = "foreign_key_not_stored"

CLEAN = "clean"
REJECTED = "rejected"
COPY_OF_REJECTED = "copy_of_rejected"

VERDICT_COLUMNS = ["table_name", "batch_id", "row_no", "verdict", "rule", "column_name"]

RAW_NID = "__national_id_raw"

ISSUE_COLUMNS = ["table_name", "batch_id", "row_no", "rule", "column_name", "value", "message"]


# Since when a key is stored, if it was there before all batches.
BEFORE_ALL = -(2 ** 31)

VIOLATION = "violation"
ORPHAN = "orphan"

# Tables that others refer to.
PARENTS = frozenset(fk.parent for spec in BATCH_TABLES for fk in spec.fks)


@dataclass(frozen=True)
class Options:
    """How batches are checked; the defaults follow the rules above, with the store as given.

    store_grows      a batch's verdicts count what earlier batches loaded as stored
    stored_parents   a foreign key also passes when the store holds the parent
    keep_first_copy  an accepted row stays clean although a copy of it is rejected
    limit_lengths    rows with text too long for the store are withheld from the load
    """

    store_grows: bool = False
    stored_parents: bool = False
    keep_first_copy: bool = False
    limit_lengths: bool = False


@dataclass(frozen=True)
class Checked:
    """The landing tables with, per table, one decision a row: batch_id, row_no, the primary key, the first
    failing check (rule, column_name, value as text), verdict, `loaded`, the `reason` a clean row is withheld
    from the load, and `unstored`, whether the store lacks a failing foreign key too."""

    landing: dict[str, DataFrame]
    decisions: dict[str, DataFrame]
    workspace: Workspace
    joined: dict[str, DataFrame] = field(default_factory=dict)

    def rows(self, table: str) -> DataFrame:
        """Full rows (national_id stripped, the raw one beside it) with their decisions. They are joined once and written to
        the workspace, as a load reads them for its audit, the quarantine and the store."""
        if table not in self.joined:
            spec = TABLES[table]
            rows = prepare(self.landing[table], spec).join(self.decisions[table].drop(spec.pk), on=["batch_id", "row_no"])
            self.joined[table] = self.workspace.stash(rows, f"rows-{table}")
        return self.joined[table]


def _first(conds: list[tuple[Column, Column]]) -> Column:
    """Value of the first (condition, value) pair whose condition holds, else null."""
    return F.coalesce(*[F.when(c, v) for c, v in conds]) if conds else F.lit(None)


def _missing(spec: TableSpec, column: str) -> Column:
    if spec.column(column).dtype.typeName() == "string":
        return F.col(column).isNull() | (F.col(column) == F.lit(""))
    return is_missing_id(column)


def prepare(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Strip the text keys the validator requires and keep the value as it arrived for quarantine."""
    if spec.name == "customers":
        df = df.withColumn(RAW_NID, F.col("national_id")).withColumn("national_id", strip_ws("national_id"))
    return df


def _keys(df: DataFrame, cols: list[str], flag: str) -> DataFrame:
    return df.select(*cols).distinct().withColumn(flag, F.lit(True))


def _mark(df: DataFrame, keys: DataFrame, on: list[str], flag: str) -> DataFrame:
    """Add boolean `flag`: whether the row's `on` columns appear in `keys` (which has `on` + flag)."""
    return df.join(keys, on=on, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# Customers: two-key deduplication

def dedupe_two_keys(candidates: DataFrame, key_a: str, key_b: str, workspace: Workspace | None = None,
                    group_cols: tuple[str, ...] = ("batch_id",), order_col: str = "row_no") -> DataFrame:
    """Greedy deduplication on two keys in `order_col` order, per `group_cols` (rows are identified by
    batch_id and row_no; `order_col` must not tie between rows sharing a key).

    A row is accepted unless an earlier accepted row shares either key; rejected rows reserve nothing.
    Returns candidates with `__accepted`. Rows sharing no key with another row are accepted at once.
    The rest are decided in rounds: a row that is first, among undecided rows, on both its keys is
    accepted (every earlier row sharing a key with it is decided and rejected), and undecided rows
    sharing a key with it are rejected. Each round decides at least the earliest undecided row, so the
    loop ends; rounds follow the length of conflict chains, not the number of rows. Each round's
    result is written to the workspace, so round k does not replay rounds 1..k-1.
    """
    ws = workspace if workspace is not None else Workspace(candidates.sparkSession, purpose="dedupe")
    g = list(group_cols)
    ident = ["batch_id", "row_no"]
    cols = list(dict.fromkeys(ident + [order_col, key_a, key_b]))
    base = candidates.select(*cols)
    n_a = base.groupBy(*g, key_a).agg(F.count(F.lit(1)).alias("__n_a"))
    n_b = base.groupBy(*g, key_b).agg(F.count(F.lit(1)).alias("__n_b"))
    counted = base.join(n_a, on=[*g, key_a]).join(n_b, on=[*g, key_b])
    lone = counted.filter((F.col("__n_a") == 1) & (F.col("__n_b") == 1)).select(*ident)
    undecided = counted.filter((F.col("__n_a") > 1) | (F.col("__n_b") > 1)).select(*cols)
    undecided = ws.stash(undecided, "undecided")
    accepted_parts = [lone]
    rounds = 0
    while True:
        if undecided.isEmpty():
            break
        rounds += 1
        first_a = undecided.groupBy(*g, key_a).agg(F.min(order_col).alias("__first_a"))
        first_b = undecided.groupBy(*g, key_b).agg(F.min(order_col).alias("__first_b"))
        ranked = undecided.join(first_a, on=[*g, key_a]).join(first_b, on=[*g, key_b])
        winners = ranked.filter((F.col(order_col) == F.col("__first_a")) & (F.col(order_col) == F.col("__first_b"))
                                ).select(*cols)
        winners = ws.stash(winners, "accepted")
        accepted_parts.append(winners.select(*ident))
        taken_a = _keys(winners, [*g, key_a], "__taken_a")
        taken_b = _keys(winners, [*g, key_b], "__taken_b")
        rest = undecided.join(winners.select(*ident), on=ident, how="left_anti")
        rest = _mark(_mark(rest, taken_a, [*g, key_a], "__taken_a"), taken_b, [*g, key_b], "__taken_b")
        undecided = rest.filter(~F.col("__taken_a") & ~F.col("__taken_b")).select(*cols)
        undecided = ws.stash(undecided, "undecided")
    log.info("two-key deduplication decided in %d rounds", rounds)
    accepted = reduce(DataFrame.unionByName, accepted_parts).withColumn("__accepted", F.lit(True))
    return _mark(candidates, accepted, ident, "__accepted")


def _narrow(df: DataFrame, spec: TableSpec, options: Options) -> DataFrame:
    """What decisions need of a row: its keys, a digest of all columns, the first missing key, whether text is too long."""
    df = prepare(df, spec)
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in spec.names])
    limits = [F.length(c.name) > F.lit(c.max_len) for c in spec.columns if c.max_len and options.limit_lengths]
    too_long = reduce(lambda a, b: a | b, (F.coalesce(x, F.lit(False)) for x in limits), F.lit(False))
    keys = dict.fromkeys([spec.pk, *spec.unique, *(fk.column for fk in spec.fks)])
    return df.select("batch_id", "row_no", *keys, F.xxhash64(nulls, *spec.names).alias("digest"), too_long.alias("too_long"),
                     _first([(_missing(spec, c), F.lit(c)) for c in spec.required]).alias("missing"))


def named_keys(landing: dict[str, DataFrame]) -> DataFrame:
    """Every key of a parent table that the batches hold or refer to: kind (its table) and key."""
    parts = []
    for spec in BATCH_TABLES:
        keys = [(spec.name, spec.pk)] * (spec.name in PARENTS) + [(fk.parent, fk.column) for fk in spec.fks]
        parts.append(landing[spec.name].select(F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("key"))
                                                                  for k, c in keys]))))
    return reduce(DataFrame.unionByName, parts).filter("key IS NOT NULL").distinct()


def stored_keys(store: dict[str, DataFrame], named: DataFrame) -> DataFrame:
    """Those of the named keys that the store holds."""
    stored = [store[s.name].select(F.lit(s.name).alias("kind"), F.col(s.pk).alias("key")) for s in BATCH_TABLES if s.name in PARENTS]
    return reduce(DataFrame.unionByName, stored).join(named, on=["kind", "key"], how="left_semi").distinct()


def _flag(df: DataFrame, keys: DataFrame, on: list[str], flag: str) -> DataFrame:
    """Add boolean `flag`: whether the row's `on` columns appear in `keys`, which holds each once."""
    return df.join(keys.withColumn(flag, F.lit(True)), on=on, how="left").fillna(False, [flag])


def _decided(df: DataFrame, spec: TableSpec, failures: list[tuple[Column, Column, Column, Column]], options: Options,
             copy: Column, loaded: Column, violation: Column, unstored: Column) -> DataFrame:
    """Decisions from the failing checks in order (condition, rule, column, value) and the row's part in the load."""
    rule, column_name, value = (_first([(f[0], f[i]) for f in failures]) for i in (1, 2, 3))
    removed = F.lit(False) if options.keep_first_copy else copy
    verdict = F.when(rule.isNotNull(), F.lit(REJECTED)).when(removed, F.lit(COPY_OF_REJECTED)).otherwise(F.lit(CLEAN))
    out = df.select("batch_id", "row_no", spec.pk, rule.alias("rule"), column_name.alias("column_name"), value.alias("value"),
                    verdict.alias("verdict"), loaded.alias("loaded"), violation.alias("__violation"), unstored.alias("unstored"))
    withheld = (F.col("verdict") == F.lit(CLEAN)) & ~F.col("loaded")
    return out.withColumn("reason", F.when(withheld & F.col("__violation"), F.lit(VIOLATION)).when(withheld, F.lit(ORPHAN))
                          ).drop("__violation")


def _missing_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    no = F.lit(False)
    return df.select("batch_id", "row_no", spec.pk, F.lit(MISSING).alias("rule"), F.col("missing").alias("column_name"),
                     F.lit(None).cast("string").alias("value"), F.lit(REJECTED).alias("verdict"), no.alias("loaded"),
                     no.alias("unstored"), F.lit(None).cast("string").alias("reason"))


def _decide_customers(df: DataFrame, stored: DataFrame, store: DataFrame, one_batch: bool, options: Options,
                      ws: Workspace) -> DataFrame:
    spec = TABLES["customers"]
    df = ws.stash(df.withColumn("badly_formed", F.col("missing").isNull() & ~is_twelve_digits("national_id")), "customer-keys")
    candidates = df.filter(F.col("missing").isNull() & ~F.col("badly_formed"))
    accepted = dedupe_two_keys(candidates, "customer_id", "national_id", ws)
    holders = accepted.filter("__accepted").select("batch_id", "customer_id", F.col("row_no").alias("holder"))
    copies = (candidates.groupBy("batch_id", "customer_id", "digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    national_ids = store.select("national_id").join(candidates.select("national_id"), on="national_id", how="left_semi").distinct()
    rows = accepted.join(holders, on=["batch_id", "customer_id"], how="left")
    rows = _flag(rows, copies, ["batch_id", "customer_id", "digest"], "copy")
    rows = _flag(rows, stored.filter(F.col("kind") == spec.name).select(F.col("key").alias("customer_id")), ["customer_id"], "id_stored")
    rows = _flag(rows, national_ids, ["national_id"], "national_stored")
    copy = F.lit(False) if options.keep_first_copy else F.col("copy")
    rows = rows.withColumn("good", F.col("__accepted") & ~copy & ~F.col("id_stored") & ~F.col("national_stored") & ~F.col("too_long"))
    before_a = before_b = F.lit(False)
    if one_batch:  # accepted rows of one batch share no key
        rows = rows.withColumn("loaded", F.col("good"))
    else:
        rows = ws.stash(rows, "customers-in-batch")
        good = rows.filter("good").select("batch_id", "row_no", "customer_id", "national_id")
        loaded = dedupe_two_keys(good, "customer_id", "national_id", ws, group_cols=(), order_col="batch_id")
        loaded = ws.stash(loaded.filter("__accepted").select("batch_id", "row_no", "customer_id", "national_id"), "customers-loaded")
        rows = _flag(rows, loaded.select("batch_id", "row_no"), ["batch_id", "row_no"], "loaded")
        for column, since in (("customer_id", "id_since"), ("national_id", "national_since")):
            rows = rows.join(loaded.select(column, F.col("batch_id").alias(since)), on=column, how="left")
        before_a, before_b = (F.coalesce(F.col(c) < F.col("batch_id"), F.lit(False)) for c in ("id_since", "national_since"))
    same_id = ~F.col("__accepted") & F.coalesce(F.col("holder") < F.col("row_no"), F.lit(False))
    grown = F.lit(options.store_grows)
    id_text, national = F.col("customer_id").cast("string"), F.col("national_id")
    failures = [(same_id, F.lit(DUPLICATE), F.lit("customer_id"), id_text),
                (~F.col("__accepted"), F.lit(DUPLICATE), F.lit("national_id"), national),
                (F.col("id_stored") | (grown & before_a), F.lit(EXISTS), F.lit("customer_id"), id_text),
                (F.col("national_stored") | (grown & before_b), F.lit(EXISTS), F.lit("national_id"), national)]
    no = F.lit(False)
    checked = _decided(rows, spec, failures, options, F.col("copy"), F.col("loaded"), F.lit(True), no)
    malformed = _decided(df.filter("badly_formed"), spec, [(F.lit(True), F.lit(FORMAT), F.lit("national_id"), national)], options,
                         no, no, no, no)
    return checked.unionByName(malformed).unionByName(_missing_rows(df.filter("missing IS NOT NULL"), spec))


# What is known of a child row while its foreign keys are looked up, besides its batch and the first failing key.
FLAGS = ("too_long", "loadable", "bound", "key_unstored")
NO_BATCH = 2 ** 31  # above any batch id


def _packed(batch: Column, failed: Column, flags: dict[str, Column]) -> Column:
    """Batch, number of the failing foreign key (from 1, or 0) and flags as one number: rows are shuffled for every lookup,
    and each column of its own would cost some bytes a row each time."""
    bits = [F.shiftleft(flags[name].cast("long"), i) for i, name in enumerate(FLAGS)]
    high = F.shiftleft(F.coalesce(batch.cast("long"), F.lit(NO_BATCH)), 16)
    return reduce(Column.bitwiseOR, bits, high.bitwiseOR(F.shiftleft(failed.cast("long"), 8)))


def _unpacked(state: Column) -> tuple[Column, Column, dict[str, Column]]:
    batch = F.shiftright(state, 16)
    flags = {name: F.shiftright(state, i).bitwiseAND(F.lit(1)) == 1 for i, name in enumerate(FLAGS)}
    return F.when(batch != NO_BATCH, batch).cast("int"), F.shiftright(state, 8).bitwiseAND(F.lit(255)), flags


def _decide_child(df: DataFrame, spec: TableSpec, facts: dict[str, DataFrame], present: dict[str, list[int]], own: DataFrame,
                  one_batch: bool, options: Options) -> DataFrame:
    """Foreign keys to accepted parents of the batch, primary-key duplicates, the store, and the row's part in the load.
    `own` holds stored primary keys of the table, each once."""
    batch, no, pk = F.col("batch_id"), F.lit(False), spec.pk
    rows = df.filter("missing IS NULL")
    kept = ["row_no", pk, "digest"]
    yes = F.lit(True)
    state = _packed(batch, F.lit(0), {"too_long": F.col("too_long"), "loadable": yes, "bound": yes, "key_unstored": no})
    rows = rows.select(*kept, *(fk.column for fk in spec.fks), state.alias("state"), F.lit(None).cast("long").alias("failed_key"))
    in_batch, failed, flags = _unpacked(F.col("state"))
    for i, fk in enumerate(spec.fks, start=1):
        rows = rows.join(facts[fk.parent].withColumnRenamed("key", fk.column), on=fk.column, how="left")
        since = F.col("since")
        in_store = F.coalesce(since < in_batch if options.store_grows else since == BEFORE_ALL, no)
        passing = F.coalesce(F.array_contains("accepted", in_batch), no)
        if options.stored_parents:
            passing = passing | in_store
        fails = (failed == 0) & ~passing
        state = _packed(in_batch, F.when(fails, F.lit(i)).otherwise(failed), {
            "too_long": flags["too_long"],
            "loadable": flags["loadable"] & F.coalesce(since <= in_batch, no),
            "bound": flags["bound"] & (F.coalesce(since < in_batch, no) | F.coalesce(F.array_contains("kept", in_batch), no)),
            "key_unstored": F.when(fails, ~in_store).otherwise(flags["key_unstored"])})
        failed_key = F.when(fails, F.col(fk.column)).otherwise(F.col("failed_key"))
        # only this and the keys still to look up travel on
        rows = rows.select(*kept, *(later.column for later in spec.fks[i:]), state.alias("state"), failed_key.alias("failed_key"))
    # rows are dealt out by primary key once, for all that follows
    rows = rows.repartition(pk).select(*kept, "failed_key", in_batch.alias("batch_id"), failed.alias("failed"), (failed == 0).alias("passes"),
                                       *(flag.alias(name) for name, flag in flags.items()))
    rows = _flag(rows, own, [pk], "pk_stored")
    # equal rows pass or fail together, so the holder of a key has copies exactly when its digest occurs twice
    rows = rows.withColumn("n", F.count_if("passes").over(Window.partitionBy(pk, "batch_id", "digest")))
    rows = rows.withColumn("holder", F.min(F.when(F.col("passes"), F.struct("row_no", "n"))).over(Window.partitionBy(pk, "batch_id")))
    duplicate = F.coalesce(F.col("row_no") > F.col("holder.row_no"), no)
    copy = F.coalesce(F.col("holder.n") > 1, no)
    removed = no if options.keep_first_copy else copy
    rows = rows.withColumn("duplicate", duplicate).withColumn("copy", copy).withColumn(
        "good", F.col("passes") & ~duplicate & ~removed & ~F.col("pk_stored") & F.col("loadable") & ~F.col("too_long"))
    loaded, earlier = F.col("good"), no
    if not one_batch:
        rows = rows.withColumn("first_batch", F.min(F.when(F.col("good"), batch)).over(Window.partitionBy(pk)))
        loaded = F.col("good") & (batch == F.col("first_batch"))
        earlier = F.coalesce(F.col("first_batch") < batch, no)
    exists = F.col("pk_stored") | (earlier if options.store_grows else no)
    fk_rule, fk_column = (_first([(F.col("failed") == i, value(fk)) for i, fk in enumerate(spec.fks, start=1)]) for value in (
        lambda fk: F.when(batch.isin(present[fk.parent]), F.lit(FOREIGN_KEY)).otherwise(F.lit(PARENT_NOT_LOADED)), lambda fk: F.lit(fk.column)))
    own_key = (F.lit(pk), F.col(pk).cast("string"))
    checks = [(F.col("duplicate"), F.lit(DUPLICATE), *own_key), (~F.col("passes"), fk_rule, fk_column, F.col("failed_key").cast("string")),
              (exists, F.lit(EXISTS), *own_key)]
    checked = _decided(rows, spec, checks, options, F.col("copy"), F.coalesce(loaded, no), F.col("too_long") | earlier | ~F.col("bound"),
                       F.col("key_unstored") & ~F.col("duplicate"))
    return checked.unionByName(_missing_rows(df.filter("missing IS NOT NULL"), spec))


def _key_facts(decisions: DataFrame, spec: TableSpec, stored: DataFrame) -> DataFrame:
    """Per key: `since` when it is stored, and the batches in which a row holding it was `accepted` and `kept` clean."""
    accepted = decisions.filter(F.col("rule").isNull() | (F.col("rule") == EXISTS))
    batch, none = F.col("batch_id"), F.lit(None).cast("int")
    facts = accepted.select(F.col(spec.pk).alias("key"), F.when(F.col("loaded"), batch).alias("since"), batch.alias("accepted"),
                            F.when(F.col("verdict") == CLEAN, batch).alias("kept"))
    old = stored.filter(F.col("kind") == spec.name).select("key", F.lit(BEFORE_ALL).alias("since"), none.alias("accepted"), none.alias("kept"))
    return facts.unionByName(old).groupBy("key").agg(F.min("since").alias("since"), F.collect_set("accepted").alias("accepted"),
                                                     F.collect_set("kept").alias("kept"))


def validate(batch: dict[str, DataFrame], store: dict[str, DataFrame], workspace: Workspace | None = None,
             options: Options = Options(), batch_ids: list[int] | None = None, named: DataFrame | None = None) -> Checked:
    """Every check of every batch, and what of it a load would append: one decision per landing row.

    Decisions and key facts are written once to the workspace (by default a new folder under the session's
    checkpoint folder), so each table is decided once however many outputs read it. `batch_ids` names the
    batches if the caller knows them, `named` the written result of `named_keys`.
    """
    ws = workspace if workspace is not None else Workspace(batch["customers"].sparkSession, purpose="validate")
    named = ws.stash(named_keys(batch), "named-keys") if named is None else named
    stored = ws.stash(stored_keys(store, named), "stored-keys")
    one_batch = batch_ids is not None and len(batch_ids) == 1
    facts: dict[str, DataFrame] = {}
    present: dict[str, list[int]] = {}
    decisions: dict[str, DataFrame] = {}
    for spec in BATCH_TABLES:
        keys = _narrow(batch[spec.name], spec, options)
        own = (stored.filter(F.col("kind") == spec.name).select(F.col("key").alias(spec.pk)) if spec.name in PARENTS
               else store[spec.name].select(spec.pk).distinct())
        decided = (_decide_child(keys, spec, facts, present, own, one_batch, options) if spec.fks
                   else _decide_customers(keys, stored, store[spec.name], one_batch, options, ws))
        decisions[spec.name] = ws.stash(decided, f"decisions-{spec.name}")
        if spec.name in PARENTS:
            past = decisions[spec.name].filter(F.col("rule").isNull() | ~F.col("rule").isin(MISSING, FORMAT))
            present[spec.name] = sorted(r.batch_id for r in past.select("batch_id").distinct().collect())  # one row per batch
            facts[spec.name] = ws.stash(_key_facts(decisions[spec.name], spec, stored), f"facts-{spec.name}")
    return Checked(batch, decisions, ws)


def verdict_rows(checked: Checked) -> DataFrame:
    """All tables' verdicts in one frame: table_name, batch_id, row_no, verdict, rule, column_name, value."""
    parts = [df.select(F.lit(name).alias("table_name"), "batch_id", "row_no", "verdict", "rule", "column_name",
                       "value")
             for name, df in checked.decisions.items()]
    return reduce(DataFrame.unionByName, parts)


def clean_rows(checked: Checked, table: str) -> DataFrame:
    """The kept rows of one table with its columns (national_id stripped), batch_id and row_no."""
    spec = TABLES[table]
    return checked.rows(table).filter(F.col("verdict") == F.lit(CLEAN)).select(*spec.names, "batch_id", "row_no")


def stored_foreign_key_issues(checked: Checked) -> DataFrame:
    """For rows rejected on a foreign key, the (parent key, value, child table) groups still absent from
    the parent's stored table: batch_id, table_name, column_name (the parent key), value, row_no (least)."""
    parts = []
    for spec in BATCH_TABLES:
        if spec.fks:
            parent_key = _first([(F.col("column_name") == fk.column, F.lit(fk.parent_key)) for fk in spec.fks])
            failing = checked.decisions[spec.name].filter(F.col("unstored") & F.col("rule").isin(FOREIGN_KEY, PARENT_NOT_LOADED))
            parts.append(failing.select("batch_id", F.lit(spec.name).alias("table_name"), parent_key.alias("column_name"),
                                        F.col("value").cast("long").alias("value"), "row_no"))
    return (reduce(DataFrame.unionByName, parts).groupBy("batch_id", "table_name", "column_name", "value")
            .agg(F.min("row_no").alias("row_no")))


def _wire_case(column: Column, table: str | None = None) -> Column:
    """Wire name of a column name (CustomerID, FromAccountID, ...)."""
    mapping = {}
    specs = [TABLES[table]] if table else list(BATCH_TABLES)
    for spec in specs:
        for c in spec.columns:
            mapping.setdefault(c.name, c.wire)
    expr = None
    for name, wire in mapping.items():
        expr = (F.when(column == F.lit(name), F.lit(wire)) if expr is None
                else expr.when(column == F.lit(name), F.lit(wire)))
    return expr.otherwise(column)


def _parent_key_wire(spec: TableSpec, column: Column) -> tuple[Column, Column]:
    """For a foreign-key column of `spec`: the parent key's wire name and the parent's stored label."""
    key_expr = None
    label_expr = None
    for fk in spec.fks:
        parent = TABLES[fk.parent]
        cond = column == F.lit(fk.column)
        kw = F.lit(parent.wire(fk.parent_key))
        lw = F.lit(parent.label)
        key_expr = F.when(cond, kw) if key_expr is None else key_expr.when(cond, kw)
        label_expr = F.when(cond, lw) if label_expr is None else label_expr.when(cond, lw)
    return key_expr, label_expr


def issue_log(checked: Checked, stored_fk: DataFrame) -> DataFrame:
    """Every issue with its message: one per rejected row, plus one per stored foreign-key lookup miss."""
    parts = []
    for spec in BATCH_TABLES:
        df = checked.decisions[spec.name].filter(F.col("rule").isNotNull())
        field = _wire_case(F.col("column_name"), spec.name)
        v = F.coalesce(F.col("value"), F.lit(""))
        if spec.fks:
            parent_key, parent_label = _parent_key_wire(spec, F.col("column_name"))
        else:
            parent_key, parent_label = F.lit(""), F.lit("")
        message = (
            F.when(F.col("rule") == MISSING, F.concat(F.lit("NULL/missing "), field, F.lit(f" in {spec.name}")))
            .when(F.col("rule") == FORMAT, F.concat(F.lit("Invalid NationalID format: "), v))
            .when(F.col("rule") == DUPLICATE, F.concat(F.lit("Duplicate "), field, F.lit(": "), v))
            .when(F.col("rule") == FOREIGN_KEY, F.concat(F.lit("Invalid foreign key "), field, F.lit(": "), v,
                                                          F.lit(" not found in "), parent_label))
            .when(F.col("rule") == PARENT_NOT_LOADED,
                  F.concat(F.lit("Foreign key reference field "), parent_key,
                           F.lit(" not yet loaded when processing "), field))
            .when(F.col("rule") == EXISTS, F.concat(field, F.lit(f" exists in database table {spec.label}: "), v))
        )
        parts.append(df.select(F.lit(spec.name).alias("table_name"), "batch_id", "row_no", "rule", "column_name",
                               "value", message.alias("message")))
    parent_label = None
    parent_wire = None
    for spec in BATCH_TABLES[:3]:
        cond = F.col("column_name") == F.lit(spec.pk)
        parent_label = F.when(cond, F.lit(spec.label)) if parent_label is None else parent_label.when(
            cond, F.lit(spec.label))
        parent_wire = F.when(cond, F.lit(spec.wire(spec.pk))) if parent_wire is None else parent_wire.when(
            cond, F.lit(spec.wire(spec.pk)))
    parts.append(stored_fk.select(
        "table_name", "batch_id", "row_no", F.lit(FOREIGN_KEY_NOT_STORED).alias("rule"), "column_name",
        F.col("value").cast("string").alias("value"),
        F.concat(F.lit("Foreign key "), parent_wire, F.lit(" not found in DB: "), parent_label).alias("message")))
    return reduce(DataFrame.unionByName, parts)


def summary(checked: Checked, issues: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Per batch and table: total_rows, clean_rows, issue_count and batch_passed."""
    names = [s.name for s in BATCH_TABLES]
    counts = reduce(DataFrame.unionByName, [
        checked.decisions[n].groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("verdict") == F.lit(CLEAN)).alias("clean_rows")).withColumn("table_name", F.lit(n))
        for n in names])
    issue_counts = issues.groupBy("batch_id", "table_name").agg(F.count(F.lit(1)).alias("issue_count"))
    grid = batch_ids.select("batch_id", F.explode(F.array(*[F.lit(n) for n in names])).alias("table_name"))
    zero = F.lit(0).cast("long")
    out = (grid.join(counts, on=["batch_id", "table_name"], how="left")
           .join(issue_counts, on=["batch_id", "table_name"], how="left")
           .select("batch_id", "table_name",
                   F.coalesce("total_rows", zero).alias("total_rows"),
                   F.coalesce("clean_rows", zero).alias("clean_rows"),
                   F.coalesce("issue_count", zero).alias("issue_count")))
    per_batch = out.groupBy("batch_id").agg(
        ((F.sum("issue_count") == 0) & (F.sum("total_rows") > 0)).alias("batch_passed"))
    return out.join(per_batch, on="batch_id", how="inner").select(
        "batch_id", "table_name", "total_rows", "clean_rows", "issue_count", "batch_passed")
