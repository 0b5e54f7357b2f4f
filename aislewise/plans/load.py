"""The load stage: merge a batch of listings into the catalog, all of it or none."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from aislewise.operators import merge
from aislewise.operators.names import (
    NAME_TABLES,
    NameTable,
    build_name_rows,
    resolve_ids,
    find_new_names,
    with_names,
)
from aislewise.rows import union_all
from aislewise.schemas import CATALOG_TABLES, METRIC_KEY, PRODUCT_KEY, id_column
from aislewise.session import run_concurrently
from aislewise.sources.catalog import (
    PARTITION_LAYOUTS,
    fill_missing_table_counts,
    overwrite_catalog_table,
)
from aislewise.sources.deliveries import append_new_rows
from aislewise.sources.scratch import Scratch
from aislewise.sources.store import Draft, Run, Version, open_latest_version

log = logging.getLogger(__name__)

# An audit column beside the declared ones: the catalog version whose load last set the row.
_LOAD_NO = "load_no"

_KEYS = {"products": PRODUCT_KEY, "product_metrics": METRIC_KEY}


@dataclass(frozen=True)
class LoadOptions:
    """How a batch is merged.

    Attributes:
        load_time: becomes `created_at` of new rows and `updated_at` of listed products.
        tables: the catalog tables to merge into.
        out_of_order: remember each row's `ingest_seq`, and let no lower one replace it. Streams
            need this; between ordinary loads the later batch wins.
        on_written: called with each table's name once it is written, before anything is published.
    """

    load_time: datetime
    tables: Collection[str] = tuple(CATALOG_TABLES)
    out_of_order: bool = False
    on_written: Callable[[str], None] = partial(log.info, "merged %s")


class LoadResult(NamedTuple):
    """The catalog before and after a load, and its outcome.

    A load is 'aborted' if it accepts no record, and 'skipped' if its run has finished before.
    """

    before: Version
    after: Version
    outcome: Literal["loaded", "aborted", "skipped"] = "loaded"

    def rows(self, table: str) -> DataFrame:
        """A table after the load, with each row's `stored_id` from before and the load's `action`.

        The action is 'inserted', 'updated' (listed again, changed or not) or 'kept'.
        """
        rows = self.after.read(table)
        row_id = col(id_column(table))
        was_stored = row_id <= self.before.last_id(table)
        load_no = col(_LOAD_NO) if _LOAD_NO in rows.columns else lit(0)
        action = when(~was_stored, "inserted").when(
            load_no > self.before.number, "updated"
        )
        return rows.withColumns(
            {"stored_id": when(was_stored, row_id), "action": action.otherwise("kept")}
        )

    def named_products(self) -> DataFrame:
        """The `rows` of the products, one per product id, with their category and company name."""
        products = self.rows("products")
        if _may_have_duplicate_ids(products):
            products = merge.deduplicate_products(products)
        return with_names(
            products, self.after.read("categories"), self.after.read("companies")
        )

    def summary(self) -> DataFrame:
        """Per table, the rows before and after, and how many were inserted, updated or dropped."""
        action = col("action")
        before = count_if(action.isNull())
        inserted = count_if(action == "inserted")
        counts = (
            union_all(map(self._actions, CATALOG_TABLES))
            .groupBy("table_name")
            .agg(
                before.alias("rows_before"),
                inserted.alias("inserted"),
                count_if(action == "updated").alias("updated"),
                (before + inserted - F.count(action)).alias("dropped"),
                F.count(action).alias("rows_after"),
            )
        )
        return fill_missing_table_counts(counts)

    def _actions(self, table: str) -> DataFrame:
        """The `action` of each row after the load, and a null for each row before it."""
        states = [self.rows(table).select("action")]
        if self.before.has(table):
            states.append(self.before.read(table).select())
        return union_all(states).withColumn("table_name", lit(table))


def load_listings(
    raw: DataFrame, location: str, options: LoadOptions, run: Run | None = None
) -> LoadResult:
    """Clean scraped records, quarantine those refused, and merge the rest into the catalog."""
    change = partial(clean_and_merge, raw, options=options)
    return publish_load(open_latest_version(raw.sparkSession, location), change, run)


def publish_load(
    before: Version, change: Callable[[Draft], bool], run: Run | None
) -> LoadResult:
    """Publish a load, whose `change` to a draft tells whether it accepted any record.

    If it accepted none, only what it set aside is published, and `run` stays open for a retry.
    """
    if run and before.has_finished(run):
        log.info("run %r has finished before and is skipped", run.name)
        return LoadResult(before, before, "skipped")
    draft = before.draft()
    if change(draft):
        return LoadResult(before, draft.publish(run))
    log.error("no record was accepted, so the load is aborted")
    return LoadResult(before, draft.publish(), "aborted")


def clean_and_merge(raw: DataFrame, draft: Draft, options: LoadOptions) -> bool:
    """As `merge_listings`, with the refused records added to the draft's quarantine."""
    return merge_listings(raw, draft, options, partial(quarantine_listings, draft))


def quarantine_listings(draft: Draft, refused: DataFrame) -> None:
    """Add refused records to `quarantined_listings`, unless they are there already."""
    append_new_rows(draft, "quarantined_listings", refused)


def merge_listings(
    raw: DataFrame,
    draft: Draft,
    options: LoadOptions,
    set_aside: Callable[[DataFrame], None],
) -> bool:
    """Merge a batch: categories and companies, then products, then metrics.

    The refused records are handed to `set_aside`. Returns whether any record was accepted; if none
    was, no catalog table is touched. `raw` is read once, and only changed partitions are written.
    """
    for table, schema in CATALOG_TABLES.items():
        draft.declare(table, schema)
    is_accepted = col("reason").isNull()
    with Scratch(draft.spark) as scratch:
        judged, touched = scratch.stage_measured(
            merge.validate_and_compact(raw),
            *(draft.partitions(by, is_accepted) for by in PARTITION_LAYOUTS.values()),
        )
        steps = [partial(set_aside, judged.filter(~is_accepted).drop("first_seq"))]
        if any(touched):
            listings = judged.filter(is_accepted)
            partitions = dict(zip(PARTITION_LAYOUTS, touched))
            steps.append(_Merge(draft, options, scratch, listings, partitions).run)
        run_concurrently(draft.spark, *steps)
    return any(touched)


def _may_have_duplicate_ids(products: DataFrame) -> bool:
    """Only an imported table can repeat a product id; the first load rewrites it without them."""
    return _LOAD_NO not in products.columns


class _Changes(NamedTuple):
    """The `rows` that go into a table, how many are `inserted`, and the partitions they fall in."""

    table: str
    rows: DataFrame
    keys: DataFrame
    inserted: int
    partitions: list[str]


@dataclass
class _Merge:
    """The steps of `merge_listings`, given accepted `listings` and the partitions they `touch`."""

    draft: Draft
    options: LoadOptions
    scratch: Scratch
    listings: DataFrame
    touch: dict[str, list[str]]

    def run(self) -> None:
        """Work out all changes side by side; write each table after those that it refers to."""
        wanted = (names for names in NAME_TABLES if names.table in self.options.tables)
        products, metrics, *_ = run_concurrently(
            self.draft.spark,
            partial(self._changes, "products", merge.get_product_updates),
            partial(self._changes, "product_metrics", merge.get_metric_updates),
            *(partial(self._add_names, names) for names in wanted),
        )
        if products:
            names = self.draft.read("categories"), self.draft.read("companies")
            rows = resolve_ids(products.rows, *names).drop("category", "company")
            updated = rows.withColumn("updated_at", lit(self.options.load_time))
            self._write(products._replace(rows=updated))
        if metrics:
            self._write(metrics)

    def _add_names(self, names: NameTable) -> None:
        stored = self.draft.read(names.table)
        last_id = self.draft.last_id(names.table)
        listed = merge.get_incoming_names(self.listings, names.field)
        unknown, [count] = self.scratch.stage_measured(
            find_new_names(listed, stored, names), F.count("*")
        )
        if count:
            rows = build_name_rows(
                unknown, stored, names, last_id, self.options.load_time
            )
            self.draft.append(names.table, rows)
        self._finish(names.table, count)

    def _changes(
        self, table: str, reduction: Callable[[DataFrame], DataFrame]
    ) -> _Changes | None:
        """Stage the listed rows that are to replace stored ones, so that their size is known."""
        if table not in self.options.tables:
            return None
        key, row_id = _KEYS[table], id_column(table)
        listed = reduction(self.listings)
        stored = self._stored(table, self.touch[table])
        if not self.options.out_of_order:
            listed = listed.drop("ingest_seq")
        marks = {"ingest_seq"}.intersection(listed.columns, stored.columns)
        matched = merge.with_stored_row(
            listed, stored, key, row_id, "created_at", *marks
        )
        changes, measures = self.scratch.stage_measured(
            matched.filter(merge.is_newer_than_stored()) if marks else matched,
            count_if(col("stored").isNull()),
            self.draft.partitions(PARTITION_LAYOUTS[table]),
        )
        last_id = self.draft.last_id(table)
        load_time = self.options.load_time
        rows = merge.with_surrogate_key(changes, key, row_id, last_id, load_time)
        rows = rows.withColumn(_LOAD_NO, lit(self.draft.number))
        return _Changes(table, rows, changes.select(key), *measures)

    def _write(self, changes: _Changes) -> None:
        table = changes.table
        is_whole = self._is_imported(table)
        stored = self._stored(table, None if is_whole else changes.partitions)
        kept = stored.join(changes.keys, _KEYS[table], "left_anti").select(
            stored.columns
        )
        rows = union_all([kept, changes.rows])
        if is_whole:
            overwrite_catalog_table(self.draft, table, rows)
        else:
            self.draft.replace_partitions(
                table, rows, PARTITION_LAYOUTS[table], changes.partitions
            )
        self._finish(table, changes.inserted)

    def _is_imported(self, table: str) -> bool:
        return table == "products" and _may_have_duplicate_ids(
            self.draft.read(table, partitions=())
        )

    def _stored(self, table: str, partitions: list[str] | None) -> DataFrame:
        rows = self.draft.read(table, partitions)
        return merge.deduplicate_products(rows) if self._is_imported(table) else rows

    def _finish(self, table: str, inserted: int) -> None:
        self.draft.reserve_ids(table, self.draft.last_id(table) + inserted)
        self.options.on_written(table)
