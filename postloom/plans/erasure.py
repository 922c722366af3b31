"""Process author erasure requests, cascading the deletes to all dependent rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.model.tables import AUTHORS, CONVERSATIONS, REFERENCES, ALL_TABLES, Table
from postloom.operators.integrity import IntegrityError
from postloom.operators.joins import lookup_join
from postloom.plans.repair import DANGLING_REFERENCES, publish, published_tables
from postloom.scratch import materialize, materialize_with_metric, temporary_tables
from postloom.session import run_in_parallel
from postloom.sources import files
from postloom.sources.warehouse import Transaction, Warehouse


class ErasureResult(NamedTuple):
    """The ten ``tables`` after erasure, published unless ``refusal`` holds an integrity error."""

    tables: dict[str, DataFrame]
    refusal: IntegrityError | None


def erase_authors(
    tables: Mapping[str, DataFrame], requests: DataFrame, target: Warehouse
) -> ErasureResult:
    """Publish the ten ``tables`` without the authors whose ``author_id`` is in ``requests``.

    The delete cascades to their posts, those posts' child rows and all references to them.
    Remaining rows keep their ids. Duplicate, null and unknown ids are ignored. If ``tables``
    includes dangling references, they are carried over, except those from erased posts, so that
    incremental loads can continue.

    A warehouse retains earlier versions, so ``target`` must be new or previously used only for
    the same requests. This ensures that no erased row is ever written to it. Decommission the old
    warehouse afterwards.
    """
    spark = target.spark
    with temporary_tables(spark):
        requested_ids = requests.selectExpr("author_id AS id").dropna().distinct()
        author_ids, digest = materialize_with_metric(
            requested_ids, F.sum(F.xxhash64("id").cast("decimal(28)"))
        )
        txn = _reserve_warehouse(target, int(digest or 0))
        posts_to_erase = _join_on_ids(
            tables[CONVERSATIONS.name], "author_id", author_ids, "left_semi"
        )
        erased_ids = {
            AUTHORS.name: author_ids,
            CONVERSATIONS.name: materialize(posts_to_erase.select("id")),
        }

        def write_remaining_rows(name: str, table: Table) -> None:
            df = tables[name]
            foreign_keys = {field.name: field.references for field in table.fields}
            for column, parent in (
                {"id": name} if name in erased_ids else foreign_keys
            ).items():
                if parent in erased_ids:
                    df = _join_on_ids(df, column, erased_ids[parent], "left_anti")
            txn.replace(name, df.select(*table.columns))

        table_defs = {table.name: table for table in ALL_TABLES} | {
            DANGLING_REFERENCES: REFERENCES
        }
        run_in_parallel(
            spark,
            *(partial(write_remaining_rows, name, table_defs[name]) for name in tables),
        )
    try:
        publish(txn)
    except IntegrityError as error:
        return ErasureResult(published_tables(txn), error)
    return ErasureResult(published_tables(txn), None)


def _join_on_ids(df: DataFrame, join_key: str, ids: DataFrame, how: str) -> DataFrame:
    if join_key == "id":
        return df.join(ids, "id", how)
    return lookup_join(df, ids.toDF(join_key), join_key, how, salt_by=["id"])


def _reserve_warehouse(target: Warehouse, digest: int) -> Transaction:
    """Reserve an unused warehouse for the set of erased authors identified by ``digest``."""
    txn = target.begin()
    if txn.progress.get("erased_authors") != digest:
        if txn.version or set(files.list_names(target.spark, target.root)) - {
            "_manifests"
        }:
            raise ValueError(
                f"{target.root} may hold erased rows; erase into a new folder"
            )
        txn.progress["erased_authors"] = digest
        txn.commit()
    return txn
