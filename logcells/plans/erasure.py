"""Erase accounts from a cell table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcells import storage
from logcells.functions.text import not_blank
from logcells.operators.hot_keys import salted_left_join
from logcells.operators.versions import filter_by_keys, prefilter_versions
from logcells.sinks.cell_table import CELLS, CellTable

ACCOUNT_FIELDS = ("uid", "uid2")


@dataclass(frozen=True)
class ErasureResult:
    """The result of an account erasure.

    ``report`` has row and version counts per account, plus removed and retained totals.
    ``rejected`` contains requests with no account ID. ``superseded`` lists paths that the table no
    longer reads but that may still contain erased versions. The library never deletes a table's
    files, so the erasure is only complete once the table's owner deletes these paths.
    """

    report: DataFrame
    rejected: DataFrame
    superseded: list[str]


@storage.scratch_scope()
def erase_accounts(requests: DataFrame, table: CellTable) -> ErasureResult:
    """Delete every row whose key, or any version of a user field, matches a requested account.

    A single atomic commit deletes the rows and persists an audit receipt and the rejected requests.
    """
    snapshot = len(table.log.commits())
    versions = table.versions(snapshot)
    has_account = not_blank(F.col("account_id"))
    accounts = requests.filter(has_account).groupBy("account_id")
    accounts = accounts.agg(F.min("requested_at").alias("first_requested_at"))

    account_rows = storage.materialize(
        _find_account_rows(versions, accounts), "owned-rows"
    )
    rows_to_delete = (
        filter_by_keys(versions, account_rows.select("row_key").distinct())
        .groupBy("row_key")
        .count()
    )
    rows_to_delete = storage.materialize(rows_to_delete, "doomed-rows")
    account_counts = (
        account_rows.join(rows_to_delete, "row_key")
        .groupBy("account_id")
        .agg(*_count_aggregates())
    )
    account_summary = accounts.join(account_counts, "account_id", "left").fillna(0)
    receipt = _summarize_scope("removed", rows_to_delete).unionByName(
        account_summary.withColumn("scope", F.lit("account")), allowMissingColumns=True
    )

    rejected = requests.filter(~has_account)
    erasure_id = f"erasure-{storage.new_job_id()}"
    commit = table.keep_only(
        "erase",
        lambda df: filter_by_keys(df, rows_to_delete.select("row_key"), keep=False),
        snapshot,
        {f"{erasure_id}-receipt": receipt, f"{erasure_id}-rejected": rejected},
    )
    retained_summary = _summarize_scope(
        "kept", table.versions_in([commit]).groupBy("row_key").count()
    )
    receipt = table.log.read(f"{erasure_id}-receipt", receipt.schema)
    prior_commits = [c for c in table.log.commits()[:snapshot] if CELLS in c.folders]
    adopted_paths = [
        c.details["adopted"] for c in prior_commits if "adopted" in c.details
    ]
    return ErasureResult(
        report=receipt.unionByName(retained_summary, allowMissingColumns=True),
        rejected=table.log.read(f"{erasure_id}-rejected", rejected.schema),
        superseded=[*adopted_paths, *table.log.folders(CELLS, prior_commits)],
    )


def _find_account_rows(versions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the distinct (``account_id``, ``row_key``) pairs for the requested accounts."""
    user_id = F.when(F.col("qualifier").isin(*ACCOUNT_FIELDS), F.col("cell_value"))
    candidates = versions.select(
        "row_key", F.explode(F.array("row_key", user_id)).alias("account_id")
    )
    candidates = prefilter_versions(
        candidates.dropna(), accounts, "account_id"
    ).distinct()
    requested = accounts.select("account_id", F.lit(True).alias("is_requested"))
    return (
        salted_left_join(candidates, requested, ["account_id"], "row_key")
        .dropna()
        .drop("is_requested")
    )


def _summarize_scope(scope: str, rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.lit(scope).alias("scope"), F.lit("").alias("account_id"), *_count_aggregates()
    )


def _count_aggregates() -> tuple[Column, Column]:
    return F.count("*").alias("row_count"), F.zeroifnull(F.sum("count")).alias(
        "version_count"
    )
