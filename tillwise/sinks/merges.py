"""Incremental updates to stored tables. Each rewrites only the affected partitions."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame

from tillwise.operators.aggregates import union_and_sum
from tillwise.sinks.folder import DraftRelease


def rewrite_partitions(
    draft: DraftRelease,
    name: str,
    partitions: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite ``partitions`` of a table by applying ``transform`` to their existing rows."""
    if partitions:
        draft.replace_partitions(
            name, partitions, transform(draft.base.read(name, partitions))
        )


def upsert(
    draft: DraftRelease,
    name: str,
    updates_df: DataFrame,
    keys: Sequence[str],
    outdated: DataFrame | None = None,
) -> None:
    """Insert ``updates_df``, replacing existing rows with the same non-null ``keys``.

    To delete additional rows, pass every key to delete as ``outdated``, including those in
    ``updates_df``.
    """
    outdated = (updates_df if outdated is None else outdated).select(*keys)

    def apply_updates(existing_df: DataFrame) -> DataFrame:
        return existing_df.join(outdated, list(keys), "left_anti").unionByName(
            updates_df
        )

    rewrite_partitions(
        draft, name, draft.base.partitions_of(name, outdated), apply_updates
    )


def merge_increments(
    draft: DraftRelease,
    name: str,
    partitions: Collection[str],
    increments: DataFrame,
    keys: Sequence[str],
) -> None:
    """Add ``increments`` to the existing totals by key. They must fall within ``partitions``."""
    rewrite_partitions(
        draft,
        name,
        partitions,
        lambda existing_df: union_and_sum([existing_df, increments], keys),
    )
