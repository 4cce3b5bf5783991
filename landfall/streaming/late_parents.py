"""Distinguish orphan records from records with a late-arriving parent."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.text import cleaned
from landfall.loading.keys import accepted
from landfall.operators.frames import union_all
from landfall.operators.joins import (
    fits_broadcast,
    split_by_candidate_keys,
    stored_lookup_join,
)
from landfall.sources.commits import KeyedTable, Revision
from landfall.sources.scratch import materialize
from landfall.sources.warehouse import Warehouse
from landfall.spec import Entity
from landfall.spec.entities import LOADED_AT, POSITION
from landfall.streaming.job import StreamingJob


def _filter_early_arrivals(children: DataFrame) -> DataFrame:
    return children.filter(
        F.col("known_at").isNull() | (F.col("known_at") > F.col(LOADED_AT))
    )


class LateParentTracker(StreamingJob):
    """Tracks child records whose parent had not yet arrived when they were loaded.

    A parent's ``known_at`` is the earliest load time among its records. It can only decrease as more records
    arrive, so a child whose parent was on time never becomes early, and only early arrivals are kept in state.
    """

    def __init__(self, warehouse: Warehouse, child: Entity, field: str, parent: Entity):
        super().__init__(warehouse, f"{child.name}_waiting_for_{field}")
        self.child = child
        self.field = field
        self.parent = parent
        self._known = KeyedTable(self.store, "parents", [field])
        self._waiting = KeyedTable(self.store, "waiting", POSITION, by=[field])

    def watch(
        self, children: DataFrame, parents: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on the streams of staged child and parent records."""
        key_columns = (
            cleaned(name).alias(name) for name in (self.child.natural_key, self.field)
        )
        child_events = (
            accepted(children, self.child)
            .select(*POSITION, *key_columns, LOADED_AT)
            .dropna()
        )
        parent_events = accepted(parents, self.parent).select(
            cleaned(self.parent.natural_key).alias(self.field),
            F.col(LOADED_AT).alias("known_at"),
        )
        return self.start(union_all([child_events, parent_events]), interval)

    def waiting(self) -> DataFrame:
        """Return the early arrivals, each marked ``resolved`` (with its parent's load time) or ``orphan``."""
        outcome = F.when(F.col("known_at").isNull(), "orphan").otherwise("resolved")
        columns = [*POSITION, self.child.natural_key, self.field]
        return self._waiting.read().select(
            *columns, outcome.alias("outcome"), F.col("known_at").alias("resolved_at")
        )

    def _note_parents(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return the parents that are new or have an earlier ``known_at`` than the stored one."""
        updates = events.groupBy(self.field).agg(F.min("known_at").alias("known_at"))
        if self._known.last_commit(before=batch_id):
            existing = self._known.rows_for(
                updates.select(self.field), before=batch_id
            ).toDF(self.field, "_before")
            is_new_or_earlier = F.col("_before").isNull() | (
                F.col("known_at") < F.col("_before")
            )
            updates = (
                updates.join(existing, self.field, "left")
                .filter(is_new_or_earlier)
                .drop("_before")
            )
        return self._known.commit(updates, batch_id)

    def _with_parents(self, children: DataFrame) -> DataFrame:
        """Join the parent's ``known_at`` onto new children. Rows that cannot match a parent skip the shuffle."""
        parents = self._known.read()
        # With many children, pre-filtering the parents would shuffle more data than joining all of them.
        if not fits_broadcast(parents) and children.count() < parents.count():
            parents = materialize(
                self._known.rows_for(children.select(self.field).distinct())
            )
        if fits_broadcast(parents):
            return stored_lookup_join(children, parents, self.field)
        candidates, orphans = split_by_candidate_keys(children, parents, [self.field])
        return union_all(
            [
                stored_lookup_join(candidates, parents, self.field, census=children),
                orphans,
            ]
        )

    def _still_early(self, updates: DataFrame, children: DataFrame) -> DataFrame:
        """Apply the parent ``updates`` to tracked children and return those that are still early arrivals."""
        joined = stored_lookup_join(
            children,
            updates.toDF(self.field, "_now"),
            self.field,
            census=self._waiting.read(),
        )
        return _filter_early_arrivals(
            joined.withColumn("known_at", F.coalesce("_now", "known_at")).drop("_now")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_parent = F.col("known_at").isNotNull()
        updates = self._note_parents(batch.filter(is_parent), batch_id)
        early_arrivals = _filter_early_arrivals(
            self._with_parents(batch.filter(~is_parent).drop("known_at"))
        )
        self._waiting.commit(
            early_arrivals,
            batch_id,
            revision=Revision(updates, partial(self._still_early, updates)),
        )
