"""Joins between the event logs of a child table and its parent table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, overlay, struct, when

from varve.functions.events import (
    EVENT_ID,
    FILENAME,
    OP,
    SEQUENCE,
    STAMP_LENGTH,
    is_live,
    source_columns,
)
from varve.operators.frames import union_by_name
from varve.operators.newest import get_latest_events, select_sequenced_rows
from varve.operators.skew import HotKeys, salted_join
from varve.operators.snapshots import replay_log
from varve.operators.timeline import PreviousNonNull, with_window_features

_PARENT = "_cdc_parent"
_PLACE = "_cdc_place"
_IS_CHILD = "_cdc_is_child"


def with_current_parent(
    child_log: DataFrame,
    child_keys: Sequence[str],
    parent_log: DataFrame,
    parent_keys: Sequence[str],
    parent_columns: Sequence[str],
) -> DataFrame:
    """Left join the child's current rows to ``parent_columns`` of their live parents.

    ``parent_state`` is live, deleted or unknown. The child's foreign key columns must have the
    names in ``parent_keys``; a null in any of them matches no parent.
    """
    parents = get_latest_events(
        parent_log.dropna(subset=list(parent_keys)), parent_keys
    )
    parents = parents.select(*parent_keys, struct(OP, *parent_columns).alias(_PARENT))
    hot_keys = HotKeys.find(child_log, parent_keys)
    joined = salted_join(
        replay_log(child_log, child_keys), parents, parent_keys, "left", hot_keys
    )
    has_parent = is_live(f"{_PARENT}.{OP}")
    state = (
        when(has_parent, "live").when(isnull(_PARENT), "unknown").otherwise("deleted")
    )
    return joined.select(
        *source_columns(child_log),
        state.alias("parent_state"),
        *(
            when(has_parent, col(f"{_PARENT}.{name}")).alias(name)
            for name in parent_columns
        ),
    )


def with_parent_as_of(
    child_log: DataFrame,
    child_columns: Sequence[str],
    parent_log: DataFrame,
    parent_keys: Sequence[str],
    parent_columns: Sequence[str],
) -> DataFrame:
    """As-of join each live child event to the parent version that was valid at its event time.

    That version's sequence is ``parent_seq``. The two logs are unioned into one timeline per
    parent key and the latest parent event is forward-filled, which avoids joining each child to
    every version of its parent.
    """
    children = select_sequenced_rows(
        child_log.filter(is_live()), [*parent_keys, *child_columns]
    )
    # A tilde sorts after every digit, so a child follows all parent events with the same timestamp.
    child_sort_key = overlay(SEQUENCE, lit("~"), STAMP_LENGTH + 1, 0)
    children = children.withColumns({_PLACE: child_sort_key, _IS_CHILD: lit(True)})

    parent_log = parent_log.dropna(subset=list(parent_keys))
    parents = select_sequenced_rows(
        parent_log, [*parent_keys, *parent_columns, OP]
    ).select(
        *parent_keys,
        FILENAME,
        col(SEQUENCE).alias(_PLACE),
        struct(OP, SEQUENCE, *parent_columns).alias(_PARENT),
    )
    combined_keys = union_by_name(
        log.select(*parent_keys) for log in (child_log, parent_log)
    )
    timeline = with_window_features(
        union_by_name([children, parents]),
        HotKeys.find(combined_keys, parent_keys),
        {_PARENT: PreviousNonNull(col(_PARENT))},
        order=[_PLACE, FILENAME],
    )
    parent = when(is_live(f"{_PARENT}.{OP}"), col(_PARENT))
    return timeline.filter(_IS_CHILD).select(
        *EVENT_ID,
        *child_columns,
        parent[SEQUENCE].alias("parent_seq"),
        *(parent[name].alias(name) for name in parent_columns),
    )
