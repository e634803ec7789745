"""Item hooks: user-defined transformations applied between extraction and writing a feed.

Every feed writer takes an `item_hook`, a function that transforms a DataFrame of items. It may
modify or drop rows, must preserve the columns, and must be deterministic. `OrderedHooks` builds
one from named steps, and can also report which step dropped an item.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ItemHook = Callable[[DataFrame], DataFrame]


def keep_items(items: DataFrame) -> DataFrame:
    """Return the items unchanged. This is the default item hook."""
    return items


@dataclass(frozen=True)
class Hook:
    """A step that applies the column updates in `changes`, then drops items matching `drop_if`.

    Both accept Columns or SQL expressions. Updates to columns missing from a feed are skipped.
    """

    name: str
    changes: Mapping[str, Column | str] = field(default_factory=dict)
    drop_if: Column | str = "false"


class OrderedHooks:
    """An item hook that applies steps in order, each to the output of the previous one."""

    def __init__(self, *hooks: Hook):
        self._hooks = hooks

    def __call__(self, items: DataFrame) -> DataFrame:
        return self.traced(items).filter("dropped_by IS NULL").drop("dropped_by")

    def traced(self, items: DataFrame) -> DataFrame:
        """Apply the steps and return all items, with `dropped_by` naming any step that dropped one.

        Dropped items retain the values they had when they were dropped.
        """
        result = items.withColumn("dropped_by", F.lit(None).cast("string"))
        is_retained = F.col("dropped_by").isNull()
        for hook in self._hooks:
            changes = {
                name: F.when(is_retained, _to_column(value)).otherwise(F.col(name))
                for name, value in hook.changes.items()
                if name in items.columns
            }
            dropped_by = F.coalesce(
                "dropped_by", F.when(_to_column(hook.drop_if), hook.name)
            )
            result = result.withColumns(changes).withColumn("dropped_by", dropped_by)
        return result


CLEAN_TITLES = OrderedHooks(
    Hook("require_game", drop_if="app_id IS NULL OR app_id = ''"),
    Hook("trim_title", {"title": r"nullif(btrim(title, ' \t\r\n'), '')"}),
    Hook("require_title", drop_if="title IS NULL"),
)


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value
