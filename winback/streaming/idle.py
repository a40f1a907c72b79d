"""Idle-cart detection on the activity stream, and the once-only reminder filter.

``idle_carts`` keeps state with ``applyInPandasWithState`` and an event-time
timeout.  Of each cart it holds the creation time, the first order time, the
events whose quiet period is not yet settled by the watermark (older ones are
dropped from the state), and whether it was already emitted.  Carts with ids
close to each other are handled in one call.  A cart is emitted at the first
non-order event that is followed by four quiet hours with no order up to
then, once the watermark has passed that moment (so no later on-time event can
change the answer), and only within its lookback: before midnight of its first
event's date plus ``lookback_days + 1`` days.  At that midnight the cart's
events leave the state; its creation time and the emitted flag stay for
``remember_days`` more, so a cart that comes back is not taken for a new one.
The state is checkpointed, so a restart never emits a cart twice.

``remind_once`` is a separate query over the idle-cart sink: de-duplication on
``id_cart``, then an anti-join with the carts in the send log as it is by then.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from winback.model import GUEST_CUSTOMER
from winback.operators.audience import reminded_log
from winback.sources import sinks

# The state function runs in Python workers, which need not have this package
# installed: ship this module's code with the function instead of by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HOUR_US = 3_600_000_000
_DAY_US = 24 * _HOUR_US
#: Later than any event.
_NEVER = 1 << 62
#: Carts with successive ids share a state of at most 2 to this power carts.
_BLOCK_BITS = 10

IDLE_OUTPUT = ("id_cart bigint, id_customer bigint, created_at bigint, last_touch bigint, "
               "fire_at bigint")
#: What the state holds of each cart of a block, and of each event that is not settled yet.
_CARTS = {"id_cart": "int64", "created": "int64", "first_order": "int64", "emitted": "bool"}
_EVENTS = {"id_cart": "int64", "event_id": "int64", "ts_us": "int64", "is_order": "bool", "id_customer": "int64"}
IDLE_STATE = ("carts array<bigint>, created array<bigint>, first_order array<bigint>, emitted array<boolean>, "
              "event_carts array<bigint>, event_ids array<bigint>, ts array<bigint>, is_order array<boolean>, "
              "customers array<bigint>")


def _idle_state_fn(idle_hours: int, lookback_days: int, remember_days: int):
    idle_us = idle_hours * _HOUR_US

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState):
        known = state.get if state.exists else [[]] * (len(_CARTS) + len(_EVENTS))
        carts = pd.DataFrame({c: pd.Series(v, dtype=t) for (c, t), v in zip(_CARTS.items(), known)})
        events = pd.DataFrame({c: pd.Series(v, dtype=t) for (c, t), v in zip(_EVENTS.items(), known[len(_CARTS):])})
        new = pd.concat([events.head(0), *(b[list(_EVENTS)] for b in batches if not b.empty)])
        new = new[~new["id_cart"].isin(carts.loc[carts["emitted"], "id_cart"])]
        seen = pd.DataFrame({"id_cart": new["id_cart"], "created": new["ts_us"],
                             "first_order": new["ts_us"].where(new["is_order"], _NEVER), "emitted": False})
        carts = pd.concat([carts, seen]).groupby("id_cart").agg(
            {"created": "min", "first_order": "min", "emitted": "max"})
        watermark_ms = state.getCurrentWatermarkMs()
        watermark_us = watermark_ms * 1000
        carts["end"] = (carts["created"] // _DAY_US + lookback_days + 1) * _DAY_US
        carts["forget"] = carts["end"] + remember_days * _DAY_US

        events = pd.concat([events, new]).sort_values(["id_cart", "ts_us", "event_id"], ignore_index=True)
        events["fire"] = events["ts_us"] + idle_us
        # Of events at the same time, the last one knows when the next event came.
        events["next"] = events.groupby("id_cart")["ts_us"].shift(-1, fill_value=_NEVER)
        events["next"] = events.groupby(["id_cart", "ts_us"])["next"].transform("max")
        events = events.join(carts[["created", "first_order", "end"]], on="id_cart")
        idle = events[~events["is_order"] & (events["fire"] < events["end"]) & (events["next"] > events["fire"])
                      & (events["first_order"] > events["fire"])].drop_duplicates("id_cart")
        due = idle["fire"] <= watermark_us
        if due.any():
            yield idle.loc[due, ["id_cart", "id_customer", "created", "ts_us", "fire"]].set_axis(
                ["id_cart", "id_customer", "created_at", "last_touch", "fire_at"], axis=1)
        carts.loc[idle.loc[due, "id_cart"], "emitted"] = True

        carts = carts[carts["forget"] > watermark_us]
        if carts.empty:
            state.remove()
            return
        wake = carts["end"].where(~carts["emitted"] & (carts["end"] > watermark_us), carts["forget"]).min()
        wake = int(min(wake, idle.loc[~due, "fire"].min())) if not due.all() else int(wake)
        # Events whose quiet period ended at or before the watermark are settled:
        # later on-time events cannot change them, so only newer ones are kept.
        events = events[(events["fire"] > watermark_us) & (events["end"] > watermark_us)
                        & ~events["id_cart"].isin(carts.index[carts["emitted"]])]
        carts = carts.reset_index()
        state.update(tuple(f[c].tolist() for f, names in ((carts, _CARTS), (events, _EVENTS)) for c in names))
        state.setTimeoutTimestamp(max(-(-wake // 1000) - 1, watermark_ms))

    return step


def idle_carts(events: DataFrame, idle_hours: int = 4, lookback_days: int = 7,
               delay: str = "1 hour", remember_days: int = 365) -> DataFrame:
    """Carts idle for ``idle_hours`` without an order, emitted once each.

    A cart that comes back more than ``remember_days`` after its lookback
    counts as new.
    """
    prepared = (events.withWatermark("ts", delay)
                .select(F.shiftright("id_cart", _BLOCK_BITS).alias("block"), "id_cart", "event_id", "ts",
                        F.unix_micros("ts").alias("ts_us"),
                        (F.col("kind") == F.lit("order")).alias("is_order"),
                        F.coalesce("id_customer", F.lit(GUEST_CUSTOMER)).alias("id_customer")))
    fired = prepared.groupBy("block").applyInPandasWithState(
        _idle_state_fn(idle_hours, lookback_days, remember_days), IDLE_OUTPUT, IDLE_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    return fired.select(
        "id_cart", "id_customer", F.timestamp_micros("created_at").alias("created_at"),
        F.timestamp_micros("last_touch").alias("last_touch"),
        F.timestamp_micros("fire_at").alias("fire_at"))


def remind_once(idle: DataFrame, open_log: Callable[[], DataFrame], path: str) -> DataStreamWriter:
    """A ``foreachBatch`` writer passing each idle cart on to the table at ``path`` once, if never logged.

    ``open_log`` reads the send log anew for every batch.  A cart that was
    passed on, or suppressed, stays known for good.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.join(reminded_log(open_log()).select("id_cart").distinct(), "id_cart", "left_anti")
        sinks.write_batch(fresh, path, batch_id, lambda rows: rows)

    return idle.dropDuplicates(["id_cart"]).writeStream.foreachBatch(apply)


def read_reminded(spark: SparkSession, path: str) -> DataFrame:
    """The carts that ``remind_once`` passed on to ``path``."""
    return sinks.read_batches(spark, path, "id_cart long, id_customer long, created_at timestamp, "
                                           "last_touch timestamp, fire_at timestamp")
