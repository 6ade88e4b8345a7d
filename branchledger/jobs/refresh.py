"""Daily full refresh from bronze through silver to gold, overwriting the previous day's outputs.

Every run rebuilds all outputs, so missed days need no backfill and late-arriving rows are
assigned to the correct month on the next run.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from branchledger.functions.parsing import text_literal
from branchledger.jobs.exports import PERFORMANCE_CSV, STATEMENTS_CSV
from branchledger.jobs.gold import DAILY_OUTPUTS, silver_to_gold
from branchledger.jobs.silver import bronze_to_silver
from branchledger.jobs.warehouse import GOLD_TABLES, Warehouse
from branchledger.operators.joins import union_by_name
from branchledger.parallel import run_concurrently
from branchledger.sources.journal import Journal
from branchledger.sources.layers import Location
from branchledger.tables import DAILY_TABLES, DEFAULT_RUN_TIME

log = logging.getLogger(__name__)

SILVER_STEP = "silver"


class DailyRunCheckpoint:
    """Track the completed steps of a daily run in the warehouse journal.

    Resumes the last run if it is from the same day and unfinished. Otherwise a new run is recorded
    immediately, because the layers are about to be overwritten and will no longer match the
    previous run's checkpoint.
    """

    def __init__(self, journal: Journal, day: date):
        self._journal = journal
        self._day = day.isoformat()
        self._lock = threading.Lock()
        self._number = journal.last_number()
        last_entry = journal.read(self._number)
        is_resuming = last_entry.get("day") == self._day and not last_entry["finished"]
        self.done: list[str] = last_entry["done"] if is_resuming else []
        if not is_resuming:
            self._write(finished=False)

    def record(self, step: str) -> None:
        with self._lock:
            self.done.append(step)
            self._write(finished=False)

    def finish(self) -> None:
        self._write(finished=True)

    def _write(self, finished: bool) -> None:
        entry = {"day": self._day, "done": self.done, "finished": finished}
        self._journal.write(self._number + 1, entry)
        self._number += 1


def full_refresh(
    warehouse: Warehouse,
    run_time: datetime,
    outputs: Sequence[str] = DAILY_OUTPUTS,
    stop_after: Sequence[str] | None = None,
) -> list[str]:
    """Refresh silver and then gold, or resume an interrupted refresh from the same day.

    Gold takes its audit timestamps from silver, so a resumed run gives the same result as an
    uninterrupted one. `stop_after` ends the run once those gold outputs are written and leaves the
    rest for the next invocation. Returns the completed steps.
    """
    checkpoint = DailyRunCheckpoint(warehouse.journal, run_time.date())
    is_resuming = SILVER_STEP in checkpoint.done
    if is_resuming:
        log.info(
            "continuing today's run, which has done: %s", ", ".join(checkpoint.done)
        )
    else:
        bronze_to_silver(warehouse, run_time)
        checkpoint.record(SILVER_STEP)
    requested_outputs = outputs if stop_after is None else stop_after
    pending_outputs = [
        output for output in requested_outputs if output not in checkpoint.done
    ]
    silver_to_gold(
        warehouse, pending_outputs, checkpoint.record, fresh_silver=not is_resuming
    )
    if stop_after is None:
        checkpoint.finish()
    return checkpoint.done


def list_outputs(warehouse: Warehouse) -> DataFrame:
    """Return the row, column and distinct branch counts of each daily refresh output."""
    stages = (
        (
            "silver",
            warehouse.silver,
            [spec.name for spec in DAILY_TABLES],
            STATEMENTS_CSV,
        ),
        ("gold", warehouse.gold, GOLD_TABLES, PERFORMANCE_CSV),
    )
    readers = {}
    for stage, layer, tables, export in stages:
        readers |= {
            (stage, layer.stored_name(name)): partial(layer.read, name)
            for name in tables
        }
        readers[stage, export] = partial(warehouse.exports.read, export)
    output_dfs = run_concurrently(warehouse.spark, *readers.values())

    # Union the outputs before aggregating, so all counts take only two shuffles in total.
    metadata_rows, tagged_dfs = [], []
    for output_id, (names, df) in enumerate(zip(readers, output_dfs)):
        has_branches = "branch_id" in df.columns
        values = [output_id, *map(text_literal, names), len(df.columns), has_branches]
        metadata_rows.append(f"({', '.join(map(str, values))})")
        tagged_dfs.append(
            df.selectExpr(f"{output_id} AS output", *["branch_id"] * has_branches)
        )
    columns = "output, layer, table_name, column_count, has_branches"
    metadata_df = warehouse.spark.sql(
        f"VALUES {', '.join(metadata_rows)} AS t({columns})"
    )
    agg_exprs = count("*").alias("rows"), count_distinct("branch_id").alias("branches")
    counts_df = union_by_name(tagged_dfs).groupBy("output").agg(*agg_exprs)
    return metadata_df.join(counts_df, "output", "left").selectExpr(
        "layer",
        "table_name",
        "nvl(rows, 0) AS row_count",
        "column_count",
        "if(has_branches, nvl(branches, 0), NULL) AS branch_count",
    )


def run_full_refresh(
    spark: SparkSession,
    bronze: Location,
    run_time: datetime = DEFAULT_RUN_TIME,
    **locations,
) -> DataFrame:
    """Run the daily job and list its outputs. `locations` are passed to `Warehouse.open`."""
    warehouse = Warehouse.open(spark, bronze, **locations)
    full_refresh(warehouse, run_time)
    return list_outputs(warehouse)
