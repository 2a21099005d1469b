"""Scheduled refresh: clean and load new data, then republish all downstream outputs."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.errors import NotEnoughData
from tillstar.operators.joins import wide_view
from tillstar.operators.selections import Selection, filter_options
from tillstar.plans.intake import fingerprint, ingest_export
from tillstar.plans.mining import (
    MONTHLY_OUTPUTS,
    publish_models,
    write_daily_trend,
    write_monthly_mining,
)
from tillstar.plans.publishing import PAGES, report_page, table_sizes
from tillstar.schemas import LOCATION_COLUMNS
from tillstar.session import run_concurrently
from tillstar.sources.scratch import scratch_scope
from tillstar.sources.store import Draft, Snapshot, TableStore
from tillstar.sources.warehouse import Warehouse, star_from_snapshot
from tillstar.star import Star

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Site:
    """Storage locations for a deployment's cleaned exports, warehouse and outputs."""

    spark: SparkSession
    location: str

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.location}/warehouse")

    @property
    def outputs(self) -> TableStore:
        return TableStore(self.spark, f"{self.location}/outputs")

    @property
    def intake(self) -> str:
        return f"{self.location}/intake"


def refresh_all(
    site: Site,
    export: DataFrame | str,
    points: DataFrame,
    selection: Selection = Selection(),
) -> Snapshot:
    """Refresh the warehouse and all outputs from an export, and return the output snapshot.

    Each of the two stages ends in a single commit and is skipped if already committed, so the job
    can be rerun or restarted at any point, even if files or rows were added to the export.
    All outputs reflect the same warehouse version, unless a model crashes and fails the run.
    """
    ingest_export(site.warehouse, export, site.intake)
    return republish(site, points, selection)


def republish(
    site: Site, points: DataFrame, selection: Selection = Selection()
) -> Snapshot:
    """Publish all pages, segments and forecasts from the latest warehouse snapshot, if stale."""
    snapshot = site.warehouse.snapshot()
    draft = site.outputs.begin()
    inputs = {
        "warehouse_version": snapshot.version,
        "selection": repr(selection),
        "state_points": fingerprint(points),
    }
    if inputs.items() <= draft.notes.items() and not draft.notes.get("broken_models"):
        log.info("Outputs are current with warehouse version %s", snapshot.version)
        return draft.base
    star = star_from_snapshot(snapshot)
    with scratch_scope():
        run_concurrently(
            site.spark,
            partial(_write_pages, draft, star, points, selection),
            partial(_write_filter_options, draft, star),
            partial(_write_models, draft, star),
            partial(write_daily_trend, draft, star),
        )
    draft.notes.update(inputs)
    return publish_models(draft)


def output_summary(outputs: Snapshot) -> DataFrame:
    """Return the row count and source warehouse version of each published table."""
    version = (
        F.lit(outputs.notes["warehouse_version"])
        .cast("long")
        .alias("warehouse_version")
    )
    return table_sizes(outputs).select("*", version)


def _write_pages(
    draft: Draft, star: Star, points: DataFrame, selection: Selection
) -> None:
    # data_overview materializes the selected lines, so the other pages read it to avoid rejoining.
    lines = draft.replace("data_overview", selection.lines_of(star))
    other_pages = [name for name in PAGES if name != "data_overview"]
    draft.replace_all({name: report_page(name, lines, points) for name in other_pages})


def _write_filter_options(draft: Draft, star: Star) -> None:
    draft.replace(
        "filter_options",
        filter_options(wide_view(star, [*LOCATION_COLUMNS, "order_date"])),
    )


def _write_models(draft: Draft, star: Star) -> None:
    try:
        write_monthly_mining(draft, star)
    except NotEnoughData as error:
        log.warning("No model was fitted: %s", error)
        draft.drop(*MONTHLY_OUTPUTS)
        draft.notes.update(failed_models={"all": str(error)}, broken_models=[])
