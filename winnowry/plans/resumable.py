"""Item cleaning in checkpointed stages, so that an interrupted run can resume from its last commit."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.amounts import TOTAL_TYPE
from winnowry.operators import audit, repair
from winnowry.operators.audit import AuditRule
from winnowry.plans import catalog, trail
from winnowry.plans.assessment import (
    KEPT,
    Assessment,
    nullify_invalid_amounts,
    cap_outliers,
    require_parent,
)
from winnowry.shop import DEFAULT_RUN_DATE, ITEM_PRODUCT, ITEMS, PRODUCTS
from winnowry.sources.store import TableStore
from winnowry.sources.tables import ISSUE_LOG, Inputs

PROGRESS = "cleaning_progress"

LOGGED = "logged"
REPAIRED = "repaired"


@dataclass(frozen=True)
class Stage:
    number: int
    rule: AuditRule
    assess: Callable[[Assessment], Assessment]

    @property
    def mark(self) -> str:
        return f"stage {self.number}"


class StagedCleaning:
    """Nullify invalid prices, cap price outliers, then drop items that reference unknown products.

    Each stage commits twice: first its open findings, then the repaired items with the resolved log and a
    progress row. Each commit records a checkpoint marker. Capping is not idempotent, because capped
    prices yield a lower outlier limit, so the markers prevent a restart from applying it twice.
    """

    def __init__(self, inputs: Inputs, store: TableStore, run_date: date):
        self.inputs = inputs
        self.store = store
        self.run_date = run_date
        self.stages = (
            Stage(1, catalog.INVALID_PRICE, self._blank_invalid_prices),
            Stage(
                2,
                catalog.PRICE_OUTLIER,
                lambda items: cap_outliers(items, catalog.PRICE_OUTLIER),
            ),
            Stage(3, catalog.UNKNOWN_PARENT[ITEM_PRODUCT], self._require_product),
        )

    @staticmethod
    def _blank_invalid_prices(items: Assessment) -> Assessment:
        parsed_items = items.transform(repair.keep_text, ["price"]).transform(
            repair.promote_typed, ["price"]
        )
        return nullify_invalid_amounts(parsed_items, catalog.INVALID_PRICE)

    def _require_product(self, items: Assessment) -> Assessment:
        return require_parent(items, ITEM_PRODUCT, self.inputs.raw(PRODUCTS))

    def run(self, stop_inside: int | None = None) -> None:
        """Run the remaining stages. If ``stop_inside`` is set, stop once that stage's findings are committed."""
        for stage in self.stages:
            if self.store.marks.get(stage.mark) == REPAIRED:
                continue
            items_df = (
                self.inputs.raw(ITEMS)
                if stage is self.stages[0]
                else self.store.read(ITEMS.staging)
            )
            assessed_df = stage.assess(Assessment.of(ITEMS, items_df)).rows
            if self.store.marks.get(stage.mark) != LOGGED:
                findings = trail.write_findings(
                    self.store,
                    audit.detect_issues(assessed_df, [stage.rule], self.run_date),
                )
                self.store.commit(
                    append={ISSUE_LOG: findings}, marks={stage.mark: LOGGED}
                )
            if stage.number == stop_inside:
                return
            self._repair(stage, assessed_df)

    def _repair(self, stage: Stage, assessed_df: DataFrame) -> None:
        written_tables = self.store.write_all(
            {
                ITEMS.staging: assessed_df.filter(f"outcome = '{KEPT}'").drop(
                    "outcome", stage.rule.flag
                ),
                ISSUE_LOG: audit.resolve_issues(
                    self.store.read(ISSUE_LOG), [stage.rule.resolution], self.run_date
                ),
            }
        )
        progress_df = (
            written_tables[ITEMS.staging]
            .read()
            .selectExpr(
                f"{stage.number} AS stage",
                f"'{stage.rule.issue_id}' AS issue_id",
                "count(*) AS rows_after",
                f"CAST(sum(price) AS {TOTAL_TYPE}) AS price_total_after",
            )
        )
        self.store.commit(
            replace=written_tables,
            append={PROGRESS: progress_df},
            marks={stage.mark: REPAIRED},
        )

    def report(self) -> DataFrame:
        """Return one row per completed stage with its finding counts and the resulting item count and price total."""
        finding_counts_df = (
            self.store.read(ISSUE_LOG)
            .groupBy("issue_id")
            .agg(
                F.expr("count(*) AS findings"),
                F.expr(f"count_if(status = '{audit.OPEN}') AS open_findings"),
            )
        )
        stages_df = (
            self.store.read(PROGRESS)
            .join(finding_counts_df, "issue_id", "left")
            .fillna(0, ["findings", "open_findings"])
        )
        return stages_df.select(
            "stage",
            "issue_id",
            "findings",
            "open_findings",
            "rows_after",
            "price_total_after",
        )


def resume_cleaning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    stop_inside: int | None = 2,
) -> DataFrame:
    """Clean the items across an interruption and a restart, without logging findings or capping prices twice.

    The job stops mid-stage, resumes, and runs once more after completion. Each run relies only on
    persisted state.
    """
    for stop_stage in (stop_inside, None, None):
        pipeline = StagedCleaning(
            Inputs(spark, data_dir), TableStore(spark, output_dir), run_date
        )
        pipeline.run(stop_stage)
        output_dir = pipeline.store.folder.path
    return pipeline.report()
