"""The layer graph: landing → bronze → kept → silver / dead letter → gold.

``Layers`` wires the operators together lazily.  Only ``anomalies`` computes
something at once, its silver rows; each property is a DataFrame whose plan starts at the landing
objects (or at stored tables, when built with ``Layers.from_tables``), and
Spark reuses identical exchanges when one query reads several layers.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame

from skyledger import config
from skyledger.operators import anomalies, bronze, dedup, hourly, silver, snapshot
from skyledger.session import shared_root


@dataclass
class Layers:
    landing: DataFrame | None = None
    cfg: config.PipelineConfig = field(default_factory=lambda: config.DEFAULT)
    stored_bronze: DataFrame | None = None
    stored_silver: DataFrame | None = None

    def materialized(self) -> "Layers":
        """The same layers over a checkpointed copy of the parsed bronze rows.

        Queries that compare several layers derive each in its own branch of
        one plan; checkpointing the parsed rows (to the session's checkpoint
        folder) makes the landing objects parse once for all branches.
        """
        if self.stored_bronze is not None:
            return self
        shared_root(self.landing.sparkSession)
        parsed = self.bronze_candidates.checkpoint(eager=True)
        out = Layers(landing=self.landing, cfg=self.cfg)
        out.__dict__["bronze_candidates"] = parsed
        out.__dict__["bronze"] = parsed.distinct()
        return out

    @classmethod
    def from_tables(cls, bronze_df: DataFrame | None = None, silver_df: DataFrame | None = None,
                    cfg: config.PipelineConfig = config.DEFAULT) -> "Layers":
        return cls(landing=None, cfg=cfg, stored_bronze=bronze_df, stored_silver=silver_df)

    # bronze -----------------------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        return bronze.parse_objects(self.landing)

    @cached_property
    def bronze_candidates(self) -> DataFrame:
        """Accepted rows before copy removal; enough for anything ranked by source_file."""
        if self.stored_bronze is not None:
            return self.stored_bronze
        return bronze.bronze_candidates(self.landing)

    @cached_property
    def bronze(self) -> DataFrame:
        if self.stored_bronze is not None:
            return self.stored_bronze
        return bronze.bronze_rows(self.landing)

    def distinct_bronze(self, *columns: str) -> DataFrame:
        """Bronze rows narrowed to ``columns`` (plus ``source_file``), one per object key.

        Copies of a key are identical, so removing duplicates on the narrow
        projection gives the same rows as narrowing the deduplicated table,
        while shuffling only the columns a count needs.
        """
        return self.bronze_candidates.select(*columns, "source_file").distinct()

    @cached_property
    def rejects(self) -> DataFrame:
        return bronze.rejected_objects(self.landing)

    # silver -----------------------------------------------------------------
    @cached_property
    def kept(self) -> DataFrame:
        """Dedup winners with is_valid and the enrichments."""
        return silver.validated(dedup.minute_winners(self.bronze_candidates), self.cfg)

    @cached_property
    def dropped(self) -> DataFrame:
        return dedup.dropped_readings(self.bronze_candidates)

    @cached_property
    def silver(self) -> DataFrame:
        if self.stored_silver is not None:
            return self.stored_silver
        return silver.silver_rows(self.kept)

    @cached_property
    def dead_letter(self) -> DataFrame:
        return silver.dead_letter_rows(self.kept)

    # gold -------------------------------------------------------------------
    @cached_property
    def hourly(self) -> DataFrame:
        return hourly.hourly_rollup(self.silver)

    @cached_property
    def anomalies(self) -> DataFrame:
        """Flagged silver rows.  The rolling baseline reads silver twice, so silver is checkpointed if not stored."""
        rows = self.silver
        if self.stored_silver is None:
            shared_root(rows.sparkSession)
            rows = rows.checkpoint()
        return anomalies.flag_anomalies(rows, self.cfg.anomaly)

    @cached_property
    def latest(self) -> DataFrame:
        return snapshot.latest_per_station(self.silver)

    @cached_property
    def snapshot(self) -> DataFrame:
        return snapshot.serving_snapshot(self.latest)
