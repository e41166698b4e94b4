"""Job run reports: metrics and detail tables."""

import json
import logging
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

from hourloom import storage
from hourloom.sinks.layout import observe_row_count

log = logging.getLogger("hourloom")


def _format_utc(collected: datetime) -> str:
    return collected.astimezone(UTC).isoformat()


@dataclass
class JobReport:
    """Metrics for one job run, plus detail tables stored in `<output>/_reports`.

    Details with one row per station, file or rejected record grow with the data, so they are
    written as Parquet (unless empty) and only their row count is logged.
    """

    job: str
    output: str
    figures: dict[str, Any] = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)

    def note(self, **metrics: Any) -> None:
        """Record metrics and log them at INFO level."""
        self.figures.update(metrics)
        log.info("%s: %s", self.job, metrics)

    def warn(self, **metrics: Any) -> None:
        """Record metrics and log them at WARNING level."""
        self.figures.update(metrics)
        log.warning("%s: %s", self.job, metrics)

    def attach(self, name: str, df: DataFrame) -> DataFrame:
        """Write a detail table, record its row count as the metric `name`, and read it back."""
        self.note(**{name: self._store(name, df)})
        return self.tables[name]

    def flag(self, name: str, df: DataFrame) -> int:
        """Write rows that need attention, such as quarantined ones, and warn if there are any."""
        n_rows = self._store(name, df)
        (self.warn if n_rows else self.note)(**{name: n_rows})
        return n_rows

    def to_json(self) -> str:
        """Serialize the metrics and detail table paths to JSON."""
        summary = {
            "job": self.job,
            "output": self.output,
            **self.figures,
            "details": self.paths,
        }
        return json.dumps(summary, default=_format_utc, ensure_ascii=False)

    def _store(self, name: str, df: DataFrame) -> int:
        spark = df.sparkSession
        observed_df, get_row_count = observe_row_count(df)
        self.tables[name] = df.limit(0)
        with storage.Staging(spark, self.output) as staging:
            observed_df.write.parquet(staging.folder)
            if get_row_count():
                path = storage.get_next_numbered_folder(
                    spark, f"{self.output}/_reports/{name}", "edition"
                )
                staging.publish(path)
                self.paths[name] = path
                self.tables[name] = spark.read.schema(df.schema).parquet(path)
        return get_row_count()
