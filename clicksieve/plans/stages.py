"""Entry point for the end-to-end batch workflow: preprocess, train, publish features and evaluate drift."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.columns import EVENT_TIME, SPLITS
from clicksieve.concurrency import map_concurrently
from clicksieve.models.assessment import TEST_METRICS
from clicksieve.operators.features import FEATURE_TABLE_COLUMNS
from clicksieve.operators.joins import lookup_join
from clicksieve.operators.online_store import OnlineStore
from clicksieve.plans.feature_store import run_publishing
from clicksieve.plans.graph_model import SCORES, run_graph_training
from clicksieve.plans.ingestion import restore_csv_files, run_csv_ingestion
from clicksieve.plans.monitoring import REPORT, run_drift_evaluation
from clicksieve.plans.preprocessing import DRIFT_FEED, EDGES, NODES, run_preprocessing
from clicksieve.sources import files
from clicksieve.sources.scratch import create_scratch_folder
from clicksieve.sources.tables import read_table, table_path

STAGE_NAMES = ("preprocess", "train", "materialize", "drift")


@dataclass(frozen=True)
class _Stage:
    inputs: Sequence[str]
    run: Callable[[str], object]
    read_artifacts: Callable[[str], Mapping[str, DataFrame]]


class Workflow:
    """A four-stage pipeline in which each stage reads upstream outputs and writes to a folder named after it.

    A completed stage records fingerprints of its inputs and outputs under ``receipts`` and is skipped while both
    still match. A stage with partial output is therefore rerun, as is any stage that depends on a changed input.
    With ``from_csv``, the input is a folder of raw CSV files and an ``ingest`` stage runs first. It assigns click
    IDs by row content, so results do not depend on line order or on how lines are distributed across files.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        folder: str,
        row_limit: int | None = None,
        from_csv: bool = False,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._row_limit = row_limit
        processed_folder = files.join(folder, "preprocess")
        train_path = files.join(processed_folder, "train")
        feed_path = files.join(processed_folder, DRIFT_FEED)
        ingest_stage = _Stage(
            [input_path],
            lambda output: run_csv_ingestion(
                spark, input_path, output, number_by_content=True
            ),
            lambda output: {
                name: spark.read.parquet(files.join(output, name))
                for name in ("clicks", "quarantine")
            },
        )
        clicks_path = files.join(folder, "ingest", "clicks") if from_csv else input_path
        stages = (
            _Stage(
                [clicks_path],
                lambda output: run_preprocessing(
                    spark, clicks_path, output, row_limit=row_limit
                ),
                self._read_processed,
            ),
            _Stage(
                [
                    files.join(processed_folder, NODES),
                    files.join(processed_folder, EDGES),
                ],
                lambda output: run_graph_training(spark, processed_folder, output),
                lambda output: {
                    "training_metrics": spark.read.json(
                        files.join(output, TEST_METRICS), multiLine=True
                    )
                },
            ),
            _Stage(
                [train_path],
                lambda output: run_publishing(
                    spark, train_path, output, from_scratch=True
                ),
                lambda output: {
                    f"{name}_view": df
                    for name, df in OnlineStore(spark, output).tables().items()
                },
            ),
            _Stage(
                [train_path, feed_path],
                lambda output: run_drift_evaluation(
                    spark, train_path, feed_path, output
                ),
                lambda output: {
                    "drift_report": spark.read.parquet(files.join(output, REPORT))
                },
            ),
        )
        self._stages = ({"ingest": ingest_stage} if from_csv else {}) | dict(
            zip(STAGE_NAMES, stages)
        )

    def _read_processed(self, output: str) -> dict[str, DataFrame]:
        tables = {
            name: self._spark.read.parquet(files.join(output, name))
            for name in (*SPLITS, NODES, EDGES)
        }
        return {
            **tables,
            DRIFT_FEED: self._spark.read.csv(
                files.join(output, DRIFT_FEED), header=True
            ),
        }

    def _current_state(self, name: str) -> dict:
        paths = [*self._stages[name].inputs, files.join(self._folder, name)]
        fingerprints = map_concurrently(
            self._spark, lambda path: files.fingerprint(self._spark, path), paths
        )
        return {
            "row_limit": self._row_limit,
            "fingerprints": dict(zip(paths, fingerprints)),
        }

    def run(self, stop_after: str = STAGE_NAMES[-1]) -> list[str]:
        """Run the out-of-date stages in order, through ``stop_after``, and return their names."""
        executed, names = [], list(self._stages)
        for name in names[: names.index(stop_after) + 1]:
            journal = files.Journal(
                self._spark, files.join(self._folder, "receipts", name)
            )
            last_state = journal.last()
            if last_state is None or last_state != self._current_state(name):
                self._stages[name].run(files.join(self._folder, name))
                journal.append(self._current_state(name))
                executed.append(name)
        return executed

    def artifact_sizes(self) -> DataFrame:
        """Return the stage and row count of each stored artifact."""
        row_counts = [
            df.agg(
                F.lit(artifact).alias("artifact"),
                F.lit(name).alias("stage"),
                F.count("*").alias("row_count"),
            )
            for name, stage in self._stages.items()
            for artifact, df in stage.read_artifacts(
                files.join(self._folder, name)
            ).items()
        ]
        return reduce(DataFrame.union, row_counts)

    def click_trace(self) -> DataFrame:
        """Join each click with the stored outputs of the stages.

        Each row has the click's features and split, its graph ``degree``, its ``score`` (null for training clicks),
        the timestamp of its IP's row in the online store, and the number of drifted columns.
        """
        spark, folder = self._spark, self._folder
        clicks = spark.read.parquet(
            *[files.join(folder, "preprocess", split) for split in SPLITS]
        )
        edges = spark.read.parquet(files.join(folder, "preprocess", EDGES))
        degrees = edges.groupBy(F.col("src").alias("click_id")).agg(
            F.count("*").alias("degree")
        )
        scores = spark.read.parquet(files.join(folder, "train", SCORES)).select(
            "click_id", "score"
        )
        ip_features = OnlineStore(spark, files.join(folder, "materialize")).tables()[
            "ip"
        ]
        ip_timestamps = ip_features.select(
            "ip", F.col(EVENT_TIME).alias("stored_ip_time")
        )
        drifted_count = (
            spark.read.parquet(files.join(folder, "drift", REPORT))
            .agg(F.max("drifted_columns"))
            .scalar()
        )
        return (
            lookup_join(clicks, ip_timestamps, ["ip"], ["click_id"])
            .join(degrees, "click_id")
            .join(scores, "click_id", "left")
            .select(
                *FEATURE_TABLE_COLUMNS,
                "degree",
                "score",
                "stored_ip_time",
                drifted_count.alias("drifted_columns"),
            )
        )


def run_workflow(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    row_limit: int | None = None,
    stop_after: str = STAGE_NAMES[-1],
    from_csv: bool = False,
) -> list[str]:
    """Preprocess, train, publish features and evaluate drift, skipping the stages that are up to date."""
    return Workflow(spark, input_path, output_folder, row_limit, from_csv).run(
        stop_after
    )


def reproduce_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: stop the workflow after its first stage, resume it, and return the artifact row counts."""
    input_path = table_path(data_dir, "ad_clicks")
    folder = create_scratch_folder(spark, "workflow")
    Workflow(spark, input_path, folder).run(stop_after=STAGE_NAMES[0])
    resumed_workflow = Workflow(spark, input_path, folder)
    resumed_workflow.run()
    return resumed_workflow.artifact_sizes()


def reproduce_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full workflow on the archived CSV files and trace each accepted click through the stage outputs."""
    folder = create_scratch_folder(spark, "workflow")
    csv_folder = files.join(folder, "csv")
    output_folder = files.join(folder, "output")
    restore_csv_files(read_table(spark, data_dir, "sample_csv_lines"), csv_folder)
    workflow = Workflow(spark, csv_folder, output_folder, from_csv=True)
    workflow.run()
    return workflow.click_trace()
