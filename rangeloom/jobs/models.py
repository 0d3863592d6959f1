"""Jobs that train and apply the network kind classifier."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from rangeloom.jobs.report import JobReport, job_run
from rangeloom.learning import network_kinds
from rangeloom.operators.range_lists import parse_ranges
from rangeloom.sources.datasets import Source, read_lines, with_line_ids, write_table


def _load_traffic_profiles(
    spark: SparkSession, inputs: Sequence[Source], ranges: Sequence[Source]
) -> DataFrame:
    parsed_ranges = parse_ranges(with_line_ids(read_lines(spark, ranges)))
    return network_kinds.build_traffic_profiles(
        read_lines(spark, inputs), parsed_ranges
    )


def learn_network_kinds(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    ranges: Sequence[Source],
    side_data: str,
    seed: int = 0,
    overwrite: bool = False,
) -> JobReport:
    """Train the classifier on a log and a Parquet table of labels (``network``, ``kind``).

    The output contains the ``model`` and the ``predictions`` for all networks with enough traffic.
    The report includes the accuracy on a holdout set of a quarter of the labelled networks.
    """
    with job_run(spark, output, overwrite) as (folder, report):
        profiles = _load_traffic_profiles(spark, inputs, ranges)
        labelled = network_kinds.with_labels(
            profiles, spark.read.parquet(side_data), seed
        )
        model = network_kinds.train(labelled, f"{folder}/model")
        if model is None:
            report.warn("no known network has enough traffic to learn from")
        predictions = network_kinds.predict(model, labelled).select(
            "network", "n_requests", "known_kind", "held_out", "predicted_kind"
        )
        metrics = {
            ("held out", "networks"): count_if("held_out"),
            ("held out", "right"): count_if(
                expr("held_out and predicted_kind = known_kind")
            ),
        }
        with report.counting(predictions, metrics) as counted:
            counted.write.parquet(f"{folder}/predictions")
        holdout_counts = report.counters["held out"]
        if holdout_counts["networks"]:
            report.count(
                "held out",
                "accuracy",
                holdout_counts["right"] / holdout_counts["networks"],
            )
    report.rows = spark.read.schema(predictions.schema).parquet(f"{output}/predictions")
    return report


def predict_network_kinds(
    spark: SparkSession,
    inputs: Sequence[Source],
    output: str,
    *,
    ranges: Sequence[Source],
    model: str,
    overwrite: bool = False,
) -> JobReport:
    """Predict network kinds for a new log using a saved model."""
    with job_run(spark, output, overwrite) as (folder, report):
        profiles = _load_traffic_profiles(spark, inputs, ranges)
        scored_profiles = network_kinds.predict(
            PipelineModel.load(str(model)), profiles
        )
        predictions = scored_profiles.select("network", "n_requests", "predicted_kind")
        report.count("output", "networks", write_table(predictions, folder))
    report.rows = spark.read.schema(predictions.schema).parquet(str(output))
    return report
