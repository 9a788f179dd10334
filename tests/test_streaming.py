"""Streaming tests that feed each query shuffled input files, with restarts and a replayed micro-batch."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabwright.models.settings import BoostedTrees
from tabwright.operators.alignment import SCORING_LOG_SCHEMA
from tabwright.plans import exam, loan
from tabwright.queries import streams
from tabwright.queries.data import SAVED_MODELS, load
from tabwright.sources.reports import ReportWriter
from tabwright.sources.stored import AppendOnlyTable
from tabwright.streaming.blending import BlendTable
from tabwright.streaming.monitoring import DailyMetrics
from tabwright.streaming.streams import ROCKSDB_SETTINGS, read_stream
from tests.support import assert_same_rows, connect_duckdb, frame, measured, stored


def simulate_file_arrivals(source_dir, data_dir, table_name, n_parts=3):
    """Add one file of shuffled rows to the given table per iteration, after symlinking the other tables."""
    (data_dir / f"{table_name}.parquet").mkdir(parents=True)
    for path in Path(source_dir).glob("*.parquet"):
        if path.stem != table_name:
            (data_dir / path.name).symlink_to(path)
    rows = pq.read_table(f"{source_dir}/{table_name}.parquet")
    for step, indices in enumerate(
        np.array_split(np.random.default_rng(14).permutation(len(rows)), n_parts)
    ):
        pq.write_table(
            rows.take(indices),
            data_dir / f"{table_name}.parquet" / f"part-{step}.parquet",
        )
        yield step


def inject_crash_after_append(patch):
    original_append = AppendOnlyTable.append

    def append_and_crash(*args):
        original_append(*args)
        raise OSError("power cut")

    patch.setattr(AppendOnlyTable, "append", append_and_crash)


@pytest.mark.parametrize(
    ("query", "name", "statement"),
    [
        (streams.stream_csv_upsert, "exam_csv_lines", streams.UPSERTED_EXAMS_SQL),
        (streams.stream_score_metrics, "loan_scores", streams.DAILY_METRICS_SQL),
        (streams.stream_blend_scores, "loan_scores", streams.COMPLETED_BLENDS_SQL),
    ],
    ids=["upserts", "metrics", "blends"],
)
def test_batches_restarts_and_replays_do_not_change_the_result(
    spark, odd_dir, tmp_path, query, name, statement
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    for step in simulate_file_arrivals(odd_dir, data_dir, name):
        if step == 1:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                inject_crash_after_append(patch)
                query(spark, str(data_dir), output_dir)
        else:
            result = query(spark, str(data_dir), output_dir)
    assert_same_rows(
        result.toArrow(), connect_duckdb(odd_dir).sql(statement).to_arrow_table()
    )
    assert not any(spark.conf.get(setting, None) for setting in ROCKSDB_SETTINGS)


def test_compaction_bounds_part_count_across_batches_and_restart(
    spark, small_dir, tmp_path
):
    session = spark.newSession()
    data_dir = tmp_path / "data"
    session.conf.set("spark.sql.shuffle.partitions", "1")
    blends = BlendTable(session, str(tmp_path / "output"))
    for step in simulate_file_arrivals(small_dir, data_dir, "loan_scores", n_parts=60):
        if step in (29, 59):
            log_df = read_stream(
                session,
                str(data_dir / "loan_scores.parquet"),
                SCORING_LOG_SCHEMA,
                bytes_per_batch=1,
            )
            blends.follow(log_df, SAVED_MODELS).awaitTermination()
    assert_same_rows(
        blends.read().toArrow(),
        connect_duckdb(small_dir).sql(streams.COMPLETED_BLENDS_SQL).to_arrow_table(),
    )
    table = AppendOnlyTable(spark, f"{blends.output_dir}/blends")
    assert "batch59" in [version.tag for version in table.folder.versions()]
    assert len(table.parts()) <= table.compact_after


def test_bytes_read_for_scattered_ids_do_not_scale_with_label_count(spark, tmp_path):
    def measure_bytes_read(n_labels):
        def append_scores(first_id):
            exprs = (
                "1L run_id",
                "'oak' model",
                "id",
                "double(id % 2) probability",
                "localtimestamp() scored_at",
            )
            spark.range(first_id, n_labels, n_labels // 500, 1).selectExpr(
                *exprs
            ).write.parquet(log_dir, "append")

        log_dir = str(tmp_path / f"log-{n_labels}")
        metrics = DailyMetrics(spark, str(tmp_path / f"out-{n_labels}"))
        labels = spark.range(n_labels).selectExpr("id", "id % 2 AS loan_paid_back")
        append_scores(0)
        stream = metrics.follow(
            read_stream(spark, log_dir, SCORING_LOG_SCHEMA),
            labels,
            loan.PROBLEM,
            "100 milliseconds",
        )
        stream.processAllAvailable()
        with measured(spark) as job_stats:
            append_scores(1)
            stream.processAllAvailable()
        stream.stop()
        assert tuple(
            metrics.read().selectExpr("sum(n_labelled)", "min(accuracy)").first()
        ) == (1_000, 1)
        return job_stats.n_bytes

    assert measure_bytes_read(300_000) < 1.5 * measure_bytes_read(3_000)


def test_streaming_scores_each_loan_once_and_matches_batch_scoring(
    spark, medium_dir, tmp_path, monkeypatch
):
    data_dir = tmp_path / "data"
    reports = ReportWriter(spark, str(tmp_path / "output"))
    original_save_model = ReportWriter.save_model
    captured_models = []

    def capture_and_save(writer, name, model):
        captured_models.append(model)
        return original_save_model(writer, name, model)

    monkeypatch.setattr(ReportWriter, "save_model", capture_and_save)
    for _ in simulate_file_arrivals(medium_dir, data_dir, "loan_test", n_parts=2):
        scores = streams.stream_loan_scoring(
            spark, str(data_dir), reports.path, BoostedTrees(4, 4, learning_rate=0.5)
        )
    batch_scores = captured_models[0].transform(load(spark, medium_dir, "loan_test"))
    assert len(reports.entry("model").versions()) == 1
    assert_same_rows(
        scores.select("id", "probability").toArrow(),
        batch_scores.select("id", "probability").toArrow(),
    )

    predicted = (
        frame(batch_scores)
        .groupby("employment_status")["probability"]
        .agg(["mean", "size"])
        .query("size >= 200")
    )
    repayment_rates = (
        stored(medium_dir, "loan_train")
        .groupby("employment_status")["loan_paid_back"]
        .mean()
    )
    assert (predicted["mean"] - repayment_rates[predicted.index]).abs().max() < 0.15
